"""What devices do over time: usage sessions, conversion funnels and credit for clicks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions.times import epoch_seconds, event_time, from_epoch_seconds
from adlens.operators.campaigns import CLICK, IMPRESSION
from adlens.operators.timeline import with_nearest
from adlens.session import stage_table

REQUEST = 1


def _timed(log: DataFrame, *keys: str) -> DataFrame:
    """Rows that have a time and all ``keys``, with their ``second``."""
    rows = log.withColumn("second", epoch_seconds(event_time(F.col("requestdate")))).where(F.col("second").isNotNull())
    for key in keys:
        rows = rows.where(F.col(key) != "")
    return rows


def _valid(mode: int) -> Column:
    return (F.col("iseffective") == 1) & (F.col("requestmode") == mode)


def device_sessions(log: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Usage sessions per device: rows that follow each other within ``gap_minutes``.

    Rows of one second count as one step, so copies cost nothing after the first shuffle.
    Rows without a device or a time take no part.
    """
    seconds = _timed(log, "uuid").groupBy("uuid", "second").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(_valid(IMPRESSION)).alias("adShow"), F.count_if(_valid(CLICK)).alias("adClick"))
    stepped = with_nearest(seconds, ["uuid"], {"before": F.col("second")}, own=False)
    starts = F.when(F.col("before").isNull() | (F.col("second") - F.col("before") > gap_minutes * 60), F.col("second"))
    sessions = with_nearest(stepped, ["uuid"], {"start": starts}).groupBy("uuid", "start").agg(
        F.max("second").alias("end"), *(F.sum(c).alias(c) for c in ("rows", "adShow", "adClick")))
    return sessions.select("uuid", from_epoch_seconds(F.col("start")).alias("session_start"),
                           from_epoch_seconds(F.col("end")).alias("session_end"), "rows", "adShow", "adClick")


def conversion_funnel(log: DataFrame, within_hours: int = 24) -> DataFrame:
    """Per app, its ad requests and how many led to an impression and then a click on the same device.

    Both have to come within ``within_hours`` of the request.  The first impression after a
    request leaves the most time for a click, so no other one needs a look.
    """
    pair = ["uuid", "appid"]
    seconds = _timed(log, *pair).groupBy(*pair, "second").agg(
        F.count_if((F.col("requestmode") == REQUEST) & (F.col("processnode") >= 1)).alias("requests"),
        F.count_if(_valid(IMPRESSION)).alias("shown"), F.count_if(_valid(CLICK)).alias("clicked"))
    seconds = seconds.where((F.col("requests") > 0) | (F.col("shown") > 0) | (F.col("clicked") > 0))
    second = F.col("second")
    clicks = with_nearest(seconds, pair, {"click": F.when(F.col("clicked") > 0, second)}, later=True)
    steps = with_nearest(clicks, pair, {"impression": F.when(F.col("shown") > 0, second),
                                        "click_after": F.when(F.col("shown") > 0, F.col("click"))}, later=True)

    def reached(step: str) -> Column:
        in_time = F.col(step) - second <= within_hours * 3_600
        return F.sum(F.when(in_time, F.col("requests")).otherwise(0))

    return (steps.where("requests > 0").groupBy("appid")
            .agg(F.sum("requests").alias("requests"), reached("impression").alias("with_impression"),
                 reached("click_after").alias("with_click")))


# Ends of a path in the step table, next to platform ids; START stands for its beginning.
START, CONVERTED, LOST = "start", "converted", "lost"
# The inverse is built until what is left of longer walks is below this.
NEGLIGIBLE = 1e-15


def path_steps(log: DataFrame) -> DataFrame:
    """How often devices went ``from`` one platform's impression ``to`` the next one's, or to an end.

    Clicks end a path as converted; impressions after a device's last click end as lost.
    ``from`` and ``to`` hold platform ids as text, START, CONVERTED or LOST.
    """
    events = _timed(log, "uuid").where(
        (F.col("iseffective") == 1) & ((F.col("requestmode") == CLICK)
                                       | ((F.col("requestmode") == IMPRESSION) & F.col("adplatformproviderid").isNotNull()))
    ).select("uuid", "second", (F.col("requestmode") == CLICK).alias("is_click"), "sessionid", "adplatformproviderid",
             F.floor(F.col("second") / 60).alias("minute"))
    what = F.when(F.col("is_click"), CONVERTED).otherwise(F.col("adplatformproviderid").cast("string"))
    order = Window.partitionBy("uuid", "minute").orderBy("second", "is_click", "sessionid", "adplatformproviderid")
    rows = events.select("uuid", "minute", what.alias("to"), F.lag(what).over(order).alias("from"),
                         F.lead(what).over(order).isNull().alias("is_last"))
    # Each minute passes its last event on to the next one of the device.
    minutes = Window.partitionBy("uuid").orderBy("minute")
    lasts = rows.where("is_last").select("uuid", "minute", F.col("to").alias("last"), F.lag("to").over(minutes).alias("before"),
                                         F.lead("to").over(minutes).isNull().alias("ends"))
    joined = rows.join(lasts.select("uuid", "minute", "before"), ["uuid", "minute"])
    before = F.nullif(F.coalesce("from", "before"), F.lit(CONVERTED))
    steps = joined.select(F.coalesce(before, F.lit(START)).alias("from"), "to")
    lost = lasts.where(F.col("ends") & (F.col("last") != CONVERTED)).select(F.col("last").alias("from"), F.lit(LOST).alias("to"))
    # A click right after another one, or after nothing, ends a path without impressions.
    return (steps.where((F.col("from") != START) | (F.col("to") != CONVERTED)).unionByName(lost)
            .groupBy("from", "to").agg(F.count(F.lit(1)).alias("n")))


def _product(left: DataFrame, right: DataFrame) -> DataFrame:
    """Product of two sparse matrices with the cells ``(i, j, v)``."""
    right = right.select(F.col("i").alias("k"), F.col("j").alias("l"), F.col("v").alias("w"))
    return (left.join(right, F.col("j") == F.col("k")).groupBy("i", F.col("l").alias("j"))
            .agg(F.sum(F.col("v") * F.col("w")).alias("v")).where("v > 0"))


def expected_visits(moves: DataFrame) -> DataFrame:
    """How often a walk from platform i is expected at platform j, itself included.

    ``moves`` holds the chances ``v`` of going from i to j.  The sum over walks of every length
    doubles with each round, so a few rounds cover even very long walks.
    """
    platforms = moves.select(F.explode(F.array("i", "j")).alias("i")).distinct()
    visits = stage_table(platforms.select("i", F.col("i").alias("j"), F.lit(1.0).alias("v")).unionByName(moves)
                         .groupBy("i", "j").agg(F.sum("v").alias("v")), "visits")
    power = stage_table(_product(moves, moves), "visits")
    while (power.agg(F.max("v")).first()[0] or 0.0) > NEGLIGIBLE:
        visits = stage_table(visits.unionByName(_product(power, visits)).groupBy("i", "j").agg(F.sum("v").alias("v")), "visits")
        power = stage_table(_product(power, power), "visits")
    return visits


def multi_touch_credit(log: DataFrame) -> DataFrame:
    """Credit of each ad platform for clicks: its removal effect in a Markov chain over paths.

    Without a platform, walks that would reach it and convert later are lost.  Their share
    is the chance of reaching it times the chance of converting from there, and both follow from
    the expected visits.  Credits add up to the number of converting paths.
    """
    steps = stage_table(path_steps(log), "multi_touch")
    total = F.sum("n").over(Window.partitionBy("from"))
    chances = stage_table(steps.select(F.col("from").alias("i"), F.col("to").alias("j"), (F.col("n") / total).alias("v"), "n"), "multi_touch")
    inner = chances.where((F.col("i") != START) & ~F.col("j").isin(CONVERTED, LOST)).select("i", "j", "v")
    ends = chances.where(F.col("i") != START).select("i").distinct()
    touches = steps.where(~F.col("to").isin(CONVERTED, LOST)).groupBy(F.col("to").alias("i")).agg(F.sum("n").alias("touches"))
    visits = expected_visits(inner.unionByName(ends.select("i", F.col("i").alias("j"), F.lit(0.0).alias("v"))))

    def through(vector: DataFrame, name: str) -> DataFrame:
        return vector.select("i", F.col("v").alias(name))

    starts = chances.where(F.col("i") == START).select(F.lit(START).alias("i"), "j", "v")
    converts = chances.where((F.col("i") != START) & (F.col("j") == CONVERTED)).select("i", "j", "v")
    from_start = through(_product(starts, visits).select(F.col("j").alias("i"), "v"), "visited")
    to_click = through(_product(visits, converts), "converts")
    own = through(visits.where("i = j"), "returns")
    effect = F.coalesce(F.col("visited") * F.col("converts") / F.col("returns"), F.lit(0.0))
    effects = stage_table(touches.join(from_start, "i", "left").join(to_click, "i", "left").join(own, "i", "left")
                          .select(F.col("i").cast("int").alias("adplatformproviderid"), "touches", effect.alias("effect")), "multi_touch")
    converting = steps.where(F.col("to") == CONVERTED).agg(F.sum("n")).first()[0] or 0
    whole = effects.agg(F.sum("effect")).first()[0] or 1.0
    return effects.select("adplatformproviderid", "touches", (F.lit(float(converting)) * F.col("effect") / F.lit(whole)).alias("credit"))
