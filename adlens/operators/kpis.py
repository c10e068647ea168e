"""KPI reports: one grouped aggregate over the log for any keys and rule set."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.kpi import (
    kpi_aggregates,
    kpi_conditions,
    kpi_finish_columns,
    kpi_merge_aggregates,
    kpi_partial_aggregates,
    kpi_row_values,
)
from adlens.schema import KPI_COLUMNS

KeyLike = str | Column


def _key_columns(keys: Sequence[KeyLike]) -> list[Column]:
    return [F.col(k) if isinstance(k, str) else k for k in keys]


def kpi_report(log: DataFrame, keys: Sequence[KeyLike], rules: str = "independent") -> DataFrame:
    """Nine KPIs per distinct key, in one pass over the log.

    Plans as scan (only the key and KPI input columns are read) -> partial
    aggregate -> one shuffle on the keys -> final aggregate.  Partial
    aggregation collapses hot keys on the map side, so a key holding a large
    share of the rows does not create a skewed shuffle partition.  Every key
    present appears, NULL and '' being separate groups; feed it the log
    itself, not per-row KPI values.
    """
    return log.groupBy(*_key_columns(keys)).agg(*kpi_aggregates(rules))


def kpi_totals(log: DataFrame, rules: str = "independent") -> DataFrame:
    """One row: the number of log rows and the nine KPI totals."""
    return log.agg(F.count(F.lit(1)).alias("log_rows"), *kpi_aggregates(rules))


def kpi_partial_report(log: DataFrame, keys: Sequence[KeyLike],
                       rules: str = "independent") -> DataFrame:
    """Counts and undivided amounts per key, for reports finished in two phases."""
    return log.groupBy(*_key_columns(keys)).agg(*kpi_partial_aggregates(rules))


def finish_partial_report(partials: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Re-aggregate partial KPI rows by ``keys`` and produce the nine KPIs."""
    merged = partials.groupBy(*keys).agg(*kpi_merge_aggregates())
    return merged.select(*keys, *kpi_finish_columns())


def with_kpi_values(log: DataFrame, rules: str = "independent",
                    keep: Sequence[str] = ("sessionid",)) -> DataFrame:
    """Per-event KPI contributions (0/1 counts, amounts / 1000) next to ``keep``."""
    return log.select(*keep, *kpi_row_values(rules))


def win_rule_diff(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Win counts under the independent and exclusive rules per key."""
    is_win = kpi_conditions("independent")["winReq"]
    is_excl = kpi_conditions("exclusive")["winReq"]
    is_both = kpi_conditions("independent")["rtbReq"] & is_win
    return log.groupBy(*keys).agg(
        F.count_if(is_win).alias("win_independent"),
        F.count_if(is_excl).alias("win_exclusive"),
        F.count_if(is_both).alias("bid_and_win"),
    )



def _values(log: DataFrame, names: Sequence[str], rules: str, keep: Sequence[str]) -> DataFrame:
    values = dict(zip(KPI_COLUMNS, kpi_row_values(rules)))
    return log.select(*keep, *[values[n] for n in names])


def request_funnel(log: DataFrame, rules: str = "independent",
                   keep: Sequence[str] = ("sessionid",)) -> DataFrame:
    """Raw, valid and ad-request flags (rawReq, effReq, adReq) of each event."""
    return _values(log, ["rawReq", "effReq", "adReq"], rules, keep)


def auction(log: DataFrame, rules: str = "independent",
            keep: Sequence[str] = ("sessionid",)) -> DataFrame:
    """Bid and win flags (rtbReq, winReq) of each event."""
    return _values(log, ["rtbReq", "winReq"], rules, keep)


def show_click(log: DataFrame, keep: Sequence[str] = ("sessionid",)) -> DataFrame:
    """Valid impression and click flags (adShow, adClick) of each event."""
    return _values(log, ["adShow", "adClick"], "independent", keep)


def spend(log: DataFrame, rules: str = "independent",
          keep: Sequence[str] = ("sessionid",)) -> DataFrame:
    """Cost and payment of each event (adCost, adPayment), in currency units."""
    return _values(log, ["adCost", "adPayment"], rules, keep)
