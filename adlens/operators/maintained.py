"""An area report that takes corrections: rows are added and withdrawn without reading the log again.

The report is kept as counts and sums per region and device.  A correction adds the same
figures for its own rows, with a minus sign if they are withdrawn.  Sums do not depend on order,
so neither does the report, and a device counts for a region while rows of it are left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.kpi import win

KEYS = ["provincename", "cityname"]
AMOUNTS = {"adCost": "winprice", "adPayment": "adpayment"}
# Amounts that no sum can take back are counted instead.
ODD = {"nan": float("nan"), "up": float("inf"), "down": float("-inf")}


def region_figures(rows: DataFrame, sign: int = 1) -> DataFrame:
    """Counts and sums per region and device, to be added (1) or taken away (-1)."""
    figures = [F.count(F.lit(1)).alias("rows"), F.count_if(win()).alias("winReq")]
    for name, source in AMOUNTS.items():
        amount = F.when(win(), F.coalesce(F.col(source), F.lit(0.0))).otherwise(0.0)
        finite = ~F.isnan(amount) & (F.abs(amount) != float("inf"))
        figures.append(F.sum(F.when(finite, amount).otherwise(0.0)).alias(name))
        figures += [F.count_if(F.isnan(amount) if odd == "nan" else amount == value).alias(f"{name}_{odd}") for odd, value in ODD.items()]
    grouped = rows.groupBy(*KEYS, F.nullif("uuid", F.lit("")).alias("uuid")).agg(*figures)
    return grouped.select(*KEYS, "uuid", *((F.col(c) * sign).alias(c) for c in grouped.columns[3:]))


def write_figures(figures: DataFrame, report_path: str, portion: str) -> None:
    """Add one portion of rows to a kept report.  Writing a portion again replaces it, so a job can be repeated."""
    figures.write.mode("overwrite").parquet(f"{report_path.rstrip('/')}/portion={portion}")


def merge_portions(spark: SparkSession, report_path: str) -> DataFrame:
    """All figures of a kept report, added up per region and device; write them to a new report to keep it short."""
    kept = spark.read.parquet(report_path).drop("portion")
    return kept.groupBy(*KEYS, "uuid").agg(*(F.sum(c).alias(c) for c in kept.columns[3:]))


def _total(name: str) -> Column:
    odd = {k: F.sum(f"{name}_{k}") for k in ODD}
    return (F.when((odd["nan"] > 0) | ((odd["up"] > 0) & (odd["down"] > 0)), float("nan"))
            .when(odd["up"] > 0, float("inf")).when(odd["down"] > 0, float("-inf")).otherwise(F.sum(name) / 1000.0))


def current_report(spark: SparkSession, report_path: str) -> DataFrame:
    """The area report after all portions: rows, distinct devices, wins and money per region that still has rows."""
    return merge_portions(spark, report_path).groupBy(*KEYS).agg(
        F.sum("rows").alias("rows"), F.count(F.when(F.col("rows") > 0, F.col("uuid"))).alias("devices"), F.sum("winReq").alias("winReq"),
        *(_total(name).alias(name) for name in AMOUNTS)).where("rows <> 0")
