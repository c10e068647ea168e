"""Device jobs: stitched devices, their tags and identifiers, campaign measures, journeys and audiences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens import tables
from adlens.operators import audiences, journeys
from adlens.operators.campaigns import attribute_clicks, reach_frequency
from adlens.operators.hashed_ids import resolve_hashed_ids
from adlens.operators.identity_graph import identity_graph, stitched_devices, tag_profiles
from adlens.operators.places import misplaced_rows
from adlens.session import new_job_dir
from adlens.sources.sinks import write_parquet


def identity_graph_job(log: DataFrame, output_path: str) -> None:
    """Write the identifier -> stitched device table."""
    write_parquet(identity_graph(log), output_path)


def device_identity_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identifier -> stitched device table, written as Parquet and read back."""
    out = new_job_dir(spark, "identity_graph")
    identity_graph_job(tables.ad_log(spark, tables_dir), out)
    return spark.read.parquet(out)


def stitched_devices_per_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct stitched devices and rows with a device, per app id."""
    return stitched_devices(tables.ad_log(spark, tables_dir), "appid")


def audience_tag_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stitched device -> tags and weights, written as Parquet and read back."""
    out = new_job_dir(spark, "audience_tags")
    write_parquet(tag_profiles(tables.ad_log(spark, tables_dir)), out)
    return spark.read.parquet(out)


def hashed_id_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashed identifier -> raw identifier table, written as Parquet and read back."""
    out = new_job_dir(spark, "hashed_ids")
    write_parquet(resolve_hashed_ids(tables.ad_log(spark, tables_dir)), out)
    return spark.read.parquet(out)


def campaign_reach_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ad order, the number of devices at each impression frequency, to set caps."""
    return reach_frequency(tables.ad_log(spark, tables_dir))


def click_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid click with the impression that it is credited to, if any."""
    return attribute_clicks(tables.ad_log(spark, tables_dir))


def multi_touch_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ad platform's share of the clicks that its impressions helped to bring about."""
    return journeys.multi_touch_credit(tables.ad_log(spark, tables_dir))


def app_conversion_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per app, ad requests that led to an impression and a click within a day."""
    return journeys.conversion_funnel(tables.ad_log(spark, tables_dir))


def device_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage sessions of every device, ended by half an hour without a row."""
    return journeys.device_sessions(tables.ad_log(spark, tables_dir))


def order_audience_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated overlap of the audiences of every two ad orders of an advertiser."""
    return audiences.audience_overlap(tables.ad_log(spark, tables_dir))


def lookalike_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of devices that share at least half of the apps that either uses."""
    return audiences.similar_devices(tables.ad_log(spark, tables_dir))


def household_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of devices that used one network address within an hour."""
    return audiences.devices_on_one_network(tables.ad_log(spark, tables_dir))


def misplaced_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every located row with the city whose centre is nearest to it."""
    return misplaced_rows(tables.ad_log(spark, tables_dir))
