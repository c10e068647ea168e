"""SQL access: the log as the view ``log`` and the app name function.

After ``register``, analysts can write reports as plain SQL, for example::

    SELECT app_name_of(appid, appname) AS appName, count(*) AS rows
    FROM log WHERE appid <> '' OR appname <> ''
    GROUP BY app_name_of(appid, appname)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.plans.area_reports import register_log_view
from adlens.plans.media_reports import register_app_name_function


def register(spark: SparkSession, log: DataFrame, store: DataFrame | None = None) -> None:
    """Register ``log`` as the view ``log`` and, given a store, ``app_name_of``."""
    register_log_view(spark, log)
    if store is not None:
        register_app_name_function(spark, store)
