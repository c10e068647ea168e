"""What happened just before or after each event of a device, without gathering its events.

A device id that many phones share can hold a large part of the log.  So searches run
within an hour of one device, and each hour passes a single value on to the others.  Rows
have to be unique per key and second, which also bounds the rows of an hour.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3_600


def with_nearest(rows: DataFrame, keys: Sequence[str], values: Mapping[str, Column], later: bool = False,
                 own: bool = True, second: str = "second") -> DataFrame:
    """Add each of ``values`` from the nearest row that has one, at or before the row's second.

    ``values`` are long columns, NULL on rows without a value.  ``later`` looks at or after
    the row instead, and without ``own`` the row itself does not count.  ``rows`` has no
    two rows of the same ``keys`` and ``second``.
    """
    sign = -1 if later else 1
    rows = rows.withColumns({"_hour": F.floor(F.col(second) / HOUR), **{f"_{name}": value for name, value in values.items()}})
    inside = (Window.partitionBy(*keys, "_hour").orderBy(sign * F.col(second))
              .rowsBetween(Window.unboundedPreceding, 0 if own else -1))
    found = rows.withColumns({name: F.last(f"_{name}", ignorenulls=True).over(inside) for name in values})

    at = sign * F.col(second)
    hours = rows.groupBy(*keys, "_hour").agg(*(
        F.max_by(f"_{name}", F.when(F.col(f"_{name}").isNotNull(), at)).alias(f"_{name}") for name in values))
    outside = Window.partitionBy(*keys).orderBy(sign * F.col("_hour")).rowsBetween(Window.unboundedPreceding, -1)
    passed = hours.select(*keys, "_hour", *(F.last(f"_{name}", ignorenulls=True).over(outside).alias(f"_passed_{name}") for name in values))
    joined = found.join(passed, [*keys, "_hour"])
    return (joined.withColumns({name: F.coalesce(name, f"_passed_{name}") for name in values})
            .drop("_hour", *(f"_{name}" for name in values), *(f"_passed_{name}" for name in values)))
