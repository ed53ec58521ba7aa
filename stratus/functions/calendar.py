"""Calendar attributes of the date dimension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_attributes(d: Column | str) -> list[Column]:
    """``year, month, day, day_of_week, is_weekend`` of a date; days of the
    week run from 0 (Sunday) to 6 (Saturday), weekends being 0 and 6."""
    c = F.col(d) if isinstance(d, str) else d
    dow = (F.dayofweek(c) - 1).cast("int")
    return [F.year(c).cast("int").alias("year"),
            F.month(c).cast("int").alias("month"),
            F.dayofmonth(c).cast("int").alias("day"),
            dow.alias("day_of_week"),
            dow.isin(0, 6).alias("is_weekend")]
