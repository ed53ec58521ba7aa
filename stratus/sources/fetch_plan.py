"""Request plans: which API calls a poll cycle makes, as tables.

Fetching itself happens outside Spark; these plans state per city or
airport what to ask for at a given time, so the fetcher and the landed
responses can be checked against them.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _as_of(as_of: datetime | str):
    return F.lit(as_of).cast("timestamp") if isinstance(as_of, str) else F.lit(as_of)


def weather_fetch_plan(cities: DataFrame, as_of: datetime | str, days_back: int = 7) -> DataFrame:
    """Per city one live request and one archive request covering the UTC
    date of ``as_of`` and the ``days_back`` days before it, both ends included."""
    end = F.to_date(_as_of(as_of))
    live = cities.select("city", F.lit("live").alias("kind"), "latitude", "longitude",
                         F.lit(None).cast("date").alias("start_date"),
                         F.lit(None).cast("date").alias("end_date"))
    archive = cities.select("city", F.lit("archive").alias("kind"), "latitude", "longitude",
                            F.date_sub(end, days_back).alias("start_date"),
                            end.alias("end_date"))
    return live.unionByName(archive)


def flight_fetch_plan(airports: DataFrame, as_of: datetime | str, hours: int = 12) -> DataFrame:
    """Per airport a look-ahead window from ``as_of`` (truncated to the
    minute) over ``hours``, in both directions, cancelled flights excluded."""
    start = F.date_trunc("minute", _as_of(as_of))
    end = start + F.make_dt_interval(F.lit(0), F.lit(hours))
    fmt = "yyyy-MM-dd'T'HH:mm"
    return airports.select(
        "airport", start.alias("window_start"), end.alias("window_end"),
        F.concat(F.date_format(start, fmt), F.lit("/"), F.date_format(end, fmt)).alias("window_text"),
        F.lit("Both").alias("direction"), F.lit(False).alias("with_cancelled"))


def archive_gap_plan(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """The unbroken runs of hours for which a city has no reading, and the dates
    to ask the archive for.

    The period runs from the first to the last hour that any of the cities has.
    Marks just outside it make gaps at either end show like those between hours.
    """
    hour = F.floor(F.unix_seconds("event_timestamp") / 3600)
    covered = (readings.join(cities.select("city"), "city", "left_semi")
               .select("city", hour.alias("hour")).distinct().checkpoint())
    period = covered.agg(F.min("hour") - 1, F.max("hour") + 1).first()
    marks = cities.select("city", F.explode(F.array(*[F.lit(h).cast("long") for h in period])).alias("hour"))
    following = F.lead("hour").over(Window.partitionBy("city").orderBy("hour"))
    gaps = (covered.unionByName(marks.where("hour is not null")).withColumn("next", following)
            .where("next - hour > 1"))
    return (gaps.select("city", F.timestamp_seconds((F.col("hour") + 1) * 3600).alias("gap_start"),
                        F.timestamp_seconds((F.col("next") - 1) * 3600).alias("gap_end"),
                        (F.col("next") - F.col("hour") - 1).alias("missing_hours"))
            .withColumn("start_date", F.to_date("gap_start")).withColumn("end_date", F.to_date("gap_end")))
