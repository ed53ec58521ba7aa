"""Reporting views over weather readings (the ``weather_raw`` staging table).

Each function takes readings with at least ``city, temperature, windspeed,
winddirection, weathercode, event_timestamp`` (and ``id`` where ties are
broken by load order) and returns the report, sorted as a BI tool lists it.
Cities compare as exact text: case, white space and Unicode matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.functions.numeric import round2
from stratus.operators.latest import latest_per_key


#: Beyond every weather code, so that of equally frequent codes the smallest counts most.
_LARGEST_CODE = (1 << 31) - 1


def counts_by_code(readings: DataFrame, *keys: Column | str) -> DataFrame:
    """Sums, counts and extremes of readings per group and weather code.

    They can be added up to whole groups or over several loads (``add_counts``), and
    they leave the dominant code of a group to be found among a few counts.
    """
    return (readings.groupBy(*keys, "weathercode")
            .agg(F.sum("temperature").alias("t_sum"), F.count("temperature").alias("t_n"),
                 F.min("temperature").alias("t_min"), F.max("temperature").alias("t_max"),
                 F.sum("windspeed").alias("w_sum"), F.count("windspeed").alias("w_n"),
                 F.max("windspeed").alias("w_max"), F.min("id").alias("first_id"),
                 F.count(F.lit(1)).alias("reading_count")))


def add_counts(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Add up counts per ``keys``; without the weather code among them, also find
    the dominant one: the most frequent, of equally frequent ones the smallest."""
    sums = [F.sum(c).alias(c) for c in ("t_sum", "t_n", "w_sum", "w_n", "reading_count")]
    ends = [F.min(c).alias(c) for c in ("t_min", "first_id")] + [F.max(c).alias(c) for c in ("t_max", "w_max")]
    code = F.col("weathercode").cast("long")
    weight = F.max(F.when(code.isNotNull(), F.shiftleft("reading_count", 32) + (_LARGEST_CODE - code)))
    dominant = (_LARGEST_CODE - weight.bitwiseAND(F.lit((1 << 32) - 1))).cast("int").alias("dominant_weathercode")
    return counts.groupBy(*keys).agg(*sums, *ends, *([] if "weathercode" in keys else [dominant]))


def mean(measure: str) -> Column:
    """Mean of the temperature (``t``) or wind speed (``w``) of added-up counts."""
    return F.when(F.col(f"{measure}_n") > 0, F.col(f"{measure}_sum") / F.col(f"{measure}_n"))


def hourly_weather_summary(readings: DataFrame) -> DataFrame:
    """Per city and UTC hour: rounded mean temperature and wind, peak wind
    (not rounded), dominant weather code (most frequent, smallest on a tie)
    and the count of all readings, duplicates and null measures included."""
    counts = counts_by_code(readings, "city", F.date_trunc("hour", "event_timestamp").alias("hour"))
    return (add_counts(counts, ["city", "hour"])
            .select("city", "hour", round2(mean("t")).alias("avg_temperature"), round2(mean("w")).alias("avg_windspeed"),
                    F.col("w_max").alias("max_windspeed"), "dominant_weathercode", "reading_count")
            .orderBy(F.asc_nulls_last("city"), F.asc_nulls_last("hour")))


def daily_climate_summary(readings: DataFrame) -> DataFrame:
    """Per city and UTC day: rounded min, max and mean temperature and mean
    wind, computed from the readings themselves (never from hourly means)."""
    return (readings
            .groupBy("city", F.to_date("event_timestamp").alias("day"))
            .agg(round2(F.min("temperature")).alias("min_temperature"),
                 round2(F.max("temperature")).alias("max_temperature"),
                 round2(F.avg("temperature")).alias("avg_temperature"),
                 round2(F.avg("windspeed")).alias("avg_windspeed"))
            .orderBy(F.asc_nulls_last("city"), F.asc_nulls_last("day")))


def city_benchmarks(readings: DataFrame) -> DataFrame:
    """All-time rounded mean temperature and wind and reading count per city,
    warmest first (a city without temperatures first of all)."""
    return (readings.groupBy("city")
            .agg(round2(F.avg("temperature")).alias("overall_avg_temperature"),
                 round2(F.avg("windspeed")).alias("overall_avg_windspeed"),
                 F.count(F.lit(1)).alias("total_readings"))
            .orderBy(F.desc_nulls_first("overall_avg_temperature"), F.asc_nulls_last("city")))


LATEST_COLUMNS = ["temperature", "windspeed", "winddirection", "weathercode", "event_timestamp"]


def latest_weather_by_city(readings: DataFrame) -> DataFrame:
    """The whole latest reading of each city by event time, the highest id
    among ties; a reading loaded late counts by its event time."""
    latest = latest_per_key(readings, ["city"], ["event_timestamp", "id"], LATEST_COLUMNS)
    return latest.select("city", *LATEST_COLUMNS).orderBy(F.asc_nulls_last("city"))


def duplicate_reading_report(readings: DataFrame) -> DataFrame:
    """Backfill replays per city: readings, distinct event times, event times
    held by two or more readings, and the surplus rows.

    Two grouped aggregations; the first collapses each (city, time) before
    the per-city shuffle, so a dominant city costs one row per event time.
    """
    per_time = readings.groupBy("city", "event_timestamp").agg(F.count(F.lit(1)).alias("n"))
    return (per_time.groupBy("city")
            .agg(F.sum("n").cast("long").alias("readings"),
                 F.count(F.lit(1)).alias("distinct_events"),
                 F.count_if(F.col("n") >= 2).alias("repeated_events"))
            .withColumn("extra_rows", F.col("readings") - F.col("distinct_events"))
            .orderBy(F.asc_nulls_last("city")))


def dedup_weather_readings(readings: DataFrame) -> DataFrame:
    """Opt-in deduplication: per exact (city, event_timestamp), the reading
    with the lowest id, all columns unchanged."""
    cols = [c for c in readings.columns]
    first = (readings.groupBy("city", "event_timestamp")
             .agg(F.min(F.struct("id", *[c for c in cols if c not in
                                           ("id", "city", "event_timestamp")])).alias("_r")))
    return first.select(*[F.col("_r")[c].alias(c) if c not in ("city", "event_timestamp")
                          else F.col(c) for c in cols])


def approx_temperature_percentiles(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of non-null temperatures per
    city and UTC day, with the exact count.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so a
    hot city is summarised map-side; ``accuracy`` bounds the rank error at
    about n / accuracy.
    """
    return (readings.where(F.col("temperature").isNotNull())
            .groupBy("city", F.to_date("event_timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("temperature", [0.5, 0.95], accuracy).alias("_p"))
            .select("city", "day", "n", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p95")))


def window_counts(readings: DataFrame, duration: str = "1 hour") -> DataFrame:
    """Counts per city, tumbling event-time window and weather code."""
    counts = counts_by_code(readings, "city", F.window("event_timestamp", duration).alias("w"))
    return counts.select("city", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                         *[c for c in counts.columns if c not in ("city", "w")])


def aggregates_of_windows(counts: DataFrame) -> DataFrame:
    """Per window of ``window_counts``: unrounded mean temperature, peak wind and
    dominant code."""
    return (add_counts(counts, ["city", "window_start", "window_end"])
            .select("city", "window_start", "window_end", mean("t").alias("avg_temperature"),
                    F.col("w_max").alias("max_windspeed"), "dominant_weathercode"))


def windowed_weather_aggregates(readings: DataFrame, duration: str = "1 hour") -> DataFrame:
    """The window aggregates of all ``readings`` at once."""
    return aggregates_of_windows(window_counts(readings, duration))


# Publication-lag buckets of the feed lag report: (column, upper bound in hours).
LAG_BUCKETS = [("within_1h", 1), ("within_1d", 24), ("within_7d", 24 * 7)]


def feed_lag_report(readings: DataFrame) -> DataFrame:
    """Per UTC publication day of accepted weather messages: how long after
    the reading's own time it was published, as exact counts per lag bucket
    (cumulative) plus the count beyond a week and the largest lag in hours.

    Live readings publish within seconds; backfilled ones days later. The
    spread tells how far back a late-data refresh has to reach.
    ``readings`` carries ``published_at`` and ``event_timestamp``.
    """
    lag = (F.unix_micros("published_at") - F.unix_micros("event_timestamp")) / F.lit(3.6e9)
    r = readings.where(F.col("event_timestamp").isNotNull()).withColumn("_lag", lag)
    counts = [F.count_if(F.col("_lag") <= hours).alias(name) for name, hours in LAG_BUCKETS]
    return (r.groupBy(F.to_date("published_at").alias("publish_date"))
            .agg(F.count(F.lit(1)).alias("readings"), *counts,
                 F.count_if(F.col("_lag") > LAG_BUCKETS[-1][1]).alias("later"),
                 F.max("_lag").alias("max_lag_hours"))
            .orderBy("publish_date"))
