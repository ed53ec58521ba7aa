"""Weather reports over the ``weather_raw`` table of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.plans import alerts
from stratus.plans import weather_views as views
from stratus.session import prepare
from stratus.sources.tables import read_table


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, tables_dir, "weather_raw")


def hourly_weather_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.hourly_weather_summary(_readings(spark, tables_dir))


def daily_climate_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.daily_climate_summary(_readings(spark, tables_dir))


def city_benchmarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.city_benchmarks(_readings(spark, tables_dir))


def latest_weather_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.latest_weather_by_city(_readings(spark, tables_dir))


def duplicate_reading_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.duplicate_reading_report(_readings(spark, tables_dir))


def dedup_weather_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.dedup_weather_readings(_readings(spark, tables_dir))


def approx_temperature_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.approx_temperature_percentiles(_readings(spark, tables_dir))


def weather_alert_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts of ``weather_raw`` joined into episodes per city and rule."""
    return alerts.alert_episodes(alerts.weather_alerts(_readings(spark, tables_dir)))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names) that
# states what each report returns; the tests compare the jobs with it.
# ``ROUND2`` is the reports' rounding: 15 significant digits, then two
# decimals half away from zero.

ROUND2 = "round(CAST(printf('%.14e', {}) AS DECIMAL(38,18)), 2)::DOUBLE"

HOURLY_WEATHER_SUMMARY_SQL = f"""
SELECT city,
       date_trunc('hour', event_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour,
       {ROUND2.format('avg(temperature)')} AS avg_temperature,
       {ROUND2.format('avg(windspeed)')} AS avg_windspeed,
       max(windspeed) AS max_windspeed,
       CAST(mode() WITHIN GROUP (ORDER BY weathercode) AS INTEGER) AS dominant_weathercode,
       count(*) AS reading_count
FROM weather_raw
GROUP BY 1, 2
ORDER BY 1, 2
"""

DAILY_CLIMATE_SUMMARY_SQL = f"""
SELECT city, CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS day,
       {ROUND2.format('min(temperature)')} AS min_temperature,
       {ROUND2.format('max(temperature)')} AS max_temperature,
       {ROUND2.format('avg(temperature)')} AS avg_temperature,
       {ROUND2.format('avg(windspeed)')} AS avg_windspeed
FROM weather_raw
GROUP BY 1, 2
ORDER BY 1, 2
"""

CITY_BENCHMARKS_SQL = f"""
SELECT city,
       {ROUND2.format('avg(temperature)')} AS overall_avg_temperature,
       {ROUND2.format('avg(windspeed)')} AS overall_avg_windspeed,
       count(*) AS total_readings
FROM weather_raw
GROUP BY city
ORDER BY overall_avg_temperature DESC NULLS FIRST
"""

LATEST_WEATHER_BY_CITY_SQL = """
SELECT city, temperature, windspeed, winddirection, weathercode, event_timestamp
FROM (SELECT *, row_number() OVER (PARTITION BY city ORDER BY event_timestamp DESC, id DESC) AS rn
      FROM weather_raw)
WHERE rn = 1
ORDER BY city
"""

DUPLICATE_READING_REPORT_SQL = """
SELECT city, sum(n)::BIGINT AS readings, count(*) AS distinct_events,
       count(*) FILTER (WHERE n >= 2) AS repeated_events, (sum(n) - count(*))::BIGINT AS extra_rows
FROM (SELECT city, event_timestamp, count(*) AS n FROM weather_raw GROUP BY 1, 2)
GROUP BY city
ORDER BY city
"""

DEDUP_WEATHER_READINGS_SQL = """
SELECT id, city, latitude, longitude, temperature, windspeed, winddirection, weathercode,
       event_timestamp, inserted_at
FROM (SELECT *, row_number() OVER (PARTITION BY city, event_timestamp ORDER BY id) AS rn
      FROM weather_raw)
WHERE rn = 1
"""

WEATHER_ALERT_EPISODES_SQL = """
WITH alerts AS (
  SELECT city, event_timestamp AS seen, unnest([
    {'type': 'high_wind', 'value': CASE WHEN windspeed > 40 THEN windspeed END},
    {'type': 'extreme_heat', 'value': CASE WHEN temperature > 40 THEN temperature END},
    {'type': 'freezing', 'value': CASE WHEN temperature < 0 THEN temperature END},
    {'type': 'thunderstorm', 'value': CASE WHEN weathercode >= 95 THEN weathercode::DOUBLE END}]) AS a
  FROM weather_raw),
marked AS (
  SELECT city, a.type AS alert_type, seen, a.value AS value,
         CASE WHEN seen - lag(seen) OVER w <= INTERVAL 1 HOUR THEN 0 ELSE 1 END AS first
  FROM alerts WHERE a.value IS NOT NULL WINDOW w AS (PARTITION BY city, a.type ORDER BY seen)),
numbered AS (
  SELECT *, sum(first) OVER (PARTITION BY city, alert_type ORDER BY seen) AS nth FROM marked)
SELECT city, alert_type, min(seen) AS episode_start, max(seen) AS episode_end, count(*) AS alerts,
       CASE WHEN alert_type = 'freezing' THEN min(value) ELSE max(value) END AS peak_value
FROM numbered GROUP BY city, alert_type, nth
"""
