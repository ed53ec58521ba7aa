"""Warehouse dimension loads, star joins and fact builds over the tables of
a folder, returned as DataFrames without writing anything."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.numeric import pct2, round2
from stratus.operators.audit import star_integrity_violations
from stratus.operators.joins import join_small
from stratus.plans import warehouse as wh
from stratus.plans.refresh import upsert_fact_table
from stratus.sources.store import TableStore
from stratus.session import prepare
from stratus.sources.tables import Tables


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    prepare(spark)
    return Tables(spark, tables_dir)


def _store(spark: SparkSession, tables_dir: str, label: str) -> TableStore:
    return TableStore.for_run(spark, label, seed_dir=tables_dir)


def dim_city_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert the new cities of ``weather_raw`` into ``dim_city``; existing
    rows are never rewritten. Returns the dimension afterwards."""
    t = _t(spark, tables_dir)
    store = _store(spark, tables_dir, "dim-city")
    store.append_rows("dim_city", lambda: wh.new_cities(t.weather_raw, store.read("dim_city")))
    return store.read("dim_city")


def dim_date_weather_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert the dates of ``weather_raw`` that ``dim_date`` lacks."""
    t = _t(spark, tables_dir)
    store = _store(spark, tables_dir, "dim-date-weather")
    store.append_rows("dim_date", lambda: wh.new_dates(wh.weather_dates(t.weather_raw),
                                               store.read("dim_date")))
    return store.read("dim_date")


def dim_date_flight_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert the flight dates of ``flight_raw`` that ``dim_date`` lacks."""
    t = _t(spark, tables_dir)
    store = _store(spark, tables_dir, "dim-date-flight")
    store.append_rows("dim_date", lambda: wh.new_dates(wh.flight_dates(t.flight_raw),
                                               store.read("dim_date")))
    return store.read("dim_date")


def _shared_dim_date(t: Tables) -> DataFrame:
    after_weather = wh.dim_date_load(wh.weather_dates(t.weather_raw), t.dim_date).checkpoint()
    return wh.dim_date_load(wh.flight_dates(t.flight_raw), after_weather)


def dim_date_shared_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weather dates, then the flight dates still missing, inserted into
    the one shared ``dim_date``."""
    t = _t(spark, tables_dir)
    store = _store(spark, tables_dir, "dim-date-shared")
    store.append_rows("dim_date", lambda: wh.new_dates(wh.weather_dates(t.weather_raw),
                                               store.read("dim_date")))
    store.append_rows("dim_date", lambda: wh.new_dates(wh.flight_dates(t.flight_raw),
                                               store.read("dim_date")))
    return store.read("dim_date")


def dim_airport_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build ``dim_airport`` from every code of ``flight_raw`` (starting empty)."""
    t = _t(spark, tables_dir)
    store = TableStore.for_run(spark, "dim-airport")
    store.append_rows("dim_airport", lambda: wh.new_airports(t.flight_raw, store.read("dim_airport")))
    return store.read("dim_airport")


def airport_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wh.airport_codes(_t(spark, tables_dir).flight_raw)


def weather_star_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return wh.weather_star_join(t.weather_raw, t.dim_city, t.dim_date)


def flight_star_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    flights = t.flight_raw
    return wh.flight_star_join(flights, wh.dim_airport_load(flights).checkpoint(), t.dim_date)


def _loaded_weather_dims(t: Tables) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Staging scanned once into the weather grain, and the dimensions as
    the weather refresh loads them from it."""
    grain = wh.weather_grain(t.weather_raw).checkpoint()
    dim_city = t.dim_city.select(*wh.DIM_CITY_COLUMNS).unionByName(
        wh.new_cities(t.weather_raw, t.dim_city, grain=grain)).checkpoint()
    dim_date = wh.dim_date_load(wh.weather_dates(grain), t.dim_date).checkpoint()
    return grain, dim_city, dim_date


def fact_weather_hourly_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    grain, dim_city, dim_date = _loaded_weather_dims(_t(spark, tables_dir))
    return wh.fact_weather_hourly_build(None, dim_city, dim_date, grain=grain)


def fact_weather_daily_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    grain, dim_city, dim_date = _loaded_weather_dims(_t(spark, tables_dir))
    return wh.fact_weather_daily_build(None, dim_city, dim_date, grain=grain)


def fact_flight_daily_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    dim_airport = wh.dim_airport_load(t.flight_raw).checkpoint()
    dim_date = _shared_dim_date(t).checkpoint()
    return wh.fact_flight_daily_build(t.flight_raw, dim_airport, dim_date)


def fact_weather_hourly_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    grain, dim_city, dim_date = _loaded_weather_dims(t)
    build = wh.fact_weather_hourly_build(None, dim_city, dim_date, grain=grain)
    store = _store(spark, tables_dir, "fact-hourly-upsert")
    upsert_fact_table(store, "fact_weather_hourly", build, wh.HOURLY_KEYS)
    return store.read("fact_weather_hourly")


def hourly_weather_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored hourly facts with city names and calendar dates attached."""
    t = _t(spark, tables_dir)
    f = join_small(t.fact_weather_hourly, t.dim_city.select("city_id", "city_name"), ["city_id"])
    f = join_small(f, t.dim_date.select("date_id", "full_date", "is_weekend"), ["date_id"])
    return (f.select("city_name", "full_date", "is_weekend", "hour", *wh.HOURLY_MEASURES)
            .orderBy(F.asc_nulls_last("city_name"), F.asc_nulls_last("full_date"),
                     F.asc_nulls_last("hour")))


def route_daily_cancellations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily cancellation rate per route over all airlines, from the flight
    star schema."""
    t = _t(spark, tables_dir)
    dim_airport = wh.dim_airport_load(t.flight_raw).checkpoint()
    dim_date = _shared_dim_date(t).checkpoint()
    facts = wh.fact_flight_daily_build(t.flight_raw, dim_airport, dim_date)
    per_day = (facts.groupBy("origin_airport_id", "destination_airport_id", "date_id")
               .agg(F.sum("scheduled_flights").cast("long").alias("scheduled_flights"),
                    F.sum("cancelled_flights").cast("long").alias("cancelled_flights")))
    origin = dim_airport.select(F.col("airport_id").alias("origin_airport_id"),
                                F.col("iata_code").alias("origin_iata"))
    dest = dim_airport.select(F.col("airport_id").alias("destination_airport_id"),
                              F.col("iata_code").alias("destination_iata"))
    r = join_small(per_day, origin, ["origin_airport_id"])
    r = join_small(r, dest, ["destination_airport_id"])
    r = join_small(r, dim_date.select("date_id", "full_date"), ["date_id"])
    total = F.col("scheduled_flights") + F.col("cancelled_flights")
    return r.select("origin_iata", "destination_iata", "full_date", "scheduled_flights",
                    "cancelled_flights", total.alias("total_flights"),
                    pct2(F.col("cancelled_flights"), total).alias("cancellation_rate_pct"))


def weekend_climate_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekend against weekday climate per city, from the daily facts."""
    grain, dim_city, dim_date = _loaded_weather_dims(_t(spark, tables_dir))
    daily = wh.fact_weather_daily_build(None, dim_city, dim_date, grain=grain)
    d = join_small(daily, dim_city.select("city_id", "city_name"), ["city_id"])
    d = join_small(d, dim_date.select("date_id", "is_weekend"), ["date_id"])
    return (d.groupBy("city_name", "is_weekend")
            .agg(F.count(F.lit(1)).alias("days"),
                 round2(F.avg("avg_temperature")).alias("mean_avg_temperature")))


def star_integrity_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return star_integrity_violations(t.fact_weather_hourly, t.dim_city, t.dim_date)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the loads and builds return. The CTEs
# below are the dimension loads the builds depend on.

ROUND2 = "round(CAST(printf('%.14e', {}) AS DECIMAL(38,18)), 2)::DOUBLE"
PCT2 = "CAST((20000 * ({0}) + ({1})) // (2 * ({1})) AS DOUBLE) / 100"
UTC_DATE = "CAST({} AT TIME ZONE 'UTC' AS DATE)"
FLIGHT_DATE = UTC_DATE.format("coalesce(scheduled_departure, scheduled_arrival, fetched_at)")


def _date_rows(source: str, start: str) -> str:
    return (f"SELECT {start} + row_number() OVER (ORDER BY full_date) AS date_id, full_date, "
            "CAST(year(full_date) AS INTEGER) AS year, CAST(month(full_date) AS INTEGER) AS month, "
            "CAST(day(full_date) AS INTEGER) AS day, "
            "CAST(dayofweek(full_date) AS INTEGER) AS day_of_week, "
            f"dayofweek(full_date) IN (0, 6) AS is_weekend FROM {source}")


DIM_CITY_CTE = """
first_reading AS (
  SELECT city AS city_name, latitude, longitude
  FROM (SELECT city, latitude, longitude, row_number() OVER (PARTITION BY city ORDER BY id) AS rn
        FROM weather_raw) r
  WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM dim_city d WHERE d.city_name = r.city)),
dim_city_l AS (
  SELECT city_id, city_name, latitude, longitude FROM dim_city
  UNION ALL
  SELECT (SELECT coalesce(max(city_id), 0) FROM dim_city) + row_number() OVER (ORDER BY city_name),
         city_name, latitude, longitude
  FROM first_reading)"""

DIM_DATE_WEATHER_CTE = f"""
weather_dates AS (
  SELECT DISTINCT {UTC_DATE.format('event_timestamp')} AS full_date FROM weather_raw),
new_weather_dates AS (
  SELECT full_date FROM weather_dates w
  WHERE full_date IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.full_date = w.full_date)),
dim_date_w AS (
  SELECT date_id, full_date, year, month, day, day_of_week, is_weekend FROM dim_date
  UNION ALL
  {_date_rows('new_weather_dates', '(SELECT coalesce(max(date_id), 0) FROM dim_date)')})"""

DIM_DATE_FLIGHT_CTE = f"""
flight_dates AS (SELECT DISTINCT {FLIGHT_DATE} AS full_date FROM flight_raw),
new_flight_dates AS (
  SELECT full_date FROM flight_dates f
  WHERE full_date IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.full_date = f.full_date)),
dim_date_f AS (
  SELECT date_id, full_date, year, month, day, day_of_week, is_weekend FROM dim_date
  UNION ALL
  {_date_rows('new_flight_dates', '(SELECT coalesce(max(date_id), 0) FROM dim_date)')})"""

DIM_DATE_SHARED_CTE = DIM_DATE_WEATHER_CTE + f""",
flight_dates AS (SELECT DISTINCT {FLIGHT_DATE} AS full_date FROM flight_raw),
late_flight_dates AS (
  SELECT full_date FROM flight_dates f
  WHERE full_date IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_date_w d WHERE d.full_date = f.full_date)),
dim_date_s AS (
  SELECT * FROM dim_date_w
  UNION ALL
  {_date_rows('late_flight_dates', '(SELECT coalesce(max(date_id), 0) FROM dim_date_w)')})"""

DIM_AIRPORT_CTE = """
codes AS (
  SELECT origin_iata AS iata_code FROM flight_raw WHERE origin_iata IS NOT NULL
  UNION SELECT destination_iata FROM flight_raw WHERE destination_iata IS NOT NULL),
dim_airport_b AS (SELECT row_number() OVER (ORDER BY iata_code) AS airport_id, iata_code FROM codes)"""

DIM_CITY_LOAD_SQL = f"WITH {DIM_CITY_CTE}\nSELECT * FROM dim_city_l"
DIM_DATE_WEATHER_LOAD_SQL = f"WITH {DIM_DATE_WEATHER_CTE}\nSELECT * FROM dim_date_w"
DIM_DATE_FLIGHT_LOAD_SQL = f"WITH {DIM_DATE_FLIGHT_CTE}\nSELECT * FROM dim_date_f"
DIM_DATE_SHARED_LOAD_SQL = f"WITH {DIM_DATE_SHARED_CTE}\nSELECT * FROM dim_date_s"
DIM_AIRPORT_BUILD_SQL = f"WITH {DIM_AIRPORT_CTE}\nSELECT airport_id, iata_code FROM dim_airport_b"
AIRPORT_CODES_SQL = f"WITH {DIM_AIRPORT_CTE}\nSELECT iata_code FROM codes"

WEATHER_STAR_JOIN_SQL = f"""
SELECT r.id, c.city_id, d.date_id, CAST(hour(r.event_timestamp AT TIME ZONE 'UTC') AS INTEGER) AS hour
FROM weather_raw r
JOIN dim_city c ON c.city_name = r.city
JOIN dim_date d ON d.full_date = {UTC_DATE.format('r.event_timestamp')}
"""

FLIGHT_STAR_JOIN_SQL = f"""
WITH {DIM_AIRPORT_CTE}
SELECT f.id, o.airport_id AS origin_airport_id, t.airport_id AS destination_airport_id, d.date_id
FROM flight_raw f
JOIN dim_airport_b o ON o.iata_code = f.origin_iata
JOIN dim_airport_b t ON t.iata_code = f.destination_iata
JOIN dim_date d ON d.full_date = {UTC_DATE.format('coalesce(f.scheduled_departure, f.scheduled_arrival, f.fetched_at)')}
"""

FACT_WEATHER_HOURLY_BUILD_SQL = f"""
WITH {DIM_CITY_CTE}, {DIM_DATE_WEATHER_CTE}
SELECT c.city_id, d.date_id, CAST(hour(r.event_timestamp AT TIME ZONE 'UTC') AS INTEGER) AS hour,
       {ROUND2.format('avg(r.temperature)')} AS avg_temperature,
       {ROUND2.format('avg(r.windspeed)')} AS avg_windspeed,
       max(r.windspeed) AS max_windspeed,
       CAST(mode() WITHIN GROUP (ORDER BY r.weathercode) AS INTEGER) AS dominant_weathercode,
       count(*) AS reading_count
FROM weather_raw r
JOIN dim_city_l c ON c.city_name = r.city
JOIN dim_date_w d ON d.full_date = {UTC_DATE.format('r.event_timestamp')}
GROUP BY 1, 2, 3
"""

FACT_WEATHER_DAILY_BUILD_SQL = f"""
WITH {DIM_CITY_CTE}, {DIM_DATE_WEATHER_CTE}
SELECT c.city_id, d.date_id,
       {ROUND2.format('min(r.temperature)')} AS min_temperature,
       {ROUND2.format('max(r.temperature)')} AS max_temperature,
       {ROUND2.format('avg(r.temperature)')} AS avg_temperature,
       {ROUND2.format('avg(r.windspeed)')} AS avg_windspeed
FROM weather_raw r
JOIN dim_city_l c ON c.city_name = r.city
JOIN dim_date_w d ON d.full_date = {UTC_DATE.format('r.event_timestamp')}
GROUP BY 1, 2
"""

FACT_FLIGHT_DAILY_CTE = f"""{DIM_AIRPORT_CTE}, {DIM_DATE_SHARED_CTE},
fact AS (
  SELECT o.airport_id AS origin_airport_id, t.airport_id AS destination_airport_id, d.date_id,
         coalesce(f.airline, '') AS airline,
         count(*) FILTER (WHERE f.status IS DISTINCT FROM 'Canceled') AS scheduled_flights,
         count(*) FILTER (WHERE f.status = 'Canceled') AS cancelled_flights
  FROM flight_raw f
  JOIN dim_airport_b o ON o.iata_code = f.origin_iata
  JOIN dim_airport_b t ON t.iata_code = f.destination_iata
  JOIN dim_date_s d ON d.full_date = {UTC_DATE.format('coalesce(f.scheduled_departure, f.scheduled_arrival, f.fetched_at)')}
  GROUP BY 1, 2, 3, 4)"""

FACT_FLIGHT_DAILY_BUILD_SQL = f"WITH {FACT_FLIGHT_DAILY_CTE}\nSELECT * FROM fact"

HOURLY_WEATHER_REPORT_SQL = """
SELECT c.city_name, d.full_date, d.is_weekend, f.hour, f.avg_temperature, f.avg_windspeed,
       f.max_windspeed, f.dominant_weathercode, f.reading_count
FROM fact_weather_hourly f
JOIN dim_city c ON c.city_id = f.city_id
JOIN dim_date d ON d.date_id = f.date_id
ORDER BY 1, 2, 4
"""

ROUTE_DAILY_CANCELLATIONS_SQL = f"""
WITH {FACT_FLIGHT_DAILY_CTE},
per_day AS (
  SELECT origin_airport_id, destination_airport_id, date_id,
         sum(scheduled_flights)::BIGINT AS scheduled_flights,
         sum(cancelled_flights)::BIGINT AS cancelled_flights
  FROM fact GROUP BY 1, 2, 3)
SELECT o.iata_code AS origin_iata, t.iata_code AS destination_iata, d.full_date,
       p.scheduled_flights, p.cancelled_flights,
       p.scheduled_flights + p.cancelled_flights AS total_flights,
       {PCT2.format('p.cancelled_flights', 'p.scheduled_flights + p.cancelled_flights')} AS cancellation_rate_pct
FROM per_day p
JOIN dim_airport_b o ON o.airport_id = p.origin_airport_id
JOIN dim_airport_b t ON t.airport_id = p.destination_airport_id
JOIN dim_date_s d ON d.date_id = p.date_id
"""

WEEKEND_CLIMATE_COMPARISON_SQL = f"""
WITH daily AS (
  SELECT city, {UTC_DATE.format('event_timestamp')} AS full_date,
         {ROUND2.format('avg(temperature)')} AS avg_temperature
  FROM weather_raw GROUP BY 1, 2)
SELECT city AS city_name, dayofweek(full_date) IN (0, 6) AS is_weekend, count(*) AS days,
       {ROUND2.format('avg(avg_temperature)')} AS mean_avg_temperature
FROM daily
GROUP BY 1, 2
"""

STAR_INTEGRITY_AUDIT_SQL = """
SELECT 'missing_city' AS violation, fact_id FROM fact_weather_hourly f
  WHERE NOT EXISTS (SELECT 1 FROM dim_city c WHERE c.city_id = f.city_id)
UNION ALL
SELECT 'missing_date', fact_id FROM fact_weather_hourly f
  WHERE NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.date_id = f.date_id)
UNION ALL
SELECT 'duplicate_grain', fact_id FROM (
  SELECT fact_id, count(*) OVER (PARTITION BY city_id, date_id, hour) AS n FROM fact_weather_hourly)
  WHERE n > 1
UNION ALL
SELECT 'duplicate_fact_id', fact_id FROM (
  SELECT fact_id, count(*) OVER (PARTITION BY fact_id) AS n FROM fact_weather_hourly) WHERE n > 1
UNION ALL
SELECT 'bad_hour', fact_id FROM fact_weather_hourly WHERE hour IS NULL OR hour NOT BETWEEN 0 AND 23
"""
