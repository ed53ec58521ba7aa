"""Table-writing jobs: warehouse refreshes, late-data refreshes, the flight
state merge, reading appends and counter merges.

Each run writes into a fresh folder under ``spark.checkpoint.dir``, seeded
from the tables of ``tables_dir``, and returns the written table.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stratus.plans import landing, refresh, sinks, topics, warehouse
from stratus.plans.flight_state import dedup_key
from stratus.session import prepare
from stratus.sources.catalog import register_warehouse
from stratus.sources.store import TableStore, new_workspace
from stratus.sources.tables import read_table, table_path
from stratus.streaming import jobs as streaming

DEFAULT_CUTOFF = datetime(2026, 7, 15, tzinfo=timezone.utc)
READING_COLUMNS = ["id", "city", "latitude", "longitude", "temperature", "windspeed",
                   "winddirection", "weathercode", "event_timestamp"]
STATE_COLUMNS = ["id", "flight_number", "airline", "origin_iata", "destination_iata",
                 "scheduled_departure", "scheduled_arrival", "status", "queried_airport",
                 "fetched_at"]


def _store(spark: SparkSession, tables_dir: str, label: str) -> TableStore:
    prepare(spark)
    return TableStore(spark, new_workspace(spark, label), seed_dir=tables_dir)


def weather_warehouse_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the weather star from ``weather_raw``; returns the hourly facts."""
    store = _store(spark, tables_dir, "weather-refresh")
    refresh.refresh_weather_warehouse(store, read_table(spark, tables_dir, "weather_raw"))
    return store.read("fact_weather_hourly")


def flight_warehouse_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the flight star after the weather dates are in the shared
    date dimension; returns the daily flight facts."""
    store = _store(spark, tables_dir, "flight-refresh")
    refresh.add_weather_dates(store, read_table(spark, tables_dir, "weather_raw"))
    refresh.refresh_flight_warehouse(store, read_table(spark, tables_dir, "flight_raw"))
    return store.read("fact_flight_daily")


def _before(cutoff: datetime):
    return F.col("inserted_at").isNull() | (F.col("inserted_at") < F.lit(cutoff))


def late_weather_refresh(spark: SparkSession, tables_dir: str,
                         cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Refresh on the readings loaded before ``cutoff``, then incrementally
    on everything loaded since; returns the hourly facts."""
    store = _store(spark, tables_dir, "late-weather")
    readings = read_table(spark, tables_dir, "weather_raw")
    refresh.refresh_weather_warehouse(store, readings.where(_before(cutoff)))
    refresh.refresh_weather_warehouse(store, readings, since=cutoff)
    return store.read("fact_weather_hourly")


def late_flight_refresh(spark: SparkSession, tables_dir: str,
                        cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Flight refresh on rows loaded before ``cutoff``, then incrementally
    on the days with rows loaded or fetched since; returns the daily facts."""
    store = _store(spark, tables_dir, "late-flight")
    refresh.add_weather_dates(store, read_table(spark, tables_dir, "weather_raw"))
    flights = read_table(spark, tables_dir, "flight_raw")
    refresh.refresh_flight_warehouse(store, flights.where(_before(cutoff)))
    refresh.refresh_flight_warehouse(store, flights, since=cutoff)
    return store.read("fact_flight_daily")


def flight_state_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold the whole accepted flight feed into ``flight_raw``; returns the
    table afterwards with its dedup keys."""
    store = _store(spark, tables_dir, "flight-merge")
    sinks.upsert_flight_batch(store, read_table(spark, tables_dir, "flight_feed"), "merge", 0)
    return store.read("flight_raw").select(*STATE_COLUMNS, dedup_key().alias("dedup_key"))


def append_weather_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append every accepted weather message to ``weather_raw`` with fresh
    ids above the existing ones; returns the whole table."""
    store = _store(spark, tables_dir, "weather-append")
    sinks.load_weather_batch(store, read_table(spark, tables_dir, "weather_feed"), "append", 0)
    return store.read("weather_raw").select(*READING_COLUMNS)


def flight_star_integrity_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the flight star from ``flight_raw``, then audit it: one row per
    broken reference, repeated grain or fact id, or negative count (a
    clean refresh returns no rows)."""
    from stratus.operators.audit import flight_star_violations
    store = _store(spark, tables_dir, "flight-audit")
    refresh.add_weather_dates(store, read_table(spark, tables_dir, "weather_raw"))
    refresh.refresh_flight_warehouse(store, read_table(spark, tables_dir, "flight_raw"))
    return flight_star_violations(store.read("fact_flight_daily"), store.read("dim_airport"),
                                  store.read("dim_date"))


def landed_weather_to_warehouse(spark: SparkSession, tables_dir: str,
                                cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Land the weather responses fetched before ``cutoff``, then the rest, on one
    warehouse; returns the hourly facts by city name and date."""
    store = _store(spark, tables_dir, "landed-weather")
    landed = read_table(spark, tables_dir, "weather_responses")
    cities = read_table(spark, tables_dir, "tracked_cities")
    for batch, part in enumerate([F.col("fetched_at") < F.lit(cutoff), F.col("fetched_at") >= F.lit(cutoff)]):
        landing.land_weather(store, landed.where(part), cities, batch)
    return (store.read("fact_weather_hourly").join(store.read("dim_city"), "city_id")
            .join(store.read("dim_date"), "date_id")
            .select("city_name", "full_date", "hour", "avg_temperature", "avg_windspeed", "max_windspeed",
                    "dominant_weathercode", "reading_count"))


def landed_flights_to_warehouse(spark: SparkSession, tables_dir: str,
                                cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Land the airport boards fetched before ``cutoff``, then the rest, on one
    warehouse; returns the daily flight facts by airport codes and date."""
    store = _store(spark, tables_dir, "landed-flights")
    landed = read_table(spark, tables_dir, "flight_responses")
    routes = read_table(spark, tables_dir, "tracked_routes")
    for batch, part in enumerate([F.col("fetched_at") < F.lit(cutoff), F.col("fetched_at") >= F.lit(cutoff)]):
        landing.land_flights(store, landed.where(part), routes, batch)
    airports = store.read("dim_airport")
    origin, destination = (airports.select(F.col("airport_id").alias(f"{side}_airport_id"),
                                           F.col("iata_code").alias(f"{side}_iata"))
                           for side in ("origin", "destination"))
    return (store.read("fact_flight_daily").join(origin, "origin_airport_id")
            .join(destination, "destination_airport_id").join(store.read("dim_date"), "date_id")
            .select("origin_iata", "destination_iata", "full_date", "airline", "scheduled_flights",
                    "cancelled_flights"))


def bi_view_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh both stars, register their tables and the reporting views for SQL,
    and list every name with its number of rows."""
    store = _store(spark, tables_dir, "bi-views")
    refresh.refresh_weather_warehouse(store, read_table(spark, tables_dir, "weather_raw"))
    refresh.refresh_flight_warehouse(store, read_table(spark, tables_dir, "flight_raw"))
    return spark.sql(" UNION ALL ".join(f"SELECT '{name}' AS name, count(*) AS row_count FROM {name}"
                                        for name in register_warehouse(store)))


def side_by_side_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load one warehouse from the weather feed, the flight feed and the landed
    weather responses at the same time, while both stars are refreshed again and
    again; returns per date what the warehouse then holds of both domains."""
    store = _store(spark, tables_dir, "side-by-side")
    checkpoints = new_workspace(spark, "side-by-side-streams")
    loaded = Event()

    def load_responses() -> None:
        published = topics.publish_weather(store, read_table(spark, tables_dir, "weather_responses"),
                                           read_table(spark, tables_dir, "tracked_cities"), "responses", 0)
        sinks.load_weather_batch(store, topics.as_feed(published), "responses", 0)

    def keep_refreshing(refresh_star: Callable[[TableStore], None]) -> None:
        while not loaded.is_set():
            refresh_star(store)
            loaded.wait(1)
        refresh_star(store)

    def stream(start: Callable[..., StreamingQuery], feed: str) -> None:
        start(spark, table_path(tables_dir, feed), store, f"{checkpoints}/{feed}").awaitTermination()

    with ThreadPoolExecutor() as pool:
        refreshes = [pool.submit(keep_refreshing, star)
                     for star in (refresh.refresh_weather_warehouse, refresh.refresh_flight_warehouse)]
        loads = [pool.submit(stream, streaming.weather_ingest_stream, "weather_feed"),
                 pool.submit(stream, streaming.flight_upsert_stream, "flight_feed"), pool.submit(load_responses)]
        try:
            for load in loads:
                load.result()
        finally:
            loaded.set()
        for star in refreshes:
            star.result()
    return warehouse.facts_per_date(store.read("dim_date"), store.read("fact_weather_hourly"),
                                    store.read("fact_flight_daily"))
