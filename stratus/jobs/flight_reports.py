"""Flight and API-usage reports over the tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.plans import flight_views
from stratus.plans.flight_state import dedup_key
from stratus.session import prepare
from stratus.sources.tables import read_table


def _flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, tables_dir, "flight_raw")


def latest_flight_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flight_views.latest_flight_status(_flights(spark, tables_dir))


def flight_route_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flight_views.flight_route_summary(_flights(spark, tables_dir))


def api_usage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return flight_views.api_usage_summary(read_table(spark, tables_dir, "api_usage_tracker"))


def flight_dedup_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored flight's dedup key."""
    return _flights(spark, tables_dir).select("id", dedup_key().alias("dedup_key"))


def unify_split_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored flights, each once, even if it is stored by departure and by arrival time."""
    return flight_views.unify_split_flights(_flights(spark, tables_dir))


def flight_risk_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The status board with each route's cancellation rate over earlier days."""
    return flight_views.flight_risk_board(_flights(spark, tables_dir))

# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the reports return.

# 100 * part / total, rounded to two decimals half away from zero, in integers.
PCT2 = "CAST((20000 * ({0}) + ({1})) // (2 * ({1})) AS DOUBLE) / 100"

LATEST_FLIGHT_STATUS_SQL = """
SELECT flight_number, airline, origin_iata, destination_iata, scheduled_departure,
       scheduled_arrival, status, fetched_at
FROM (SELECT *, row_number() OVER (
        PARTITION BY flight_number, origin_iata, destination_iata,
                     coalesce(scheduled_departure, scheduled_arrival)
        ORDER BY fetched_at DESC, id DESC) AS rn
      FROM flight_raw)
WHERE rn = 1
ORDER BY flight_number NULLS LAST, origin_iata NULLS LAST, destination_iata NULLS LAST,
         coalesce(scheduled_departure, scheduled_arrival) NULLS LAST
"""

FLIGHT_ROUTE_SUMMARY_SQL = f"""
SELECT origin_iata, destination_iata, count(*) AS total_flights,
       count(*) FILTER (WHERE status = 'Canceled') AS cancelled_flights,
       {PCT2.format("count(*) FILTER (WHERE status = 'Canceled')", "count(*)")} AS cancellation_rate_pct
FROM flight_raw
GROUP BY 1, 2
ORDER BY 1 NULLS LAST, 2 NULLS LAST
"""

API_USAGE_SUMMARY_SQL = """
SELECT provider, endpoint, usage_date, request_count, unit_count
FROM api_usage_tracker
ORDER BY usage_date DESC NULLS FIRST
"""

# timestamptz::text in UTC: seconds, then '.' and the fraction without
# trailing zeros when it is nonzero, then '+00'.
PG_TEXT = ("strftime({0} AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') || "
           "CASE WHEN microsecond({0}) % 1000000 <> 0 THEN '.' || "
           "rtrim(lpad(CAST(microsecond({0}) % 1000000 AS VARCHAR), 6, '0'), '0') ELSE '' END "
           "|| '+00'")

FLIGHT_DEDUP_KEY_SQL = f"""
SELECT id,
       {PG_TEXT.format('coalesce(scheduled_departure, scheduled_arrival)')} || '|' ||
       coalesce(airline, '') || '|' || coalesce(origin_iata, '') || '|' ||
       coalesce(destination_iata, '') AS dedup_key
FROM flight_raw
"""

FLIGHT_RISK_BOARD_SQL = f"""
WITH board AS (
  SELECT *, CAST(coalesce(scheduled_departure, scheduled_arrival, fetched_at) AT TIME ZONE 'UTC' AS DATE) AS day
  FROM ({LATEST_FLIGHT_STATUS_SQL}))
SELECT * EXCLUDE (day),
       CASE WHEN prior_flights > 0
            THEN {PCT2.format("prior_cancelled", "greatest(prior_flights, 1)")} END AS risk_pct
FROM (SELECT b.*,
        (SELECT count(*) FROM board e WHERE e.day < b.day AND e.origin_iata IS NOT DISTINCT FROM b.origin_iata
           AND e.destination_iata IS NOT DISTINCT FROM b.destination_iata) AS prior_flights,
        (SELECT count(*) FROM board e WHERE e.day < b.day AND e.origin_iata IS NOT DISTINCT FROM b.origin_iata
           AND e.destination_iata IS NOT DISTINCT FROM b.destination_iata
           AND e.status = 'Canceled') AS prior_cancelled
      FROM board b)
"""

UNIFY_SPLIT_FLIGHTS_SQL = """
SELECT min(id) AS flight_id, flight_number, coalesce(airline, '') AS airline, origin_iata, destination_iata,
       min(scheduled_departure) AS scheduled_departure, scheduled_arrival,
       (max({'at': fetched_at, 'id': id, 'status': status})).status AS status, max(fetched_at) AS fetched_at,
       count(*) AS stored_rows
FROM flight_raw
GROUP BY flight_number, coalesce(airline, ''), origin_iata, destination_iata, scheduled_arrival,
         CASE WHEN flight_number IS NULL OR scheduled_arrival IS NULL THEN id END
"""
