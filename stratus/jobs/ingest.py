"""Feed and response processing over the tables of a folder (no writes)."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.plans import flight_views, messages, responses, sinks, topics
from stratus.plans.flight_state import dedup_key
from stratus.session import prepare
from stratus.sources import fetch_plan
from stratus.sources.store import TableStore
from stratus.sources.tables import Tables

DEFAULT_AS_OF = datetime(2026, 7, 1, 12, 34, 56, tzinfo=timezone.utc)


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    prepare(spark)
    return Tables(spark, tables_dir)


def decode_weather_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.decode_weather_messages(_t(spark, tables_dir).weather_feed)


def decode_flight_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.decode_flight_messages(_t(spark, tables_dir).flight_feed)


def validate_readings_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.validate_readings_strict(_t(spark, tables_dir).weather_feed)


def _checked_with_rejects(spark: SparkSession, checked: DataFrame, label: str) -> DataFrame:
    """Store the verdicts (with the raw value of rejected messages) once,
    quarantine the rejected messages from that stored copy, and return the
    verdicts; the checks themselves run a single time."""
    store = TableStore.for_run(spark, label)
    store.write_full("verdicts", checked.select(
        "seq", "published_at", "accepted", "reason",
        F.when(~F.col("accepted"), F.col("value")).alias("value")))
    verdicts = store.read("verdicts")
    sinks.quarantine_rejects(store, verdicts, "rejects", "check", 0)
    return verdicts.select("seq", "accepted", "reason")


def enforce_weather_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging-table verdict per weather message; rejects are written with
    their raw value and reason."""
    checked = messages.enforce_weather_constraints(_t(spark, tables_dir).weather_feed)
    return _checked_with_rejects(spark, checked, "weather-rejects")


def enforce_flight_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging-table verdict per flight message; rejects are written with
    their raw value and reason."""
    checked = messages.enforce_flight_constraints(_t(spark, tables_dir).flight_feed)
    return _checked_with_rejects(spark, checked, "flight-rejects")


def normalize_weather_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.normalize_weather_timestamps(_t(spark, tables_dir).weather_feed)


def normalize_flight_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.normalize_flight_timestamps(_t(spark, tables_dir).flight_feed)


def _published(spark: SparkSession, encoded: DataFrame, label: str) -> DataFrame:
    """Write messages to a topic folder (Parquet ``id, value``) and read them back."""
    store = TableStore.for_run(spark, label)
    store.write_full("topic", encoded)
    return store.read("topic")


def encode_weather_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings published as weather topic messages."""
    return _published(spark, messages.encode_weather_messages(_t(spark, tables_dir).weather_raw),
                      "weather-topic")


def encode_flight_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored flights published as flight topic messages."""
    return _published(spark, messages.encode_flight_messages(_t(spark, tables_dir).flight_raw),
                      "flight-topic")


def weather_reject_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per publication day: messages, accepted, rejected, strictly invalid."""
    both = messages.weather_message_checks(_t(spark, tables_dir).weather_feed)
    return (both.groupBy(F.to_date("published_at").alias("publish_date"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if("accepted").alias("accepted"),
                 F.count_if(~F.col("accepted")).alias("rejected"),
                 F.count_if(~F.col("valid")).alias("strict_invalid"))
            .orderBy("publish_date"))


def flight_reject_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per publication day: messages, accepted, rejected, and accepted
    messages without a dedup key (neither time)."""
    checked = messages.enforce_flight_constraints(_t(spark, tables_dir).flight_feed)
    no_key = (F.col("accepted") & F.col("scheduled_departure").isNull()
              & F.col("scheduled_arrival").isNull())
    return (checked.groupBy(F.to_date("published_at").alias("publish_date"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if("accepted").alias("accepted"),
                 F.count_if(~F.col("accepted")).alias("rejected"),
                 F.count_if(no_key).alias("null_key"))
            .orderBy("publish_date"))


def flight_sighting_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    sightings = messages.accepted_sightings(_t(spark, tables_dir).flight_feed) \
        .withColumn("dedup_key", dedup_key())
    return flight_views.flight_sighting_counts(sightings)


def flight_risk_training_rows(spark: SparkSession, tables_dir: str,
                              horizons: tuple[int, ...] = (6, 3, 1)) -> DataFrame:
    """What the feed had told about each flight some hours before departure."""
    checked = messages.enforce_flight_constraints(_t(spark, tables_dir).flight_feed)
    return flight_views.flight_risk_training_rows(
        checked.where("accepted").withColumn("dedup_key", dedup_key()), horizons)


def live_archive_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far live readings and later archive values disagree, per city."""
    t = _t(spark, tables_dir)
    return responses.live_archive_comparison(t.weather_responses, t.tracked_cities)


def publish_topics(spark: SparkSession, tables_dir: str, partitions: int = 4) -> DataFrame:
    """Publish all landed responses to their topics; returns where each message lies."""
    t = _t(spark, tables_dir)
    store = TableStore.for_run(spark, "topics")
    weather = topics.publish_weather(store, t.weather_responses, t.tracked_cities, "publish", 0, partitions)
    flights = topics.publish_flights(store, t.flight_responses, t.tracked_routes, "publish", 0, partitions)
    return (weather.withColumn("topic", F.lit("weather-raw")).unionByName(flights.withColumn("topic", F.lit("flight-raw")))
            .select("topic", "response_id", "pos", "message_key", "partition", "offset"))


def approx_distinct_flights_per_route_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per route and scheduled day: exact sightings and an approximate count
    of distinct flights (HyperLogLog++, about 1% relative error)."""
    sightings = messages.accepted_sightings(_t(spark, tables_dir).flight_feed) \
        .withColumn("dedup_key", dedup_key()).where(F.col("dedup_key").isNotNull())
    day = F.to_date(F.coalesce("scheduled_departure", "scheduled_arrival"))
    return (sightings.groupBy("origin_iata", "destination_iata", day.alias("day"))
            .agg(F.approx_count_distinct("dedup_key", 0.01).alias("approx_flights"),
                 F.count(F.lit(1)).alias("sightings")))


def _split_keeping_failures(spark: SparkSession, landed: DataFrame, label: str) -> DataFrame:
    """Outcome per response; failed calls are kept aside, body included."""
    store = TableStore.for_run(spark, label)
    store.write_full("failed", landed.where(~responses.succeeded()))
    return responses.split_responses(landed)


def split_weather_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _split_keeping_failures(spark, _t(spark, tables_dir).weather_responses,
                                   "weather-failed")


def split_flight_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _split_keeping_failures(spark, _t(spark, tables_dir).flight_responses,
                                   "flight-failed")


def flatten_live_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return responses.flatten_live_weather(t.weather_responses, t.tracked_cities)


def unpivot_hourly_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return responses.unpivot_hourly_weather(t.weather_responses, t.tracked_cities)


def explode_airport_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    return responses.explode_airport_board(_t(spark, tables_dir).flight_responses)


def flatten_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return responses.flatten_flights(_t(spark, tables_dir).flight_responses)


def drop_unrouted_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return responses.drop_unrouted_flights(
        responses.flatten_flights(_t(spark, tables_dir).flight_responses))


def filter_tracked_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return responses.board_sightings(t.flight_responses, t.tracked_routes)


def api_usage_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return responses.api_usage_deltas(_t(spark, tables_dir).flight_responses)


def api_usage_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add this folder's board responses, as one batch of deltas, into the
    usage counters and write them back; returns the counters afterwards."""
    t = _t(spark, tables_dir)
    store = TableStore.for_run(spark, "usage-merge", seed_dir=tables_dir)
    sinks.apply_usage_batch(store, t.flight_responses, "merge", 0)
    return store.read("api_usage_tracker").select(
        "provider", "endpoint", "usage_date", "request_count", "unit_count")


def weather_fetch_plan(spark: SparkSession, tables_dir: str,
                       as_of: datetime = DEFAULT_AS_OF, days_back: int = 7) -> DataFrame:
    return fetch_plan.weather_fetch_plan(_t(spark, tables_dir).tracked_cities, as_of, days_back)


def flight_fetch_plan(spark: SparkSession, tables_dir: str,
                      as_of: datetime = DEFAULT_AS_OF, hours: int = 12) -> DataFrame:
    airports = _t(spark, tables_dir).flight_responses.select("airport").distinct()
    return fetch_plan.flight_fetch_plan(airports, as_of, hours)


def archive_gap_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive requests for the hours that tracked cities lack."""
    t = _t(spark, tables_dir)
    return fetch_plan.archive_gap_plan(t.weather_raw, t.tracked_cities)


def flight_status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order in which each flight of the feed took its statuses."""
    sightings = messages.accepted_sightings(_t(spark, tables_dir).flight_feed)
    return flight_views.flight_status_transitions(sightings.withColumn("dedup_key", dedup_key()))


def api_quota_watch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of the monthly API caps is used, day by day, after this folder's
    board responses are metered."""
    return flight_views.api_quota_watch(api_usage_merge(spark, tables_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what some of these jobs return.

SPLIT_WEATHER_RESPONSES_SQL = """
SELECT response_id, city, kind, fetched_at, http_status,
       CASE WHEN http_status BETWEEN 200 AND 399 AND body IS NOT NULL THEN 'ok' ELSE 'failed' END
         AS outcome
FROM weather_responses
"""

SPLIT_FLIGHT_RESPONSES_SQL = """
SELECT response_id, airport, fetched_at, http_status,
       CASE WHEN http_status BETWEEN 200 AND 399 AND body IS NOT NULL THEN 'ok' ELSE 'failed' END
         AS outcome
FROM flight_responses
"""

WEATHER_FETCH_PLAN_SQL = """
SELECT city, 'live' AS kind, latitude, longitude, CAST(NULL AS DATE) AS start_date,
       CAST(NULL AS DATE) AS end_date
FROM tracked_cities
UNION ALL
SELECT city, 'archive', latitude, longitude, DATE '2026-07-01' - 7, DATE '2026-07-01'
FROM tracked_cities
"""

FLIGHT_FETCH_PLAN_SQL = """
SELECT DISTINCT airport,
       TIMESTAMPTZ '2026-07-01 12:34:00+00' AS window_start,
       TIMESTAMPTZ '2026-07-02 00:34:00+00' AS window_end,
       '2026-07-01T12:34/2026-07-02T00:34' AS window_text,
       'Both' AS direction, false AS with_cancelled
FROM flight_responses
"""

# Successful boards that are JSON objects, with the number of flights listed.
_BOARDS = """
boards AS (
  SELECT CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS usage_date,
         coalesce(CASE WHEN json_type(body, '$.departures') = 'ARRAY'
                       THEN json_array_length(body, '$.departures') END, 0)
       + coalesce(CASE WHEN json_type(body, '$.arrivals') = 'ARRAY'
                       THEN json_array_length(body, '$.arrivals') END, 0) AS units
  FROM flight_responses
  WHERE http_status BETWEEN 200 AND 399 AND body IS NOT NULL
    AND json_valid(body) AND json_type(body) = 'OBJECT'),
deltas AS (
  SELECT 'aerodatabox' AS provider, 'flights_by_airport' AS endpoint, usage_date,
         count(*) AS request_count, sum(units)::BIGINT AS unit_count
  FROM boards GROUP BY usage_date)"""

API_USAGE_DELTAS_SQL = f"WITH {_BOARDS}\nSELECT * FROM deltas"

API_USAGE_MERGE_SQL = f"""
WITH {_BOARDS}
SELECT provider, endpoint, usage_date, sum(request_count)::BIGINT AS request_count,
       sum(unit_count)::BIGINT AS unit_count
FROM (SELECT provider, endpoint, usage_date, request_count, unit_count FROM api_usage_tracker
      UNION ALL SELECT * FROM deltas)
GROUP BY 1, 2, 3
"""


def weather_feed_lag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publication lag of accepted weather messages per publication day."""
    from stratus.plans.weather_views import feed_lag_report
    checked = messages.enforce_weather_constraints(_t(spark, tables_dir).weather_feed)
    return feed_lag_report(checked.where("accepted"))

ARCHIVE_GAP_PLAN_SQL = """
WITH covered AS (
  SELECT DISTINCT city, date_trunc('hour', event_timestamp AT TIME ZONE 'UTC') AS h
  FROM weather_raw WHERE city IN (SELECT city FROM tracked_cities)),
missing AS (
  SELECT city, h, h - INTERVAL 1 HOUR * row_number() OVER (PARTITION BY city ORDER BY h) AS run
  FROM (SELECT city, unnest(generate_series((SELECT min(h) FROM covered), (SELECT max(h) FROM covered),
                                            INTERVAL 1 HOUR)) AS h FROM tracked_cities)
  ANTI JOIN covered USING (city, h))
SELECT city, min(h) AT TIME ZONE 'UTC', max(h) AT TIME ZONE 'UTC', count(*), CAST(min(h) AS DATE),
       CAST(max(h) AS DATE)
FROM missing GROUP BY city, run
"""
