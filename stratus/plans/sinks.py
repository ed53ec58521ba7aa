"""Batch-level writes shared by the batch jobs and the streams.

Each function applies one batch (a whole table in a batch job, one micro-batch in
a stream) to a ``TableStore``. ``writer`` names who delivers it: a stream, or a job
that numbers its runs. A batch that a table already has from its writer changes
nothing there, so a delivery that stopped midway can be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.operators.keys import grain_id
from stratus.operators.latest import latest_per_key
from stratus.plans import alerts as alert_rules
from stratus.plans import messages, responses, weather_views
from stratus.plans.flight_merge import merge_sightings
from stratus.sources.store import TableStore

READING_COLUMNS = ["id", "city", "latitude", "longitude", "temperature", "windspeed",
                   "winddirection", "weathercode", "event_timestamp"]
USAGE_KEYS = ["provider", "endpoint", "usage_date"]
REJECT_COLUMNS = ["seq", "published_at", "value", "reason"]


def id_base(store: TableStore, table: str, feed: DataFrame) -> int | None:
    """What to add to ``seq`` for ids above all that the table has given out; none
    for an empty feed."""
    first, last = feed.agg(F.min("seq"), F.max("seq")).first()
    return None if first is None else store.reserve_ids(table, last - first + 1) + 1 - first


def load_weather_batch(store: TableStore, feed: DataFrame, writer: str, batch: int) -> None:
    """Append accepted weather messages to ``weather_raw`` (new ids in ``seq`` order,
    ``inserted_at`` the load time, ``seq`` kept), by event date, and rejected ones
    with their raw value and reason to ``weather_rejects``."""
    checked = messages.enforce_weather_constraints(feed).persist()
    quarantine_rejects(store, checked, "weather_rejects", writer, batch)
    if store.applied("weather_raw", writer) < batch and (base := id_base(store, "weather_raw", feed)) is not None:
        accepted = (checked.where("accepted")
                    .withColumns({"id": (F.lit(base) + F.col("seq")).cast("long"),
                                  "inserted_at": F.current_timestamp(), "event_date": F.to_date("event_timestamp")})
                    .select(*READING_COLUMNS, "inserted_at", "seq", "event_date"))
        store.append("weather_raw", accepted, writer, batch, "event_date")
    checked.unpersist()


def upsert_flight_batch(store: TableStore, feed: DataFrame, writer: str, batch: int) -> None:
    """Fold accepted flight messages into ``flight_raw`` and quarantine the
    rejected ones in ``flight_rejects``."""
    checked = messages.enforce_flight_constraints(feed).persist()
    quarantine_rejects(store, checked, "flight_rejects", writer, batch)
    if store.applied("flight_raw", writer) < batch and (base := id_base(store, "flight_raw", feed)) is not None:
        merge_sightings(store, checked.where("accepted").select("seq", *messages.SIGHTING_COLUMNS), base,
                        mark={writer: batch})
    checked.unpersist()


def quarantine_rejects(store: TableStore, checked: DataFrame, table: str, writer: str, batch: int) -> None:
    """Append the rejected rows of a constraint check with value and reason."""
    store.append(table, checked.where(~F.col("accepted")).select(*REJECT_COLUMNS), writer, batch)


def write_alerts_batch(store: TableStore, readings: DataFrame, writer: str, batch: int,
                       rules: list[alert_rules.Rule] | None = None) -> None:
    """Append the alerts of a batch of readings to ``weather_alerts``."""
    store.append("weather_alerts", alert_rules.weather_alerts(readings, rules), writer, batch)


def apply_usage_batch(store: TableStore, board_responses: DataFrame, writer: str, batch: int) -> None:
    """Add a batch's daily usage to ``api_usage_tracker``. Only days that the batch
    touches are read and written; existing rows keep their ids, new ones get one
    from their key, and ``updated_at`` is refreshed on touched rows."""
    deltas = responses.api_usage_deltas(board_responses).checkpoint()
    whole = not store.owns("api_usage_tracker")

    def add() -> DataFrame | None:
        if deltas.isEmpty():
            return None
        now = (store.read("api_usage_tracker") if whole
               else store.read_partitions("api_usage_tracker", "usage_date", deltas.select("usage_date")))
        both = now.withColumn("new", F.lit(False)).unionByName(
            deltas.withColumn("new", F.lit(True)), allowMissingColumns=True)
        return (both.groupBy(*USAGE_KEYS)
                .agg(F.max("id").alias("id"), F.sum("request_count").cast("long").alias("request_count"),
                     F.sum("unit_count").cast("long").alias("unit_count"), F.max("updated_at").alias("updated_at"),
                     F.bool_or("new").alias("new"))
                .select(F.coalesce("id", grain_id(*USAGE_KEYS)).alias("id"), *USAGE_KEYS, "request_count", "unit_count",
                        F.when(F.col("new"), F.current_timestamp()).otherwise(F.col("updated_at")).alias("updated_at")))

    store.update("api_usage_tracker", add, "usage_date", "whole" if whole else "partitions", mark={writer: batch})


def count_windows_batch(store: TableStore, readings: DataFrame, writer: str, batch: int,
                        duration: str = "1 hour") -> None:
    """Add a batch of readings to the window aggregates per city.

    ``weather_window_counts`` keeps sums, counts and peaks per window and weather
    code. They add up whenever a reading arrives, so no stream state is needed, and
    ``weather_aggregates`` is derived from them for the dates that the batch touches.
    """
    new = weather_views.window_counts(readings, duration).withColumn("window_date", F.to_date("window_start")).checkpoint()
    dates = new.select("window_date")

    def add() -> DataFrame | None:
        if new.isEmpty():
            return None
        now = store.read_partitions("weather_window_counts", "window_date", dates) if store.has("weather_window_counts") else None
        return new if now is None else weather_views.add_counts(
            now.unionByName(new), ["city", "window_start", "window_end", "window_date", "weathercode"])

    def derive() -> DataFrame | None:
        if new.isEmpty():
            return None
        return weather_views.aggregates_of_windows(
            store.read_partitions("weather_window_counts", "window_date", dates)).withColumn(
            "window_date", F.to_date("window_start"))

    store.update("weather_window_counts", add, "window_date", mark={writer: batch})
    store.update("weather_aggregates", derive, "window_date", mark={writer: batch})


def keep_latest_batch(store: TableStore, readings: DataFrame, writer: str, batch: int) -> None:
    """Keep each city's latest reading by event time (of equal times the one with
    the largest id) in ``latest_weather``; an older one that arrives late never wins."""
    columns = [c for c in weather_views.LATEST_COLUMNS if c != "event_timestamp"]
    new = readings.select("city", "event_timestamp", "id", *columns)

    def latest() -> DataFrame:
        now = store.written("latest_weather")
        rows = new if now is None else now.unionByName(new)
        return latest_per_key(rows, ["city"], ["event_timestamp", "id"])

    store.update("latest_weather", latest, how="whole", mark={writer: batch})
