"""Message topics kept as tables, where no broker runs.

As on a broker, messages with equal keys share a partition and keep their order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.operators.keys import max_id, number_consecutively
from stratus.plans import messages, responses
from stratus.plans.flight_state import dedup_key
from stratus.sources.store import TableStore

#: The order in which messages reach a topic.
ORDER = ["fetched_at", "response_id", "pos"]


def publish(store: TableStore, topic: str, rows: DataFrame, key: Column, value: Column, writer: str, batch: int,
            partitions: int = 4) -> DataFrame:
    """Publish one message per row and return them as found on the topic:
    ``response_id, pos, message_key, partition, offset, published_at, value``.

    Offsets ascend in ``ORDER`` over the whole topic. A batch that the topic already
    has from ``writer`` is not published again, only returned.
    """
    if store.applied(topic, writer) < batch:
        earlier = store.written(topic)
        start = -1 if earlier is None or earlier.isEmpty() else max_id(earlier, "offset")
        numbered = number_consecutively(rows.select(*ORDER, key.alias("message_key"), value.alias("value")), ORDER,
                                        start, "offset")
        store.append(topic, numbered.select(
            "response_id", "pos", "message_key",
            F.pmod(F.xxhash64(F.coalesce("message_key", F.col("offset").cast("string"))), F.lit(partitions)).cast("int")
            .alias("partition"), "offset", F.current_timestamp().alias("published_at"), "value",
            F.lit(f"{writer}-{batch}").alias("run")), writer, batch, "run", clustered=True)
    return store.written(topic).where(F.col("run") == f"{writer}-{batch}").drop("run")


def publish_weather(store: TableStore, landed: DataFrame, cities: DataFrame, writer: str, batch: int,
                    partitions: int = 4) -> DataFrame:
    """Publish the readings of landed weather responses, keyed by city."""
    readings = responses.weather_responses_to_readings(landed, cities)
    rows = readings.join(landed.select("response_id", "fetched_at"), "response_id")
    return publish(store, "weather-raw", rows, F.col("city"), messages.weather_message_value(), writer, batch, partitions)


def publish_flights(store: TableStore, landed: DataFrame, routes: DataFrame, writer: str, batch: int,
                    partitions: int = 4) -> DataFrame:
    """Publish the sightings on tracked routes of landed airport boards, keyed by
    flight. Scheduled times are sent as they came, readable or not."""
    flights = responses.flatten_flights(landed, times_as_sent=True)
    tracked = responses.filter_tracked_routes(responses.drop_unrouted_flights(flights), routes)
    value = messages.flight_message_value({k: f"{k}_text" for k in ("scheduled_departure", "scheduled_arrival")})
    return publish(store, "flight-raw", tracked, dedup_key(), value, writer, batch, partitions)


def as_feed(published: DataFrame) -> DataFrame:
    """Published messages with the columns of a feed."""
    return published.select(F.col("offset").alias("seq"), "published_at", "value")
