"""One run of a whole path on a lasting warehouse: newly landed responses are
published as messages, loaded into staging from there, and the star is refreshed.

``batch`` numbers the runs of a path on one warehouse, in ascending order. A run
that stopped midway is repeated under its number and does what is missing; one
that is complete, or has no responses, changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from stratus.plans import refresh, responses, sinks, topics
from stratus.sources.store import TableStore


#: Under this name the runs' batches are known to the tables.
WRITER = "landing"


def land_weather(store: TableStore, landed: DataFrame, cities: DataFrame, batch: int) -> None:
    """Take weather responses through to the hourly and daily facts."""
    if landed.isEmpty():
        return
    store.append("weather_failed", landed.where(~responses.succeeded()), WRITER, batch)
    feed = topics.as_feed(topics.publish_weather(store, landed, cities, WRITER, batch))
    sinks.load_weather_batch(store, feed, WRITER, batch)
    refresh.refresh_weather_warehouse(store)


def land_flights(store: TableStore, landed: DataFrame, routes: DataFrame, batch: int) -> None:
    """Take airport boards through to the daily flight facts, and meter them.
    A flight whose scheduled time cannot be read is published and then rejected."""
    if landed.isEmpty():
        return
    store.append("flight_failed", landed.where(~responses.succeeded()), WRITER, batch)
    feed = topics.as_feed(topics.publish_flights(store, landed, routes, WRITER, batch))
    sinks.upsert_flight_batch(store, feed, WRITER, batch)
    sinks.apply_usage_batch(store, landed, WRITER, batch)
    refresh.refresh_flight_warehouse(store)
