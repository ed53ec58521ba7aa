"""Folding flight sightings into the stored ``flight_raw`` table.

``flight_raw`` is stored partitioned by ``flight_date`` (departure date,
else arrival date, else fetch date). A keyed flight's date is part of its
key, so a fold only rewrites the dates its sightings touch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from stratus.plans.flight_state import fold_into_state
from stratus.plans.warehouse import flight_date
from stratus.sources.store import TableStore

FLIGHT_RAW_COLUMNS = ["id", "flight_number", "airline", "origin_iata", "destination_iata",
                      "scheduled_departure", "scheduled_arrival", "status", "queried_airport",
                      "fetched_at", "inserted_at"]
# What each stored row was built from, and when (see fold_into_state).
ORDER_COLUMNS = ["first_seq", "last_seq", "updated_at"]


def merge_sightings(store: TableStore, sightings: DataFrame, id_base: int, order: str = "seq",
                    load_time: Column | None = None, mark: dict[str, int] | None = None) -> None:
    """Fold ``sightings`` (decoded, accepted, with ``order``) into the
    store's ``flight_raw``, rewriting only the touched dates."""
    dates = sightings.select(flight_date())
    whole = not store.owns("flight_raw")

    def fold() -> DataFrame:
        state = (store.read("flight_raw") if whole else
                 store.read_partitions("flight_raw", "flight_date", dates).select(*FLIGHT_RAW_COLUMNS, *ORDER_COLUMNS))
        return (fold_into_state(state, sightings, id_base, order, load_time).withColumn("flight_date", flight_date())
                .select(*FLIGHT_RAW_COLUMNS, *ORDER_COLUMNS, "flight_date"))

    store.update("flight_raw", fold, "flight_date", "whole" if whole else "partitions", mark)
