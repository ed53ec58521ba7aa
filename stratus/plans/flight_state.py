"""Flight current state: the dedup key and the keyed fold of sightings.

A stored flight is identified by its schedule time (departure, else
arrival), airline and route. Sightings fold into the state in arrival order:
the first sighting of a key fixes its details, the last one supplies the
status and fetch time, even when that status is null or the fetch older.
Sightings with neither time have no key and are each kept as a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.functions.timestamps import pg_timestamptz_text
from stratus.operators.joins import join_small
from stratus.operators.merge import first_and_last

DETAIL_COLUMNS = ["flight_number", "airline", "origin_iata", "destination_iata",
                  "scheduled_departure", "scheduled_arrival", "queried_airport"]
LAST_COLUMNS = ["status", "fetched_at"]
STATE_COLUMNS = ["flight_number", "airline", "origin_iata", "destination_iata",
                 "scheduled_departure", "scheduled_arrival", "status", "queried_airport",
                 "fetched_at"]


def dedup_key() -> Column:
    """``time|airline|origin|destination``: the time is the departure, else
    the arrival, as UTC ``timestamptz`` text; null strings count as empty.
    Null when the flight has neither time. Flight number is not part of it."""
    when = F.coalesce(F.col("scheduled_departure"), F.col("scheduled_arrival"))
    return F.concat(pg_timestamptz_text(when), F.lit("|"),
                    F.coalesce(F.col("airline"), F.lit("")), F.lit("|"),
                    F.coalesce(F.col("origin_iata"), F.lit("")), F.lit("|"),
                    F.coalesce(F.col("destination_iata"), F.lit("")))


def keep_tracked_routes(flights: DataFrame, routes: DataFrame) -> DataFrame:
    """Flights whose directed (origin, destination) pair is configured,
    compared exactly (direction and case matter)."""
    pairs = routes.select("origin_iata", "destination_iata").dropDuplicates()
    return join_small(flights, pairs, ["origin_iata", "destination_iata"], "left_semi")


def fold_into_empty_state(events: DataFrame, order: str = "seq") -> DataFrame:
    """Fold sightings into an empty table; returns the nine state columns
    and ``dedup_key`` (no ids)."""
    keyed = events.withColumn("dedup_key", dedup_key())
    agg = first_and_last(keyed, "dedup_key", order, DETAIL_COLUMNS, LAST_COLUMNS)
    folded = agg.select(*[F.col("_first")[c].alias(c) if c not in LAST_COLUMNS
                          else F.col("_last")[c].alias(c) for c in STATE_COLUMNS],
                        F.col("_key").alias("dedup_key"))
    unkeyed = keyed.where(F.col("dedup_key").isNull()).select(*STATE_COLUMNS, "dedup_key")
    return folded.unionByName(unkeyed)


def fold_into_state(state: DataFrame, events: DataFrame, id_base: int,
                    order: str = "seq", load_time: Column | None = None) -> DataFrame:
    """Fold sightings into an existing ``flight_raw`` state.

    An existing key keeps its row but takes status and fetched_at from its
    highest-``order`` sighting; a new key becomes a row from its first and
    last sightings; each null-key sighting is appended. New rows get
    ``id = id_base + order`` of their first sighting (unique because
    ``order`` is) and keep it for good; so do existing rows, and their
    ``inserted_at``, which is ``load_time`` (default now) for new ones.

    Rows made by a fold remember the ``first_seq`` and ``last_seq`` they were
    built from, so a later fold only overrides them with an older first
    sighting or a newer last one. Apart from ids, the result then depends only on
    the set of sightings, not on how they are cut into batches or in which order
    the batches arrive, and folding a batch again changes nothing. Rows without
    these columns (loaded before any fold) count as older than every
    sighting for the status and as first for the details. ``updated_at`` is the
    ``load_time`` of the last fold that changed or made a row.
    """
    load_time = load_time if load_time is not None else F.current_timestamp()
    st = state.withColumn("dedup_key", dedup_key())
    for c, t in (("inserted_at", "timestamp"), ("first_seq", "long"), ("last_seq", "long"),
                 ("updated_at", "timestamp")):
        if c not in st.columns:
            st = st.withColumn(c, F.lit(None).cast(t))
    keyed_events = events.withColumn("dedup_key", dedup_key())
    agg = first_and_last(keyed_events, "dedup_key", order, DETAIL_COLUMNS, LAST_COLUMNS)

    s = st.where(F.col("dedup_key").isNotNull()).alias("s")
    a = agg.alias("a")
    joined = s.join(a, F.col("s.dedup_key") == F.col("a._key"), "full_outer")
    is_new = F.col("s.dedup_key").isNull()
    seen = F.col("a._key").isNotNull()
    newer_last = seen & (is_new | F.col("s.last_seq").isNull()
                         | (F.col("a._last_order") > F.col("s.last_seq")))
    older_first = seen & (is_new | (F.col("s.first_seq").isNotNull()
                                    & (F.col("a._first_order") < F.col("s.first_seq"))))
    out = [F.coalesce("s.id", F.lit(id_base) + F.col("a._first_order")).cast("long").alias("id")]
    for c in STATE_COLUMNS:
        if c in LAST_COLUMNS:
            out.append(F.when(newer_last, F.col("a._last")[c]).otherwise(F.col(f"s.{c}")).alias(c))
        else:
            out.append(F.when(older_first, F.col("a._first")[c]).otherwise(F.col(f"s.{c}")).alias(c))
    out.append(F.when(is_new, load_time).otherwise(F.col("s.inserted_at")).alias("inserted_at"))
    out.append(F.coalesce(F.col("s.dedup_key"), F.col("a._key")).alias("dedup_key"))
    out.append(F.when(older_first, F.col("a._first_order"))
               .otherwise(F.col("s.first_seq")).alias("first_seq"))
    out.append(F.when(newer_last, F.col("a._last_order"))
               .otherwise(F.col("s.last_seq")).alias("last_seq"))
    out.append(F.when(newer_last | older_first, load_time)
               .otherwise(F.col("s.updated_at")).alias("updated_at"))
    merged = joined.select(*out)

    cols = ["id", *STATE_COLUMNS, "inserted_at", "dedup_key", "first_seq", "last_seq",
            "updated_at"]
    old_unkeyed = st.where(F.col("dedup_key").isNull()).select(*cols)
    # A null-key sighting's id comes from its arrival order, so folding the
    # same sightings again (a replayed batch) finds its row and adds nothing.
    new_unkeyed = (keyed_events.where(F.col("dedup_key").isNull())
                   .withColumn("id", (F.lit(id_base) + F.col(order)).cast("long"))
                   .withColumn("inserted_at", load_time)
                   .withColumn("first_seq", F.col(order).cast("long"))
                   .withColumn("last_seq", F.col(order).cast("long"))
                   .withColumn("updated_at", load_time)
                   .select(*cols)
                   .join(old_unkeyed.select("id"), "id", "left_anti")
                   .select(*cols))
    return merged.unionByName(old_unkeyed).unionByName(new_unkeyed)
