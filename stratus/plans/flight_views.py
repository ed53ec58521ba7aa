"""Reporting views over stored flights (``flight_raw``) and API usage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions.numeric import pct2
from stratus.operators.latest import latest_per_key

CANCELLED = "Canceled"  # the only status text counted as a cancellation

STATUS_COLUMNS = ["flight_number", "airline", "origin_iata", "destination_iata",
                  "scheduled_departure", "scheduled_arrival", "status", "fetched_at"]


def is_cancelled():
    """Status exactly 'Canceled' (case-sensitive); null is not cancelled."""
    return F.coalesce(F.col("status") == F.lit(CANCELLED), F.lit(False))


def latest_flight_status(flights: DataFrame) -> DataFrame:
    """Status board: per flight number, route and scheduled time (departure,
    else arrival) the row fetched last, the highest id among ties. Nulls in
    the grouping values group together; airline is not compared."""
    grouped = flights.withColumn(
        "_when", F.coalesce("scheduled_departure", "scheduled_arrival"))
    keys = ["flight_number", "origin_iata", "destination_iata", "_when"]
    latest = latest_per_key(grouped, keys, ["fetched_at", "id"],
                            [c for c in STATUS_COLUMNS if c not in keys])
    return (latest.orderBy(*[F.asc_nulls_last(k) for k in keys])
            .select(*STATUS_COLUMNS))


def flight_route_summary(flights: DataFrame) -> DataFrame:
    """Per directed route: stored flights, cancelled flights and the
    cancellation rate in percent (exact, two decimals)."""
    return (flights.groupBy("origin_iata", "destination_iata")
            .agg(F.count(F.lit(1)).alias("total_flights"),
                 F.count_if(is_cancelled()).alias("cancelled_flights"))
            .withColumn("cancellation_rate_pct", pct2("cancelled_flights", "total_flights"))
            .orderBy(F.asc_nulls_last("origin_iata"), F.asc_nulls_last("destination_iata")))


def api_usage_summary(tracker: DataFrame) -> DataFrame:
    """Daily API counters, newest day first."""
    return (tracker.select("provider", "endpoint", "usage_date", "request_count", "unit_count")
            .orderBy(F.desc_nulls_first("usage_date")))


def flight_sighting_counts(sightings: DataFrame, order: str = "seq") -> DataFrame:
    """Per dedup key (null keys left out): sightings, first and last fetch
    time, distinct non-null statuses and the status of the last sighting.

    ``sightings`` carries ``dedup_key``, ``fetched_at``, ``status`` and the
    arrival-order column.
    """
    keyed = sightings.where(F.col("dedup_key").isNotNull())
    per_status = (keyed.groupBy("dedup_key", "status")
                  .agg(F.count(F.lit(1)).alias("_n"),
                       F.min("fetched_at").alias("_first"),
                       F.max("fetched_at").alias("_last"),
                       F.max(order).alias("_last_order")))
    return (per_status.groupBy("dedup_key")
            .agg(F.sum("_n").cast("long").alias("sightings"),
                 F.min("_first").alias("first_fetched_at"),
                 F.max("_last").alias("last_fetched_at"),
                 F.count("status").alias("statuses"),
                 F.max_by("status", "_last_order").alias("last_status")))


def unify_split_flights(flights: DataFrame) -> DataFrame:
    """Unite flights stored twice, once by departure and once by arrival time.

    Rows with a flight number and an arrival time are one flight if these, the
    airline (null as empty) and both codes agree; every other row stands alone. A
    flight has its rows' lowest id and earliest departure, and status and fetch time
    of the row fetched last, the highest id among ties.
    """
    keys = ["flight_number", "airline", "origin_iata", "destination_iata", "scheduled_arrival"]
    alone = F.when(F.col("flight_number").isNull() | F.col("scheduled_arrival").isNull(), F.col("id"))
    return (flights.withColumns({"airline": F.coalesce("airline", F.lit("")), "_alone": alone}).groupBy(*keys, "_alone")
            .agg(F.min("id").alias("flight_id"), F.min("scheduled_departure").alias("scheduled_departure"),
                 F.max(F.struct("fetched_at", "id", "status")).alias("_last"), F.count(F.lit(1)).alias("stored_rows"))
            .select("flight_id", *keys[:4], "scheduled_departure", "scheduled_arrival", "_last.status", "_last.fetched_at",
                    "stored_rows"))


def flight_risk_training_rows(sightings: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """One row per flight and horizon (hours before departure) at which something was
    known of it: sightings so far, the last status and the number of different ones;
    and the outcome, whether its very last status is a cancellation.

    ``sightings`` carries ``dedup_key``, ``seq``, ``published_at``,
    ``scheduled_departure`` and ``status``. A message counts from its publication on.
    All messages form one more horizon, the outcome, so the feed is read once.
    """
    ahead = F.unix_micros("scheduled_departure") - F.unix_micros("published_at")
    reached = F.filter(F.array(*[F.lit(h) for h in horizons]), lambda h: ahead >= h * F.lit(3_600_000_000))
    known = (sightings.where("scheduled_departure is not null")
             .select("dedup_key", "scheduled_departure", "status", "seq",
                     F.explode(F.array_append(reached, F.lit(None).cast("int"))).alias("horizon_hours")))
    flight = ["dedup_key", "scheduled_departure"]
    by_status = (known.groupBy(*flight, "horizon_hours", "status")
                 .agg(F.count(F.lit(1)).alias("n"), F.max("seq").alias("last")))
    rows = (by_status.groupBy(*flight, "horizon_hours")
            .agg(F.sum("n").alias("sightings"), F.max_by("status", "last").alias("status"),
                 F.count("status").alias("statuses_seen")))
    outcome = F.bool_or(F.col("horizon_hours").isNull() & is_cancelled()).over(Window.partitionBy("dedup_key"))
    return (rows.withColumn("cancelled", outcome).where("horizon_hours is not null")
            .select("dedup_key", "horizon_hours", "scheduled_departure", "sightings", "status", "statuses_seen", "cancelled"))


def flight_risk_board(flights: DataFrame) -> DataFrame:
    """The status board with each route's cancellations over all earlier days.

    Flights are counted per route and day first, so the running totals pass over
    a route's days, not its flights. A flight's own day never counts.
    """
    board = latest_flight_status(flights).withColumn(
        "_day", F.to_date(F.coalesce("scheduled_departure", "scheduled_arrival", "fetched_at")))
    route = ["origin_iata", "destination_iata"]
    earlier = Window.partitionBy(*route).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    daily = (board.groupBy(*route, "_day")
             .agg(F.count(F.lit(1)).alias("_flights"), F.count_if(is_cancelled()).alias("_cancelled"))
             .select(*[F.col(c).alias(f"_{c}") for c in route], F.col("_day").alias("_date"),
                     F.coalesce(F.sum("_flights").over(earlier), F.lit(0)).alias("prior_flights"),
                     F.coalesce(F.sum("_cancelled").over(earlier), F.lit(0)).alias("prior_cancelled")))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in route] + [F.col("_day").eqNullSafe(F.col("_date"))]
    return (board.join(daily, same)
            .select(*STATUS_COLUMNS, "prior_flights", "prior_cancelled",
                    pct2("prior_cancelled", "prior_flights").alias("risk_pct")))


def flight_status_transitions(sightings: DataFrame) -> DataFrame:
    """The distinct statuses of each flight in the order they were first seen.

    ``sightings`` carries ``dedup_key``, ``status`` and ``fetched_at``; rows
    without a key or status are left out. Equal times go by status text.
    """
    seen = (sightings.where("dedup_key is not null and status is not null")
            .groupBy("dedup_key", "status").agg(F.min("fetched_at").alias("first_seen_at")))
    steps = Window.partitionBy("dedup_key").orderBy("first_seen_at", "status")
    return seen.select("dedup_key", F.row_number().over(steps).alias("step"), "status", "first_seen_at")


def api_quota_watch(tracker: DataFrame, request_cap: int = 5000, unit_cap: int = 100_000) -> DataFrame:
    """Month-to-date requests and units per provider and day, and their share of
    the monthly caps in percent (over 100 once a cap is passed)."""
    month = (Window.partitionBy("provider", F.trunc("usage_date", "month")).orderBy("usage_date")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (tracker.groupBy("provider", "usage_date")
            .agg(F.sum("request_count").alias("_requests"), F.sum("unit_count").alias("_units"))
            .select("provider", "usage_date", F.sum("_requests").over(month).alias("month_requests"),
                    F.sum("_units").over(month).alias("month_units"))
            .withColumn("request_pct", pct2("month_requests", F.lit(request_cap)))
            .withColumn("unit_pct", pct2("month_units", F.lit(unit_cap))))


def weather_cancellations(flights: DataFrame, homes: DataFrame, hourly: DataFrame) -> DataFrame:
    """Cancellations by the weather code at the departure airport.

    ``homes`` gives the city of each airport (``origin_iata``, ``city``); flights
    from elsewhere or without a departure time are left out. ``hourly`` is the
    hourly weather summary; a flight in an hour without a code has a null one.
    """
    departing = (flights.where("scheduled_departure is not null").join(homes, "origin_iata")
                 .withColumn("hour", F.date_trunc("hour", "scheduled_departure")))
    codes = hourly.select("city", "hour", F.col("dominant_weathercode").alias("weathercode"))
    return (departing.join(codes, ["city", "hour"], "left").groupBy("origin_iata", "weathercode")
            .agg(F.count(F.lit(1)).alias("flights"), F.count_if(is_cancelled()).alias("cancelled_flights"))
            .withColumn("cancellation_rate_pct", pct2("cancelled_flights", "flights")))
