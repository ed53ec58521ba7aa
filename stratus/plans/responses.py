"""Landed API responses: success split, flattening and metering.

Weather responses are either ``live`` (one ``current_weather`` object) or
``archive`` (parallel ``hourly`` arrays). Airport-board responses hold
``departures`` and ``arrivals`` arrays of nested flight objects. Each
response is parsed once into a variant; a failed or malformed response gives
nothing and never stops the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.functions import payload as J
from stratus.functions.timestamps import board_or_iso_timestamp, iso_timestamp
from stratus.operators.joins import join_small
from stratus.operators.partitioning import compute_once, spread
from stratus.sources.schemas import USAGE_ENDPOINT, USAGE_PROVIDER

READING_COLUMNS = ["city", "latitude", "longitude", "temperature", "windspeed",
                   "winddirection", "weathercode", "event_timestamp"]
SIGHTING_COLUMNS = ["flight_number", "airline", "origin_iata", "destination_iata",
                    "scheduled_departure", "scheduled_arrival", "status", "queried_airport",
                    "fetched_at"]
# Hourly archive arrays: (array key in the body, reading column).
HOURLY_ARRAYS = [("temperature_2m", "temperature"), ("windspeed_10m", "windspeed"),
                 ("winddirection_10m", "winddirection"), ("weathercode", "weathercode")]
LIVE_FIELDS = ["temperature", "windspeed", "winddirection", "weathercode"]


def succeeded() -> Column:
    """HTTP status 200-399 with a body; a null status is a failure."""
    return F.coalesce(F.col("http_status").between(200, 399) & F.col("body").isNotNull(),
                      F.lit(False))


def split_responses(responses: DataFrame) -> DataFrame:
    """Every response with ``outcome`` 'ok' or 'failed'; the body is dropped."""
    outcome = F.when(succeeded(), F.lit("ok")).otherwise(F.lit("failed"))
    return responses.select(*[c for c in responses.columns if c != "body"],
                            outcome.alias("outcome"))


def _tracked(responses: DataFrame, cities: DataFrame) -> DataFrame:
    """Successful responses of configured cities (exact name), with the
    configured coordinates."""
    cfg = cities.select("city", "latitude", "longitude")
    return join_small(spread(responses.where(succeeded())), cfg, ["city"])


def flatten_live_weather(responses: DataFrame, cities: DataFrame) -> DataFrame:
    """One reading per successful live response of a configured city whose
    ``current_weather`` holds all four measures (values may be null); the
    event time is the poll time and coordinates come from the config."""
    live = _tracked(responses.where(F.col("kind") == "live"), cities)
    cw = J.field(J.parse("body"), "current_weather")
    p = compute_once(live, *[F.col(c) for c in live.columns if c != "body"],
                     F.when(J.is_object(cw), cw).alias("_cw"))
    has_all = F.lit(True)
    for k in LIVE_FIELDS:
        has_all = has_all & J.field(F.col("_cw"), k).isNotNull()
    cwc = F.col("_cw")
    return (p.where(F.coalesce(has_all, F.lit(False)))
            .select("response_id", "city", "latitude", "longitude",
                    *[J.decimal_value(J.field(cwc, k)).alias(k) for k in LIVE_FIELDS[:3]],
                    J.integral_value(J.field(cwc, "weathercode")).alias("weathercode"),
                    F.col("fetched_at").alias("event_timestamp")))


def unpivot_hourly_weather(responses: DataFrame, cities: DataFrame) -> DataFrame:
    """One reading per entry of ``hourly.time`` of each successful archive
    response of a configured city, measures from the same position of the
    four arrays; a response with a missing array, or one shorter than
    ``time``, gives nothing, and longer arrays are cut to ``time``'s length."""
    archive = _tracked(responses.where(F.col("kind") == "archive"), cities)
    v = J.parse("body")
    hourly = J.field(v, "hourly")
    arrays = {"time": J.array_value(J.field(hourly, "time"))}
    for key, _ in HOURLY_ARRAYS:
        arrays[key] = J.array_value(J.field(hourly, key))
    p = compute_once(archive, F.col("response_id"), F.col("city"), F.col("latitude"),
                     F.col("longitude"), *[a.alias(f"_{k}") for k, a in arrays.items()])
    complete = F.col("_time").isNotNull()
    for key, _ in HOURLY_ARRAYS:
        complete = complete & F.col(f"_{key}").isNotNull() & \
            (F.size(f"_{key}") >= F.size("_time"))

    def entry(t: Column, i: Column) -> Column:
        fields = [i.cast("int").alias("pos"),
                  iso_timestamp(J.string_value(t)).alias("event_timestamp")]
        for key, col in HOURLY_ARRAYS:
            value = F.get(F.col(f"_{key}"), i)
            fields.append((J.integral_value(value) if col == "weathercode"
                           else J.decimal_value(value)).alias(col))
        return F.struct(*fields)

    rows = (p.where(F.coalesce(complete, F.lit(False)))
            .select("response_id", "city", "latitude", "longitude",
                    F.inline(F.transform("_time", entry))))
    return rows.select("response_id", "pos", "city", "latitude", "longitude", "temperature",
                       "windspeed", "winddirection", "weathercode", "event_timestamp")


def weather_responses_to_readings(responses: DataFrame, cities: DataFrame) -> DataFrame:
    """Live and archive readings together (``pos`` 0 for live), keeping the
    overlaps of repeated archive ranges."""
    live = flatten_live_weather(responses, cities).withColumn("pos", F.lit(0))
    return (unpivot_hourly_weather(responses, cities)
            .unionByName(live.select("response_id", "pos", *READING_COLUMNS)))


def live_archive_comparison(responses: DataFrame, cities: DataFrame) -> DataFrame:
    """Per city, how live readings differ from what the archive later gave for the
    same UTC hour. Of repeated archive values the one fetched last counts."""
    measures = ["temperature", "windspeed", "weathercode"]
    live = flatten_live_weather(responses, cities).withColumn("hour", F.date_trunc("hour", "event_timestamp"))
    archive = (unpivot_hourly_weather(responses, cities).join(responses.select("response_id", "fetched_at"), "response_id")
               .groupBy("city", F.col("event_timestamp").alias("hour"))
               .agg(F.max(F.struct("fetched_at", "response_id", "pos", *measures)).alias("archive")))

    def gap(measure: str) -> Column:
        return F.avg(F.abs(F.col(measure) - F.col(f"archive.{measure}"))).alias(f"{measure}_gap")

    return (live.join(archive, ["city", "hour"], "left").groupBy("city")
            .agg(F.count(F.lit(1)).alias("live_readings"), F.count("archive").alias("matched"),
                 gap("temperature"), gap("windspeed"),
                 F.count_if(F.col("weathercode") == F.col("archive.weathercode")).alias("code_agreements")))


# -------------------------------------------------------------- flight boards

def _board(responses: DataFrame) -> DataFrame:
    """Successful boards that are JSON objects, with both flight arrays
    (a missing, null or non-array side is empty)."""
    src = spread(responses.where(succeeded()))
    ok = compute_once(src, *[F.col(c) for c in src.columns if c != "body"],
                      J.parse_object("body").alias("_v")).where(F.col("_v").isNotNull())
    empty = F.array().cast("array<variant>")
    return ok.select(
        "*",
        F.coalesce(J.array_value(J.field(F.col("_v"), "departures")), empty).alias("_dep"),
        F.coalesce(J.array_value(J.field(F.col("_v"), "arrivals")), empty).alias("_arr"))


def explode_board(responses: DataFrame) -> DataFrame:
    """One row per listed flight: ``pos`` counts departures first, then
    arrivals; ``side`` names the array; ``_flight`` is the element."""
    tagged = F.concat(
        F.transform("_dep", lambda e: F.struct(F.lit("departures").alias("side"), e.alias("f"))),
        F.transform("_arr", lambda e: F.struct(F.lit("arrivals").alias("side"), e.alias("f"))))
    return (_board(responses)
            .select("response_id", "airport", "fetched_at",
                    F.posexplode(tagged).alias("pos", "_e"))
            .select("response_id", "airport", "fetched_at", F.col("pos").cast("int").alias("pos"),
                    F.col("_e.side").alias("side"), F.col("_e.f").alias("_flight")))


def explode_airport_board(responses: DataFrame) -> DataFrame:
    """``explode_board`` with each flight as JSON text."""
    return explode_board(responses).select("response_id", "airport", "fetched_at", "pos", "side",
                                           F.to_json("_flight").alias("flight"))


def flatten_flights(responses: DataFrame, times_as_sent: bool = False) -> DataFrame:
    """Every board flight as nine sighting fields read null-safely from the
    nested element; board times are minutes in UTC. ``times_as_sent`` adds the
    scheduled times' own text, which shows the unreadable ones."""
    f = F.col("_flight")

    def text(path: str) -> Column:
        return J.text_value(J.field(f, path))

    return explode_board(responses).select(
        "response_id", "pos",
        text("$.number").alias("flight_number"),
        text("$.airline.name").alias("airline"),
        text("$.departure.airport.iata").alias("origin_iata"),
        text("$.arrival.airport.iata").alias("destination_iata"),
        board_or_iso_timestamp(text("$.departure.scheduledTime.utc")).alias("scheduled_departure"),
        board_or_iso_timestamp(text("$.arrival.scheduledTime.utc")).alias("scheduled_arrival"),
        text("$.status").alias("status"),
        F.col("airport").alias("queried_airport"),
        "fetched_at",
        *([text("$.departure.scheduledTime.utc").alias("scheduled_departure_text"),
           text("$.arrival.scheduledTime.utc").alias("scheduled_arrival_text")] if times_as_sent else []))


def drop_unrouted_flights(flights: DataFrame) -> DataFrame:
    """Flights with both codes non-null and non-empty (blanks are not trimmed)."""
    return flights.where(F.coalesce((F.col("origin_iata") != "") &
                                    (F.col("destination_iata") != ""), F.lit(False)))


def filter_tracked_routes(flights: DataFrame, routes: DataFrame) -> DataFrame:
    """Flights on a configured directed route, compared exactly."""
    pairs = routes.select("origin_iata", "destination_iata").dropDuplicates()
    return join_small(flights, pairs, ["origin_iata", "destination_iata"], "left_semi")


def board_sightings(responses: DataFrame, routes: DataFrame) -> DataFrame:
    """Flatten, drop unrouted and keep tracked routes: what reaches the topic."""
    return filter_tracked_routes(drop_unrouted_flights(flatten_flights(responses)), routes)


def api_usage_deltas(responses: DataFrame) -> DataFrame:
    """Per UTC fetch date: successful board calls and the flights they
    returned, counted before any filter ({} is one request, no units)."""
    b = _board(responses)
    return (b.groupBy(F.to_date("fetched_at").alias("usage_date"))
            .agg(F.count(F.lit(1)).alias("request_count"),
                 F.sum(F.size("_dep") + F.size("_arr")).cast("long").alias("unit_count"))
            .select(F.lit(USAGE_PROVIDER).alias("provider"), F.lit(USAGE_ENDPOINT).alias("endpoint"),
                    "usage_date", "request_count", "unit_count"))
