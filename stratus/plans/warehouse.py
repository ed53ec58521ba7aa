"""Star-schema warehouse: dimension loads, fact builds and fact upserts.

Dimensions are insert-only: a natural key already present keeps its row and
id, new members are numbered after the largest id in natural-key order.
Facts are recomputed from staging for the grains that have rows and merged
into the stored facts: grains the build lacks keep their rows, recomputed
grains keep their ``fact_id``, new grains get an id derived from the grain.

Facts are aggregated on the natural keys (city text, UTC date, hour) before
the dimension lookups, so the joins see one row per grain, not per reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions.calendar import date_attributes
from stratus.functions.numeric import round2
from stratus.operators.joins import join_small
from stratus.operators.keys import grain_id, max_id, number_consecutively
from stratus.operators.merge import insert_if_absent, upsert_by_key
from stratus.plans.flight_views import is_cancelled
from stratus.plans.weather_views import add_counts, counts_by_code, mean

DIM_CITY_COLUMNS = ["city_id", "city_name", "latitude", "longitude"]
DIM_DATE_COLUMNS = ["date_id", "full_date", "year", "month", "day", "day_of_week", "is_weekend"]
HOURLY_MEASURES = ["avg_temperature", "avg_windspeed", "max_windspeed",
                   "dominant_weathercode", "reading_count"]
DAILY_MEASURES = ["min_temperature", "max_temperature", "avg_temperature", "avg_windspeed"]


# ------------------------------------------------------------ weather grain

def weather_grain(readings: DataFrame) -> DataFrame:
    """One row per exact city text, UTC date and hour with mergeable partial
    measures: sums, counts, extremes, the dominant code, the row count and
    the lowest id.

    A refresh scans staging once into this grain; dimensions, hourly facts
    and daily facts all derive from it. Daily means are sums of hourly sums
    over sums of counts, i.e. means of the readings, not of hourly means.
    """
    return add_counts(counts_by_code(readings, F.col("city").alias("city_name"),
                                     F.to_date("event_timestamp").alias("full_date"),
                                     F.hour("event_timestamp").cast("int").alias("hour")),
                      ["city_name", "full_date", "hour"])


def hourly_measures_of_grain(grain: DataFrame) -> DataFrame:
    return grain.select("city_name", "full_date", "hour",
                        round2(mean("t")).alias("avg_temperature"),
                        round2(mean("w")).alias("avg_windspeed"),
                        F.col("w_max").alias("max_windspeed"), "dominant_weathercode",
                        "reading_count")


def daily_measures_of_grain(grain: DataFrame) -> DataFrame:
    return (grain.groupBy("city_name", "full_date")
            .agg(F.min("t_min").alias("_tmin"), F.max("t_max").alias("_tmax"),
                 F.sum("t_sum").alias("t_sum"), F.sum("t_n").alias("t_n"),
                 F.sum("w_sum").alias("w_sum"), F.sum("w_n").alias("w_n"))
            .select("city_name", "full_date",
                    round2(F.col("_tmin")).alias("min_temperature"),
                    round2(F.col("_tmax")).alias("max_temperature"),
                    round2(mean("t")).alias("avg_temperature"),
                    round2(mean("w")).alias("avg_windspeed")))


# ---------------------------------------------------------------- dimensions

def new_cities(readings: DataFrame, dim_city: DataFrame, grain: DataFrame | None = None) -> DataFrame:
    """Cities of the readings that ``dim_city`` lacks (exact names), with the
    coordinates of each city's lowest-id reading, numbered after the largest
    ``city_id`` in code-point order of the name. ``grain`` is that of the readings,
    if it is at hand; then they are read again only for cities that are new."""
    cities = (readings.groupBy(F.col("city").alias("city_name")).agg(F.min("id").alias("first_id")) if grain is None
              else grain.groupBy("city_name").agg(F.min("first_id").alias("first_id")))
    fresh = insert_if_absent(dim_city, cities, ["city_name"])
    if fresh.isEmpty():
        return dim_city.select(*DIM_CITY_COLUMNS).limit(0)
    first = readings.select(F.col("id").alias("first_id"), "latitude", "longitude")
    return _numbered(join_small(first, fresh, ["first_id"]), "city_name", dim_city, "city_id").select(*DIM_CITY_COLUMNS)


def _numbered(fresh: DataFrame, key: str, existing: DataFrame, id_col: str) -> DataFrame:
    """New members numbered after the largest existing id; an empty set of
    new members skips the numbering jobs."""
    if fresh.isEmpty():
        return fresh.withColumn(id_col, F.lit(None).cast("long"))
    return number_consecutively(fresh, [key], max_id(existing, id_col), id_col)


def dim_city_load(readings: DataFrame, dim_city: DataFrame) -> DataFrame:
    """``dim_city`` with the new cities of the readings added."""
    return dim_city.select(*DIM_CITY_COLUMNS).unionByName(new_cities(readings, dim_city))


def weather_dates(readings: DataFrame) -> DataFrame:
    if "full_date" in readings.columns:  # a weather grain
        return readings.select("full_date").distinct()
    return readings.select(F.to_date("event_timestamp").alias("full_date")).distinct()


def flight_date():
    """A stored flight's date: UTC date of departure, else arrival, else fetch."""
    return F.to_date(F.coalesce("scheduled_departure", "scheduled_arrival", "fetched_at"))


def flight_dates(flights: DataFrame) -> DataFrame:
    return flights.select(flight_date().alias("full_date")).distinct()


def new_dates(dates: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Dates ``dim_date`` lacks, numbered after the largest ``date_id`` in date
    order, with their calendar attributes; no gaps are filled."""
    fresh = insert_if_absent(dim_date, dates.where(F.col("full_date").isNotNull()), ["full_date"])
    numbered = _numbered(fresh, "full_date", dim_date, "date_id")
    return numbered.select("date_id", "full_date", *date_attributes("full_date"))


def dim_date_load(dates: DataFrame, dim_date: DataFrame) -> DataFrame:
    return dim_date.select(*DIM_DATE_COLUMNS).unionByName(new_dates(dates, dim_date))


def airport_codes(flights: DataFrame) -> DataFrame:
    """Distinct non-null codes at either end of stored flights, in one scan."""
    return (flights.select(F.explode(F.array("origin_iata", "destination_iata")).alias("iata_code"))
            .where(F.col("iata_code").isNotNull()).distinct())


def new_airports(flights: DataFrame, dim_airport: DataFrame) -> DataFrame:
    """Codes of the flights that ``dim_airport`` lacks, numbered after its
    largest id in code-point order."""
    fresh = insert_if_absent(dim_airport, airport_codes(flights), ["iata_code"])
    return _numbered(fresh, "iata_code", dim_airport, "airport_id").select("airport_id", "iata_code")


def dim_airport_load(flights: DataFrame, dim_airport: DataFrame | None = None) -> DataFrame:
    """The airport dimension with every code of the flights; new codes are
    numbered after the largest id in code-point order."""
    codes = airport_codes(flights)
    if dim_airport is None:
        fresh, start, existing = codes, 0, None
    else:
        fresh = insert_if_absent(dim_airport, codes, ["iata_code"])
        start, existing = max_id(dim_airport, "airport_id"), dim_airport
    numbered = number_consecutively(fresh, ["iata_code"], start, "airport_id") \
        .select("airport_id", "iata_code")
    return numbered if existing is None else existing.select("airport_id", "iata_code") \
        .unionByName(numbered)


# --------------------------------------------------------------- star joins

def weather_star_join(readings: DataFrame, dim_city: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Reading id with city_id (exact name), date_id (UTC event date) and
    UTC hour; readings without both matches drop out."""
    r = readings.select("id", F.col("city").alias("city_name"),
                        F.to_date("event_timestamp").alias("full_date"),
                        F.hour("event_timestamp").cast("int").alias("hour"))
    r = join_small(r, dim_city.select("city_id", "city_name"), ["city_name"])
    r = join_small(r, dim_date.select("date_id", "full_date"), ["full_date"])
    return r.select("id", "city_id", "date_id", "hour")


def flight_star_join(flights: DataFrame, dim_airport: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Flight id with origin and destination airport ids and date id."""
    f = flights.select("id", "origin_iata", "destination_iata", flight_date().alias("full_date"))
    origin = dim_airport.select(F.col("airport_id").alias("origin_airport_id"),
                                F.col("iata_code").alias("origin_iata"))
    dest = dim_airport.select(F.col("airport_id").alias("destination_airport_id"),
                              F.col("iata_code").alias("destination_iata"))
    f = join_small(f, origin, ["origin_iata"])
    f = join_small(f, dest, ["destination_iata"])
    f = join_small(f, dim_date.select("date_id", "full_date"), ["full_date"])
    return f.select("id", "origin_airport_id", "destination_airport_id", "date_id")


# -------------------------------------------------------------- fact builds

def _attach_city_date(grains: DataFrame, dim_city: DataFrame, dim_date: DataFrame) -> DataFrame:
    g = join_small(grains, dim_city.select("city_id", "city_name"), ["city_name"])
    return join_small(g, dim_date.select("date_id", "full_date"), ["full_date"])


def fact_weather_hourly_build(readings: DataFrame | None, dim_city: DataFrame,
                              dim_date: DataFrame, grain: DataFrame | None = None) -> DataFrame:
    """Hourly facts keyed by (city_id, date_id, hour), without fact ids."""
    measures = hourly_measures_of_grain(weather_grain(readings) if grain is None else grain)
    facts = _attach_city_date(measures, dim_city, dim_date)
    return facts.select("city_id", "date_id", "hour", *HOURLY_MEASURES)


def fact_weather_daily_build(readings: DataFrame | None, dim_city: DataFrame,
                             dim_date: DataFrame, grain: DataFrame | None = None) -> DataFrame:
    """Daily facts keyed by (city_id, date_id), without fact ids."""
    measures = daily_measures_of_grain(weather_grain(readings) if grain is None else grain)
    facts = _attach_city_date(measures, dim_city, dim_date)
    return facts.select("city_id", "date_id", *DAILY_MEASURES)


def daily_flight_counts_by_code(flights: DataFrame) -> DataFrame:
    """Per origin and destination code, flight date and airline (null as
    empty): flights not cancelled (null status included) and cancelled."""
    return (flights.groupBy("origin_iata", "destination_iata", flight_date().alias("full_date"),
                            F.coalesce(F.col("airline"), F.lit("")).alias("airline"))
            .agg(F.count_if(~is_cancelled()).alias("scheduled_flights"),
                 F.count_if(is_cancelled()).alias("cancelled_flights")))


def fact_flight_daily_build(flights: DataFrame, dim_airport: DataFrame,
                            dim_date: DataFrame) -> DataFrame:
    """Daily flight facts keyed by airport ids, date id and airline."""
    return facts_of_flight_counts(daily_flight_counts_by_code(flights), dim_airport, dim_date)


def facts_of_flight_counts(counts: DataFrame, dim_airport: DataFrame, dim_date: DataFrame) -> DataFrame:
    """``daily_flight_counts_by_code`` with ids in place of codes and dates."""
    origin = dim_airport.select(F.col("airport_id").alias("origin_airport_id"),
                                F.col("iata_code").alias("origin_iata"))
    dest = dim_airport.select(F.col("airport_id").alias("destination_airport_id"),
                              F.col("iata_code").alias("destination_iata"))
    c = join_small(counts, origin, ["origin_iata"])
    c = join_small(c, dest, ["destination_iata"])
    c = join_small(c, dim_date.select("date_id", "full_date"), ["full_date"])
    return c.select("origin_airport_id", "destination_airport_id", "date_id", "airline",
                    "scheduled_flights", "cancelled_flights")


def facts_per_date(dim_date: DataFrame, hourly: DataFrame, flights: DataFrame) -> DataFrame:
    """What the warehouse holds per calendar date: readings and city-hours, scheduled
    and cancelled flights; 0 where it has none."""
    weather = hourly.groupBy("date_id").agg(F.sum(F.coalesce("reading_count", F.lit(0))).alias("readings"),
                                            F.count(F.lit(1)).alias("city_hours"))
    counts = flights.groupBy("date_id").agg(F.sum("scheduled_flights").alias("scheduled_flights"),
                                            F.sum("cancelled_flights").alias("cancelled_flights"))
    return (dim_date.join(weather, "date_id", "left").join(counts, "date_id", "left")
            .na.fill(0, ["readings", "city_hours", "scheduled_flights", "cancelled_flights"])
            .select("full_date", "readings", "city_hours", "scheduled_flights", "cancelled_flights"))


# -------------------------------------------------------------- fact merges

HOURLY_KEYS = ["city_id", "date_id", "hour"]
DAILY_KEYS = ["city_id", "date_id"]
FLIGHT_KEYS = ["origin_airport_id", "destination_airport_id", "date_id", "airline"]


def upsert_facts(stored: DataFrame | None, build: DataFrame, keys: list[str]) -> DataFrame:
    """Merge a fact build into stored facts: stored grains the build lacks
    stay as they are; built grains take the new measures and keep their
    ``fact_id``; new grains get ``grain_id(keys)``."""
    built = build.withColumn("fact_id", grain_id(*keys))
    cols = ["fact_id", *[c for c in build.columns]]
    built = built.select(*cols)
    if stored is None:
        return built
    return upsert_by_key(stored.select(*cols), built, keys, keep_from_target=["fact_id"])
