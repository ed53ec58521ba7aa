"""The two message feeds: decoding, constraint checks and encoding.

A weather message is a flat JSON reading; a flight message carries nine
string fields. Both are decoded from one variant parse per message.
Constraint checks mirror what the staging tables accept, so a bad message
is set aside with a reason while later messages still load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.functions import payload as J
from stratus.functions.timestamps import board_or_iso_timestamp, iso_timestamp, iso_utc_text
from stratus.operators.partitioning import compute_once, spread
from stratus.sources.schemas import (FLIGHT_FIELD_MAX, FLIGHT_MESSAGE_KEYS,
                                     WEATHER_CITY_MAX, WEATHER_MESSAGE_KEYS)

WEATHER_MEASURES = ["latitude", "longitude", "temperature", "windspeed", "winddirection"]
READING_COLUMNS = ["city", *WEATHER_MEASURES, "weathercode", "event_timestamp"]
FLIGHT_TIMES = ["scheduled_departure", "scheduled_arrival", "fetched_at"]
SIGHTING_COLUMNS = list(FLIGHT_MESSAGE_KEYS)


def _parsed(feed: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Feed rows with ``_v``, the parsed message (null when malformed or not
    an object), and each key's field and JSON type, each computed once."""
    parsed = spread(feed).withColumn("_v", J.parse_object("value"))
    return J.with_types(J.with_fields(parsed, "_v", keys), keys)


def _missing(keys: tuple[str, ...]) -> Column:
    return F.filter(F.array(*[F.when(~J.present(k), F.lit(k)) for k in sorted(keys)]),
                    lambda k: k.isNotNull())


def _first_failure(*checks: tuple[Column, str]) -> Column:
    """The message of the first failing check (``check`` true means failed)."""
    out = None
    for failed, message in checks:
        out = (F.when(failed, F.lit(message)) if out is None
               else out.when(failed, F.lit(message)))
    return out


def _passthrough(feed: DataFrame) -> list[Column]:
    return [F.col(c) for c in feed.columns if c not in ("seq", "value")]


# ------------------------------------------------------------------ weather

def _weather_fields() -> list[Column]:
    return ([J.string_of("city").alias("city")]
            + [J.decimal_of(m).alias(m) for m in WEATHER_MEASURES]
            + [J.integral_of("weathercode").alias("weathercode"),
               iso_timestamp(J.string_of("timestamp")).alias("event_timestamp")])


def decode_weather_messages(feed: DataFrame) -> DataFrame:
    """One row per message: ``malformed`` when not a JSON object, the sorted
    list of absent keys, and the typed fields (null when absent, JSON null
    or not convertible)."""
    p = _parsed(feed, WEATHER_MESSAGE_KEYS)
    malformed = F.col("_v").isNull()
    return p.select("seq", malformed.alias("malformed"),
                    F.when(~malformed, _missing(WEATHER_MESSAGE_KEYS)).alias("missing_keys"),
                    *_weather_fields())


def _weather_rejection() -> Column:
    city = J.string_of("city")
    checks = [(F.col("_v").isNull(), "not a JSON object"),
              (F.size(_missing(WEATHER_MESSAGE_KEYS)) > 0, "missing keys"),
              (city.isNull(), "city is null or not a string"),
              (F.length(city) > WEATHER_CITY_MAX,
               f"city longer than {WEATHER_CITY_MAX} characters"),
              (iso_timestamp(J.string_of("timestamp")).isNull(),
               "timestamp missing or not ISO-8601")]
    for m in WEATHER_MEASURES:
        checks.append((~J.decimal_ok_of(m), f"{m} is not a number"))
    checks.append((~(J.is_null_of("weathercode") | J.integral_of("weathercode").isNotNull()),
                   "weathercode is not an integer"))
    return _first_failure(*checks)


def enforce_weather_constraints(feed: DataFrame) -> DataFrame:
    """Per message: ``accepted`` when the staging table takes it, else the
    first failed rule as ``reason``; also the raw value and decoded fields
    so callers can load the accepted and quarantine the rejected.

    The result passes a generator (``compute_once``), so a filter on
    ``accepted`` runs after the checks instead of repeating them.
    """
    p = _parsed(feed, WEATHER_MESSAGE_KEYS)
    checked = compute_once(p, F.col("seq"), _weather_rejection().alias("reason"), F.col("value"),
                           *_passthrough(feed), *_weather_fields())
    return checked.select("seq", F.col("reason").isNull().alias("accepted"), "reason", "value",
                          *[c for c in checked.columns if c not in ("seq", "reason", "value")])


def accepted_readings(feed: DataFrame) -> DataFrame:
    """Decoded readings of the accepted weather messages, with ``seq``."""
    checked = enforce_weather_constraints(feed)
    return checked.where("accepted").select("seq", *READING_COLUMNS)


def _strictly_valid() -> Column:
    ok = (F.col("_v").isNotNull()
          & J.string_of("city").isNotNull()
          & iso_timestamp(J.string_of("timestamp")).isNotNull()
          & J.integral_of("weathercode").isNotNull())
    for m in WEATHER_MEASURES:
        ok = ok & J.decimal_ok_of(m) & ~J.is_null_of(m)
    return F.coalesce(ok, F.lit(False))


def validate_readings_strict(feed: DataFrame) -> DataFrame:
    """Opt-in check against the typed reading model: all eight fields
    present, non-null and well typed (a JSON null temperature fails)."""
    return _parsed(feed, WEATHER_MESSAGE_KEYS).select("seq", _strictly_valid().alias("valid"))


def weather_message_checks(feed: DataFrame) -> DataFrame:
    """Both checks of every weather message from one parse: ``accepted``
    (staging rules), ``reason`` and ``valid`` (strict model), with the
    feed's other columns."""
    p = _parsed(feed, WEATHER_MESSAGE_KEYS)
    return p.select("seq", *_passthrough(feed), _weather_rejection().alias("reason"),
                    _strictly_valid().alias("valid")) \
        .withColumn("accepted", F.col("reason").isNull())


def normalize_weather_timestamps(feed: DataFrame) -> DataFrame:
    """Messages whose ``timestamp`` is a string: the raw text and the UTC
    timestamp it denotes (null when it is no valid time)."""
    p = compute_once(_parsed(feed, ("timestamp",)), F.col("seq"),
                     J.string_of("timestamp").alias("raw"))
    return p.where(F.col("raw").isNotNull()).select("seq", "raw",
                                                    iso_timestamp("raw").alias("event_timestamp"))


def weather_message_value() -> Column:
    """A reading as the weather topic's flat JSON: null fields kept, the
    time as ISO-8601 UTC with microseconds and ``+00:00``."""
    body = F.struct(*[F.col(c) for c in ["city", *WEATHER_MEASURES, "weathercode"]],
                    iso_utc_text("event_timestamp").alias("timestamp"))
    return F.to_json(body, {"ignoreNullFields": "false"})


def encode_weather_messages(readings: DataFrame) -> DataFrame:
    """Readings as weather topic messages, keyed by reading id."""
    return readings.select("id", weather_message_value().alias("value"))


# ------------------------------------------------------------------ flights

def _flight_fields() -> list[Column]:
    return [(board_or_iso_timestamp(J.text_of(k)) if k in FLIGHT_TIMES else J.text_of(k)).alias(k)
            for k in FLIGHT_MESSAGE_KEYS]


def decode_flight_messages(feed: DataFrame) -> DataFrame:
    """One row per message: ``malformed``, sorted absent keys, the strings
    as sent and the three times as UTC timestamps (null for other text)."""
    p = _parsed(feed, FLIGHT_MESSAGE_KEYS)
    malformed = F.col("_v").isNull()
    return p.select("seq", malformed.alias("malformed"),
                    F.when(~malformed, _missing(FLIGHT_MESSAGE_KEYS)).alias("missing_keys"),
                    *_flight_fields())


def _flight_rejection() -> Column:
    checks = [(F.col("_v").isNull(), "not a JSON object"),
              (F.size(_missing(FLIGHT_MESSAGE_KEYS)) > 0, "missing keys")]
    for k in FLIGHT_MESSAGE_KEYS:
        checks.append((~J.is_null_of(k) & J.string_of(k).isNull(), f"{k} is not a string"))
    for k in ("queried_airport", "fetched_at"):
        checks.append((J.string_of(k).isNull(), f"{k} is null"))
    for k, limit in FLIGHT_FIELD_MAX.items():
        checks.append((F.length(J.string_of(k)) > limit, f"{k} longer than {limit} characters"))
    for k in FLIGHT_TIMES:
        text = J.string_of(k)
        checks.append((text.isNotNull() & board_or_iso_timestamp(text).isNull(),
                       f"{k} is not a time"))
    return _first_failure(*checks)


def enforce_flight_constraints(feed: DataFrame) -> DataFrame:
    """Per message: ``accepted`` when the staging table takes it, else the
    first failed rule as ``reason``; with the raw value and decoded fields."""
    p = _parsed(feed, FLIGHT_MESSAGE_KEYS)
    checked = compute_once(p, F.col("seq"), _flight_rejection().alias("reason"), F.col("value"),
                           *_passthrough(feed), *_flight_fields())
    return checked.select("seq", F.col("reason").isNull().alias("accepted"), "reason", "value",
                          *[c for c in checked.columns if c not in ("seq", "reason", "value")])


def accepted_sightings(feed: DataFrame) -> DataFrame:
    """Decoded sightings of the accepted flight messages, with ``seq``."""
    return enforce_flight_constraints(feed).where("accepted").select("seq", *SIGHTING_COLUMNS)


def normalize_flight_timestamps(feed: DataFrame) -> DataFrame:
    """Messages that are JSON objects: the three times as UTC timestamps and
    ``bad_time`` when some non-null text did not parse."""
    p = compute_once(_parsed(feed, tuple(FLIGHT_TIMES)), F.col("seq"), F.col("_v"),
                     *[J.text_of(k).alias(k) for k in FLIGHT_TIMES])
    p = p.where(F.col("_v").isNotNull())
    cols, bad = [], F.lit(False)
    for k in FLIGHT_TIMES:
        ts = board_or_iso_timestamp(F.col(k))
        cols.append(ts.alias(k))
        bad = bad | (F.col(k).isNotNull() & ts.isNull())
    return p.select("seq", *cols, bad.alias("bad_time"))


def flight_message_value(as_sent: dict[str, str] | None = None) -> Column:
    """A sighting as the flight topic's nine-field JSON: every value a
    string or null, times as ISO-8601 UTC with microseconds. ``as_sent`` names
    columns with the text that stands for a time that could not be read."""
    def time(k: str) -> Column:
        return F.coalesce(iso_utc_text(k), F.col(as_sent[k])) if k in (as_sent or {}) else iso_utc_text(k)

    body = F.struct(*[(time(k) if k in FLIGHT_TIMES else F.col(k)).alias(k)
                      for k in FLIGHT_MESSAGE_KEYS])
    return F.to_json(body, {"ignoreNullFields": "false"})


def encode_flight_messages(flights: DataFrame) -> DataFrame:
    """Stored flights as flight topic messages, keyed by flight id."""
    return flights.select("id", flight_message_value().alias("value"))
