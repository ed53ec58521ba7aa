"""Decoding, validation and encoding of feed messages on hand-built rows."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from stratus.plans import messages

UTC = dt.timezone.utc

# Messages made up for the test, covering each rule of the staging table.
WEATHER = [
    (1, '{"city": "Lahore", "latitude": 31.55, "longitude": 74.35, "temperature": 30.5, '
        '"windspeed": 5, "winddirection": 180.0, "weathercode": 3.0, '
        '"timestamp": "2026-08-01T10:00:05.123456+00:00"}'),
    (2, '{"city": "Lahore", "latitude": 31.55, "longitude": 74.35, "temperature": null, '
        '"windspeed": "7.5", "winddirection": 180.0, "weathercode": 2, "timestamp": "2026-08-01T10:00"}'),
    (3, '{"city": "Lahore", "latitude": 31.55, "longitude": 74.35, '
        '"windspeed": 1, "winddirection": 1, "weathercode": 2, "timestamp": "2026-08-01T10:00:00Z"}'),
    (4, '{"city": null, "latitude": 1, "longitude": 1, "temperature": 1, "windspeed": 1, '
        '"winddirection": 1, "weathercode": 1, "timestamp": "2026-08-01T10:00:00Z"}'),
    (5, '{"city": "' + "x" * 51 + '", "latitude": 1, "longitude": 1, "temperature": 1, '
        '"windspeed": 1, "winddirection": 1, "weathercode": 1, "timestamp": "2026-08-01T10:00:00Z"}'),
    (6, '{"city": "Lahore", "latitude": 31.55, "longitude": 74.35, "temperature": 16'),
    (7, '{"city": "Co\\u00e9 ", "latitude": 1, "longitude": 1, "temperature": "None", '
        '"windspeed": 1, "winddirection": 1, "weathercode": 1, "timestamp": "2026-13-01T10:00:00Z"}'),
    (8, '{"city": "Karachi", "latitude": 1, "longitude": 1, "temperature": 1, "windspeed": 1, '
        '"winddirection": 1, "weathercode": 2.5, "timestamp": "2026-08-01T15:00:00+05:00"}'),
    (9, '[1, 2]'),
    (10, '{"city": "' + "é" * 50 + '", "latitude": 1, "longitude": 1, "temperature": 1, '
         '"windspeed": 1, "winddirection": 1, "weathercode": null, "timestamp": "2026-08-01 10:00:00"}'),
]


def _feed(spark, rows):
    return spark.createDataFrame(
        [(s, dt.datetime(2026, 8, 1, 12, tzinfo=UTC), v) for s, v in rows],
        "seq BIGINT, published_at TIMESTAMP, value STRING")


def test_decode_weather_messages(spark):
    out = {r.seq: r for r in messages.decode_weather_messages(_feed(spark, WEATHER)).collect()}
    assert out[1].weathercode == 3 and out[1].windspeed == 5.0
    assert out[1].event_timestamp == dt.datetime(2026, 8, 1, 10, 0, 5, 123456)
    assert out[2].temperature is None and out[2].windspeed == 7.5
    assert out[2].event_timestamp == dt.datetime(2026, 8, 1, 10, 0)
    assert out[3].missing_keys == ["temperature"] and out[1].missing_keys == []
    assert out[6].malformed and out[6].city is None and out[6].missing_keys is None
    assert out[7].city == "Coé " and out[7].temperature is None and out[7].event_timestamp is None
    assert out[8].weathercode is None
    assert out[8].event_timestamp == dt.datetime(2026, 8, 1, 10, 0)
    assert out[9].malformed


def test_enforce_weather_constraints(spark):
    out = {r.seq: r for r in messages.enforce_weather_constraints(_feed(spark, WEATHER)).collect()}
    accepted = {s for s, r in out.items() if r.accepted}
    assert accepted == {1, 2, 10}
    assert all(r.reason for s, r in out.items() if s not in accepted)
    assert all(r.reason is None for s, r in out.items() if s in accepted)


def test_validate_readings_strict(spark):
    out = {r.seq: r.valid for r in messages.validate_readings_strict(_feed(spark, WEATHER)).collect()}
    assert out[1] is True
    assert out[2] is False  # explicit null temperature
    assert out[10] is False  # null weathercode
    assert not any(out[s] for s in (3, 4, 6, 7, 8, 9))


def test_encode_decode_round_trip(spark):
    rows = spark.createDataFrame(
        [(1, "Lahore", 31.55, 74.35, 30.01, None, 0.1, 3,
          dt.datetime(2026, 7, 1, 10, 15, 3, 123456, tzinfo=UTC)),
         (2, "São Paulo \"x\"", None, -0.0, 1e-7, 2.5, 359.9, None,
          dt.datetime(2026, 7, 1, 0, 0, tzinfo=UTC))],
        "id BIGINT, city STRING, latitude DOUBLE, longitude DOUBLE, temperature DOUBLE, "
        "windspeed DOUBLE, winddirection DOUBLE, weathercode INT, event_timestamp TIMESTAMP")
    encoded = messages.encode_weather_messages(rows).collect()
    values = {r.id: json.loads(r.value) for r in encoded}
    assert set(values[1]) == {"city", "latitude", "longitude", "temperature", "windspeed",
                              "winddirection", "weathercode", "timestamp"}
    assert values[1]["windspeed"] is None
    assert values[1]["timestamp"] == "2026-07-01T10:15:03.123456+00:00"
    feed = spark.createDataFrame([(r.id, dt.datetime(2026, 7, 2, tzinfo=UTC), r.value)
                                  for r in encoded], "seq BIGINT, published_at TIMESTAMP, value STRING")
    back = messages.decode_weather_messages(feed).select(
        "seq", "city", "latitude", "longitude", "temperature", "windspeed", "winddirection",
        "weathercode", "event_timestamp").collect()
    assert sorted(tuple(r) for r in back) == sorted(tuple(r) for r in rows.collect())


# Flight messages made up for the test.
def _flight(**kw):
    base = {"flight_number": "XA 101", "airline": "Alpha", "origin_iata": "LHE",
            "destination_iata": "KHI", "scheduled_departure": "2026-08-01 10:00Z",
            "scheduled_arrival": "2026-08-01 12:00Z", "status": "Expected",
            "queried_airport": "LHE", "fetched_at": "2026-08-01T08:00:00.5+00:00"}
    base.update(kw)
    return json.dumps({k: v for k, v in base.items() if v != "DROP"})


FLIGHTS = [
    (1, _flight()),
    (2, _flight(scheduled_departure="TBD", airline="")),
    (3, _flight(scheduled_departure=None, scheduled_arrival=None, status=None)),
    (4, _flight(queried_airport=None)),
    (5, _flight(airline="DROP")),
    (6, _flight(flight_number="X" * 21)),
    (7, _flight(scheduled_departure="2026-08-01T10:00:00+02:00", status="canceled")),
    (8, '{"flight_number": "XA'),
    (9, _flight(status=7)),
]


def test_decode_and_enforce_flight_messages(spark):
    feed = _feed(spark, FLIGHTS)
    dec = {r.seq: r for r in messages.decode_flight_messages(feed).collect()}
    assert dec[1].scheduled_departure == dt.datetime(2026, 8, 1, 10, 0)
    assert dec[1].fetched_at == dt.datetime(2026, 8, 1, 8, 0, 0, 500000)
    assert dec[2].scheduled_departure is None and dec[2].airline == ""
    assert dec[5].missing_keys == ["airline"]
    assert dec[7].scheduled_departure == dt.datetime(2026, 8, 1, 8, 0)
    assert dec[8].malformed
    enf = {r.seq: r.accepted for r in messages.enforce_flight_constraints(feed).collect()}
    assert enf == {1: True, 2: False, 3: True, 4: False, 5: False, 6: False, 7: True,
                   8: False, 9: False}
    norm = {r.seq: r.bad_time for r in messages.normalize_flight_timestamps(feed).collect()}
    assert norm[2] is True and norm[1] is False and norm[3] is False and 8 not in norm


def test_normalize_weather_timestamps(spark):
    rows = [(1, '{"timestamp": "2026-07-01T10:00"}'), (2, '{"timestamp": ""}'),
            (3, '{"timestamp": 5}'), (4, '{"timestamp": "2026-07-01T10:00:00-01:30"}'),
            (5, '{"x": 1}')]
    out = {r.seq: r for r in messages.normalize_weather_timestamps(_feed(spark, rows)).collect()}
    assert set(out) == {1, 2, 4}
    assert out[1].event_timestamp == dt.datetime(2026, 7, 1, 10, 0)
    assert out[2].event_timestamp is None and out[2].raw == ""
    assert out[4].event_timestamp == dt.datetime(2026, 7, 1, 11, 30)


def test_checks_in_one_pass_agree_with_separate_checks(spark):
    feed = _feed(spark, WEATHER)
    both = {r.seq: (r.accepted, r.valid) for r in messages.weather_message_checks(feed).collect()}
    acc = {r.seq: r.accepted for r in messages.enforce_weather_constraints(feed).collect()}
    val = {r.seq: r.valid for r in messages.validate_readings_strict(feed).collect()}
    assert both == {s: (acc[s], val[s]) for s in acc}


@pytest.mark.parametrize("check", [messages.enforce_weather_constraints, messages.enforce_flight_constraints])
def test_checks_are_computed_once_and_outside_the_generator(spark, check):
    feed = spark.createDataFrame([(1, None, "{}")], "seq long, published_at timestamp, value string")
    plan = check(feed).where("accepted")._jdf.queryExecution().optimizedPlan().toString()
    generators = [line for line in plan.splitlines() if "Generate inline" in line]
    assert len(generators) == 1 and "variant_get" not in generators[0]
    assert plan.count("not a JSON object") == 1
