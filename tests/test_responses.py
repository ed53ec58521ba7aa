"""Flattening and metering of landed API responses on hand-built bodies."""

from __future__ import annotations

import datetime as dt
import json

from stratus.plans import responses

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 8, 1, 9, 30, tzinfo=UTC)
CITIES = [("Lahore", 31.55, 74.35), ("Karachi", 24.86, 67.01)]
ROUTES = [("LHE", "KHI"), ("KHI", "LHE")]


def _weather(spark, rows):
    return spark.createDataFrame(
        rows, "response_id BIGINT, city STRING, kind STRING, fetched_at TIMESTAMP, "
              "http_status INT, body STRING")


def _cities(spark):
    return spark.createDataFrame(CITIES, "city STRING, latitude DOUBLE, longitude DOUBLE")


def _archive(times, temps, codes, wind=None, direction=None):
    n = len(times)
    return json.dumps({"latitude": 0.0, "hourly": {
        "time": times, "temperature_2m": temps,
        "windspeed_10m": wind if wind is not None else [1.0] * n,
        "winddirection_10m": direction if direction is not None else [90.0] * n,
        "weathercode": codes}})


# Bodies made up for the test: complete, short, long, missing arrays, failures.
WEATHER_ROWS = [
    (1, "Lahore", "live", T0, 200, json.dumps({"latitude": 1.0, "current_weather": {
        "temperature": 30.0, "windspeed": None, "winddirection": 10.0, "weathercode": 3.0}})),
    (2, "Lahore", "live", T0, 200, json.dumps({"current_weather": {"temperature": 1.0}})),
    (3, "Lahore", "live", T0, 429, None),
    (4, "Multan", "live", T0, 200, json.dumps({"current_weather": {
        "temperature": 1.0, "windspeed": 1.0, "winddirection": 1.0, "weathercode": 1}})),
    (5, "Karachi", "archive", T0, 200, _archive(
        ["2026-08-01T10:00", "2026-08-01T11:00"], [30.1, None], [3.0, 1], wind=[1.0, 2.0, 3.0])),
    (6, "Karachi", "archive", T0, 200, _archive(
        ["2026-08-01T10:00", "2026-08-01T11:00", "2026-08-01T12:00"], [1.0, 2.0], [1, 1, 1])),
    (7, "Karachi", "archive", T0, 200, json.dumps({"hourly": {"time": ["2026-08-01T10:00"]}})),
    (8, "Karachi", "archive", T0, None, None),
    (9, "Karachi", "archive", T0, 200, "{}"),
]


def test_split_responses(spark):
    out = {r.response_id: r.outcome
           for r in responses.split_responses(_weather(spark, WEATHER_ROWS)).collect()}
    assert out[3] == "failed" and out[8] == "failed" and out[1] == "ok"


def test_flatten_live_weather(spark):
    out = responses.flatten_live_weather(_weather(spark, WEATHER_ROWS), _cities(spark)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.response_id, r.latitude, r.temperature, r.windspeed, r.weathercode) == \
        (1, 31.55, 30.0, None, 3)
    assert r.event_timestamp == dt.datetime(2026, 8, 1, 9, 30)


def test_unpivot_hourly_weather(spark):
    out = responses.unpivot_hourly_weather(_weather(spark, WEATHER_ROWS), _cities(spark)).collect()
    assert sorted((r.response_id, r.pos) for r in out) == [(5, 0), (5, 1)]
    by_pos = {r.pos: r for r in out}
    assert by_pos[0].event_timestamp == dt.datetime(2026, 8, 1, 10, 0)
    assert by_pos[0].weathercode == 3 and by_pos[1].temperature is None
    assert by_pos[1].windspeed == 2.0 and by_pos[0].longitude == 67.01


def _flight(number, origin, dest, dep="2026-08-01 10:05Z", status="Expected", airline="Alpha"):
    f = {"number": number, "status": status,
         "departure": {"airport": {"iata": origin}, "scheduledTime": {"utc": dep}},
         "arrival": {"airport": {"iata": dest}, "scheduledTime": {"utc": "2026-08-01 12:00Z"}}}
    if airline is not None:
        f["airline"] = {"name": airline}
    if origin is None:
        del f["departure"]["airport"]
    return f


# Boards made up for the test.
BOARDS = [
    (1, "LHE", T0, 200, json.dumps({"departures": [
        _flight("A1", None, "KHI"), _flight("A2", "LHE", ""), _flight("A3", "KHI", "DXB"),
        _flight("A4", "LHE", "KHI", airline=None)]})),
    (2, "KHI", T0, 200, "{}"),
    (3, "KHI", T0, 429, '{"error": true}'),
    (4, "KHI", T0 + dt.timedelta(days=1), 200,
     json.dumps({"departures": None, "arrivals": [_flight("B1", "LHE", "KHI")]})),
    (5, "KHI", T0 + dt.timedelta(days=1), 200, "[1, 2]"),
]


def _boards(spark):
    return spark.createDataFrame(
        BOARDS, "response_id BIGINT, airport STRING, fetched_at TIMESTAMP, http_status INT, body STRING")


def test_explode_and_flatten_board(spark):
    exploded = responses.explode_airport_board(_boards(spark)).collect()
    assert sorted((r.response_id, r.pos, r.side) for r in exploded) == [
        (1, 0, "departures"), (1, 1, "departures"), (1, 2, "departures"), (1, 3, "departures"),
        (4, 0, "arrivals")]
    assert json.loads([r for r in exploded if r.response_id == 4][0].flight)["number"] == "B1"
    flat = {(r.response_id, r.pos): r for r in responses.flatten_flights(_boards(spark)).collect()}
    assert flat[(1, 0)].origin_iata is None and flat[(1, 1)].destination_iata == ""
    assert flat[(1, 3)].airline is None
    assert flat[(1, 3)].scheduled_departure == dt.datetime(2026, 8, 1, 10, 5)
    assert flat[(4, 0)].queried_airport == "KHI"


def test_tracked_sightings_and_usage(spark):
    routes = spark.createDataFrame(ROUTES, "origin_iata STRING, destination_iata STRING")
    kept = responses.board_sightings(_boards(spark), routes).collect()
    assert sorted((r.response_id, r.flight_number) for r in kept) == [(1, "A4"), (4, "B1")]
    usage = {r.usage_date: (r.request_count, r.unit_count)
             for r in responses.api_usage_deltas(_boards(spark)).collect()}
    assert usage == {dt.date(2026, 8, 1): (2, 4), dt.date(2026, 8, 2): (1, 1)}
