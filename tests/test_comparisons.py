"""Reports that compare what was known at different times, and published topics."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest

from stratus.jobs import ingest
from stratus.plans import flight_views, messages, responses, topics
from stratus.plans.flight_state import dedup_key
from stratus.sources.tables import read_table
from tests.conftest import assert_same_rows, scale_dir

DEPARTURE = datetime(2026, 7, 1, 12, tzinfo=timezone.utc)


def test_training_rows_know_only_earlier_messages(spark):
    seen = [("k", 1, 7.0, "Expected"), ("k", 2, 3.0, None), ("k", 3, 1.0, "expected"), ("k", 4, -1.0, "Canceled"),
            ("late", 5, 0.5, "Canceled"), ("n", 6, 4.0, None)]
    rows = [(key, seq, DEPARTURE - timedelta(hours=ahead), DEPARTURE, status) for key, seq, ahead, status in seen]
    rows.append((None, 7, DEPARTURE, None, "Canceled"))
    got = flight_views.flight_risk_training_rows(spark.createDataFrame(
        rows, "dedup_key string, seq long, published_at timestamp, scheduled_departure timestamp, status string"), [6, 3, 1])
    assert {(r.dedup_key, r.horizon_hours): (r.sightings, r.status, r.statuses_seen, r.cancelled) for r in got.collect()} == {
        ("k", 6): (1, "Expected", 1, True), ("k", 3): (2, None, 1, True), ("k", 1): (3, "expected", 2, True),
        ("n", 3): (1, None, 0, False), ("n", 1): (1, None, 0, False)}


def test_training_rows_equal_a_plain_count(spark):
    feed = messages.enforce_flight_constraints(read_table(spark, scale_dir("odd"), "flight_feed"))
    flights: dict[str, list] = {}
    for r in feed.where("accepted and scheduled_departure is not null").withColumn("key", dedup_key()).orderBy("seq").collect():
        flights.setdefault(r.key, []).append(r)
    want = []
    for key, rows in flights.items():
        for hours in (6, 3, 1):
            known = [r for r in rows if r.published_at <= r.scheduled_departure - timedelta(hours=hours)]
            if known:
                want.append((key, hours, rows[0].scheduled_departure, len(known), known[-1].status,
                             len({r.status for r in known} - {None}), rows[-1].status == "Canceled"))
    assert want
    assert_same_rows(ingest.flight_risk_training_rows(spark, scale_dir("odd")).collect(), want)


def test_live_readings_meet_the_latest_archive_value(spark):
    def archive(temperature, code):
        return ('{"hourly": {"time": ["2026-07-01T10:00", "2026-07-01T11:00"], "temperature_2m": [%s, 5], '
                '"windspeed_10m": [null, 1], "winddirection_10m": [0, 0], "weathercode": [%d, 1]}}' % (temperature, code))

    def live(temperature):
        return ('{"current_weather": {"temperature": %s, "windspeed": 3, "winddirection": 1, "weathercode": 2}}' % temperature)

    at = datetime(2026, 7, 1, 10, 30, tzinfo=timezone.utc)
    rows = [(1, "A", "live", at, 200, live(20)), (2, "A", "live", at + timedelta(hours=5), 200, live(1)),
            (3, "A", "archive", at + timedelta(days=1), 200, archive(10, 1)),
            (4, "A", "archive", at + timedelta(days=2), 200, archive(17.5, 2)), (5, "B", "archive", at, 200, archive(1, 1))]
    landed = spark.createDataFrame(rows, "response_id long, city string, kind string, fetched_at timestamp, "
                                         "http_status int, body string")
    cities = spark.createDataFrame([("A", 1.0, 1.0), ("B", 1.0, 1.0)], "city string, latitude double, longitude double")
    assert [tuple(r) for r in responses.live_archive_comparison(landed, cities).collect()] == [("A", 2, 1, 2.5, None, 1)]
