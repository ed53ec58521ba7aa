"""Whole paths on one lasting warehouse, and the reports that follow flights."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from stratus.jobs import ingest, warehouse_refresh
from stratus.plans import flight_views
from tests.conftest import normalized, scale_dir

EARLY = datetime(2000, 1, 1, tzinfo=timezone.utc)


@pytest.mark.parametrize("job", [warehouse_refresh.landed_weather_to_warehouse,
                                 warehouse_refresh.landed_flights_to_warehouse])
def test_two_runs_equal_one(spark, job):
    twice, once = (job(spark, scale_dir("odd"), **cut).collect() for cut in ({}, {"cutoff": EARLY}))
    assert twice and normalized(twice) == normalized(once)


def test_every_name_answers_sql(spark):
    rows = warehouse_refresh.bi_view_catalog(spark, scale_dir("odd")).collect()
    assert len({r.name for r in rows}) == len(rows) == 13
    assert spark.table("fact_flight_daily").count() == {r.name: r.row_count for r in rows}["fact_flight_daily"] > 0


def test_statuses_in_order_of_first_sight(spark):
    at = [datetime(2026, 1, d) for d in (1, 2, 3)]
    seen = [("k", "Canceled", at[2]), ("k", "Expected", at[0]), ("k", "Expected", at[2]), ("k", "", at[2]),
            ("k", None, at[0]), (None, "Expected", at[0]), ("n", None, at[0])]
    got = flight_views.flight_status_transitions(
        spark.createDataFrame(seen, "dedup_key string, status string, fetched_at timestamp")).collect()
    assert sorted((r.dedup_key, r.step, r.status) for r in got) == [
        ("k", 1, "Expected"), ("k", 2, ""), ("k", 3, "Canceled")]
    assert ingest.flight_status_transitions(spark, scale_dir("odd")).count() > 0


def test_quota_starts_afresh_each_month(spark):
    rows = [("p", "a", "2026-01-30", 3000, 1), ("p", "b", "2026-01-30", 1000, 1), ("p", "a", "2026-01-31", 2000, 0),
            ("p", "a", "2026-02-01", 1, 50000)]
    tracker = spark.createDataFrame(rows, "provider string, endpoint string, day string, request_count long, "
                                          "unit_count long").selectExpr("*", "cast(day as date) as usage_date")
    got = flight_views.api_quota_watch(tracker).orderBy("usage_date").collect()
    assert [(r.month_requests, r.request_pct, r.unit_pct) for r in got] == [(4000, 80.0, 0.0), (6000, 120.0, 0.0),
                                                                            (1, 0.02, 50.0)]
