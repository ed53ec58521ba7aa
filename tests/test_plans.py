"""Physical plans: no Python row evaluation, pruned scans, broadcast
dimensions and map-side aggregation."""

from __future__ import annotations

import contextlib
import io

import pytest

from stratus.jobs import flight_reports, ingest, warehouse_builds, weather_reports
from stratus.plans import weather_views
from stratus.sources.tables import read_table
from tests.conftest import scale_dir

SF = scale_dir("sf0.01")

PLANNED = [weather_reports.hourly_weather_summary, weather_reports.daily_climate_summary,
           weather_reports.city_benchmarks, weather_reports.latest_weather_by_city,
           weather_reports.duplicate_reading_report, weather_reports.approx_temperature_percentiles,
           flight_reports.latest_flight_status, flight_reports.flight_route_summary,
           ingest.decode_weather_messages, ingest.decode_flight_messages,
           ingest.flight_sighting_counts, ingest.unpivot_hourly_weather, ingest.flatten_flights,
           ingest.weather_reject_report, warehouse_builds.weather_star_join,
           warehouse_builds.fact_flight_daily_build]


def _plan(df) -> str:
    """The physical plan as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("job", PLANNED, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, job):
    plan = _plan(job(spark, SF))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                 "MapInPandas"):
        assert node not in plan


def test_scans_read_only_needed_columns(spark):
    df = weather_views.city_benchmarks(read_table(spark, SF, "weather_raw"))
    plan = _plan(df)
    assert "ReadSchema: struct<city:string,temperature:double,windspeed:double>" in plan


def test_aggregation_is_partial_before_shuffle(spark):
    plan = _plan(weather_reports.hourly_weather_summary(spark, SF))
    assert "partial_sum" in plan and "ObjectHash" not in plan and "SortAggregate" not in plan


def test_dimension_joins_broadcast(spark):
    plan = _plan(warehouse_builds.weather_star_join(spark, SF))
    assert plan.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in plan
