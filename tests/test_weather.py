"""Weather reports and warehouse on hand-worked readings, plus refresh
properties on the shared test tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stratus.jobs import warehouse_builds, warehouse_refresh, weather_reports
from stratus.plans import alerts, refresh, weather_views, warehouse
from stratus.sources.tables import read_table
from tests.conftest import assert_same_rows, scale_dir

UTC = dt.timezone.utc


def t(day, h, m=0):
    return dt.datetime(2026, 8, day, h, m, tzinfo=UTC)


# Readings made up for the test.
READINGS = [
    (1, "Lahore", 31.55, 74.35, 30.0, 5.0, 10.0, 3, t(1, 10, 0)),
    (2, "Lahore", 31.55, 74.35, 30.01, 7.125, 10.0, 1, t(1, 10, 20)),
    (3, "Lahore", 31.55, 74.35, None, None, None, None, t(1, 10, 59)),
    (4, "Lahore", 31.55, 74.35, 36.0, 3.0, 10.0, 2, t(1, 11, 0)),
    (5, "Karachi", 24.86, 67.01, None, 4.0, 10.0, None, t(2, 0, 0)),
]
SCHEMA = ("id BIGINT, city STRING, latitude DOUBLE, longitude DOUBLE, temperature DOUBLE, "
          "windspeed DOUBLE, winddirection DOUBLE, weathercode INT, event_timestamp TIMESTAMP")


def _readings(spark):
    return spark.createDataFrame(READINGS, SCHEMA)


def test_hourly_summary_hand_worked(spark):
    rows = weather_views.hourly_weather_summary(_readings(spark)).collect()
    assert [r.city for r in rows] == ["Karachi", "Lahore", "Lahore"]
    ten = rows[1]
    assert (ten.avg_temperature, ten.avg_windspeed, ten.max_windspeed,
            ten.dominant_weathercode, ten.reading_count) == (30.01, 6.06, 7.125, 1, 3)


def test_daily_summary_benchmarks_latest(spark):
    daily = {r.city: r for r in weather_views.daily_climate_summary(_readings(spark)).collect()}
    lahore = daily["Lahore"]
    assert (lahore.min_temperature, lahore.max_temperature, lahore.avg_temperature,
            lahore.avg_windspeed) == (30.0, 36.0, 32.0, 5.04)
    bench = weather_views.city_benchmarks(_readings(spark)).collect()
    assert [r.city for r in bench] == ["Karachi", "Lahore"]
    latest = {r.city: r for r in weather_views.latest_weather_by_city(_readings(spark)).collect()}
    assert latest["Lahore"].temperature == 36.0 and latest["Karachi"].windspeed == 4.0


def test_date_dimension_attributes(spark):
    dates = spark.createDataFrame([(dt.date(2026, 8, 1),), (dt.date(2026, 8, 2),),
                                   (dt.date(2026, 8, 3),)], "full_date DATE")
    empty = spark.createDataFrame([], "date_id BIGINT, full_date DATE, year INT, month INT, "
                                      "day INT, day_of_week INT, is_weekend BOOLEAN")
    rows = {r.full_date.day: r for r in warehouse.new_dates(dates, empty).collect()}
    assert (rows[1].day_of_week, rows[1].is_weekend) == (6, True)
    assert (rows[2].day_of_week, rows[2].is_weekend) == (0, True)
    assert (rows[3].day_of_week, rows[3].is_weekend) == (1, False)
    assert [rows[d].date_id for d in (1, 2, 3)] == [1, 2, 3]


def test_alert_rules(spark):
    rows = spark.createDataFrame(
        [(1, "A", 41.0, 45.0, 95, t(1, 1)), (2, "A", -1.0, None, None, t(1, 2)),
         (3, "A", None, 40.0, 94, t(1, 3))],
        "id BIGINT, city STRING, temperature DOUBLE, windspeed DOUBLE, weathercode INT, "
        "event_timestamp TIMESTAMP")
    got = sorted((r.id, r.alert_type, r.triggered_value, r.threshold_value)
                 for r in alerts.weather_alerts(rows).collect())
    assert got == [(1, "extreme_heat", 41.0, 40.0), (1, "high_wind", 45.0, 40.0),
                   (1, "thunderstorm", 95.0, 95.0), (2, "freezing", -1.0, 0.0)]


def test_refresh_is_idempotent_and_counts_every_reading(spark):
    d = scale_dir("sf0.01")
    first = warehouse_refresh.weather_warehouse_refresh(spark, d)
    facts = first.collect()
    keys = [(r.city_id, r.date_id, r.hour) for r in facts]
    assert len(keys) == len(set(keys))
    fact_ids = [r.fact_id for r in facts]
    assert len(fact_ids) == len(set(fact_ids))
    build = warehouse_builds.fact_weather_hourly_build(spark, d)
    assert build.agg(F.sum("reading_count")).first()[0] == \
        read_table(spark, d, "weather_raw").count()
    stored = read_table(spark, d, "fact_weather_hourly")
    kept = {r.fact_id: r for r in stored.collect()}
    for r in facts:
        if r.fact_id in kept:
            assert (kept[r.fact_id].city_id, kept[r.fact_id].date_id) == (r.city_id, r.date_id)
    again = warehouse_refresh.weather_warehouse_refresh(spark, d)
    assert_same_rows(again.collect(), facts)


def _named_facts(store):
    """Hourly facts keyed by city name, date and hour, with their fact ids."""
    f = store.read("fact_weather_hourly")
    f = f.join(store.read("dim_city").select("city_id", "city_name"), "city_id") \
        .join(store.read("dim_date").select("date_id", "full_date"), "date_id")
    return f.select("city_name", "full_date", "hour", *warehouse.HOURLY_MEASURES, "fact_id")


def test_late_flight_refresh_equals_single_refresh(spark):
    d = scale_dir("sf0.01")
    single = warehouse_refresh.flight_warehouse_refresh(spark, d).collect()
    late = warehouse_refresh.late_flight_refresh(spark, d).collect()
    assert_same_rows(late, single)


def test_percentiles_within_rank_bounds(spark):
    d = scale_dir("sf0.01")
    got = {(r.city, r.day): r for r in
           weather_reports.approx_temperature_percentiles(spark, d).collect()}
    temps = {}
    for r in read_table(spark, d, "weather_raw").where("temperature IS NOT NULL") \
            .select("city", F.to_date("event_timestamp").alias("day"), "temperature").collect():
        temps.setdefault((r.city, r.day), []).append(r.temperature)
    assert set(got) == set(temps)
    for key, values in temps.items():
        values.sort()
        n = len(values)
        assert got[key].n == n
        for q, value in ((0.5, got[key].p50), (0.95, got[key].p95)):
            exact = -(-int(q * n * 1000) // 1000)
            exact = max(1, -(-n * int(q * 100) // 100))
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            slack = max(1, 0.01 * n)
            assert ranks and min(abs(rk - exact) for rk in ranks) <= slack, key


def test_feed_lag_report_matches_python_count(spark):
    from stratus.jobs import ingest
    from stratus.plans import messages
    d = scale_dir("sf0.01")
    got = {r.publish_date: r for r in ingest.weather_feed_lag_report(spark, d).collect()}
    rows = (messages.enforce_weather_constraints(read_table(spark, d, "weather_feed"))
            .where("accepted").select("published_at", "event_timestamp").collect())
    want = {}
    for r in rows:
        lag = (r.published_at - r.event_timestamp).total_seconds() / 3600
        w = want.setdefault(r.published_at.date(), [0, 0, 0, 0, 0, float("-inf")])
        w[0] += 1
        w[1] += lag <= 1
        w[2] += lag <= 24
        w[3] += lag <= 168
        w[4] += lag > 168
        w[5] = max(w[5], lag)
    assert set(got) == set(want)
    for day, w in want.items():
        g = got[day]
        assert [g.readings, g.within_1h, g.within_1d, g.within_7d, g.later] == w[:5]
        assert abs(g.max_lag_hours - w[5]) < 1e-6
