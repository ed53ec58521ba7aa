"""The keyed flight-state fold, against hand-worked cases and a row-by-row
fold written in plain Python."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stratus.jobs import warehouse_refresh
from stratus.plans import flight_views, messages, warehouse
from stratus.plans.flight_state import dedup_key, fold_into_empty_state, fold_into_state
from stratus.sources.tables import read_table
from tests.conftest import scale_dir

UTC = dt.timezone.utc


def t(h, m=0):
    return dt.datetime(2026, 8, 1, h, m, tzinfo=UTC)


# Sightings made up for the test, all LHE to KHI, in arrival order.
SIGHTINGS = [
    (1, "XA101", "Alpha", "LHE", "KHI", t(10), None, "Expected", "LHE", t(8)),
    (2, "XA909", "Alpha", "LHE", "KHI", t(10), t(12), "Canceled", "LHE", t(7)),
    (3, "XA101", "Alpha", "LHE", "KHI", None, t(12), None, "KHI", t(8, 30)),
    (4, "XB202", None, "LHE", "KHI", None, None, "Expected", "LHE", t(8)),
    (5, "XB202", None, "LHE", "KHI", None, None, "Delayed", "LHE", t(8, 15)),
    (6, "XC303", "", "LHE", "KHI", t(15), t(17), "canceled", "LHE", t(9)),
]
SCHEMA = ("seq BIGINT, flight_number STRING, airline STRING, origin_iata STRING, "
          "destination_iata STRING, scheduled_departure TIMESTAMP, scheduled_arrival TIMESTAMP, "
          "status STRING, queried_airport STRING, fetched_at TIMESTAMP")


def test_fold_hand_worked(spark):
    events = spark.createDataFrame(SIGHTINGS, SCHEMA)
    state = fold_into_empty_state(events).collect()
    assert len(state) == 5
    merged = [r for r in state if r.dedup_key == "2026-08-01 10:00:00+00|Alpha|LHE|KHI"]
    assert len(merged) == 1
    m = merged[0]
    assert (m.flight_number, m.scheduled_arrival, m.status) == ("XA101", None, "Canceled")
    assert m.fetched_at == dt.datetime(2026, 8, 1, 7, 0)
    assert sum(r.dedup_key is None for r in state) == 2
    routes = flight_views.flight_route_summary(fold_into_empty_state(events)).collect()
    assert [(r.total_flights, r.cancelled_flights, r.cancellation_rate_pct) for r in routes] == \
        [(5, 1, 20.0)]
    counts = {r.airline: (r.scheduled_flights, r.cancelled_flights) for r in
              warehouse.daily_flight_counts_by_code(fold_into_empty_state(events)).collect()}
    assert counts == {"Alpha": (1, 1), "": (3, 0)}


def test_latest_flight_status_hides_older_null_key_row(spark):
    events = spark.createDataFrame(SIGHTINGS, SCHEMA)
    state = fold_into_state(spark.createDataFrame([], read_table_schema(spark)), events, 0)
    board = flight_views.latest_flight_status(state).collect()
    assert len(board) == 4
    assert [r.status for r in board if r.flight_number == "XB202"] == ["Delayed"]


def read_table_schema(spark):
    from stratus.sources.schemas import TABLES
    return TABLES["flight_raw"]


def _python_fold(state_rows, events):
    """Row-by-row reference: the first sighting of a key fixes its details,
    every later one overwrites status and fetched_at; null keys append."""
    by_key, out = {}, []
    for r in state_rows:
        if r["dedup_key"] is None:
            out.append(r)
        else:
            by_key[r["dedup_key"]] = r
    for e in sorted(events, key=lambda e: e["seq"]):
        k = e["dedup_key"]
        if k is None:
            out.append(e)
        elif k in by_key:
            by_key[k] = {**by_key[k], "status": e["status"], "fetched_at": e["fetched_at"]}
        else:
            by_key[k] = e
    cols = ["flight_number", "airline", "origin_iata", "destination_iata", "scheduled_departure",
            "scheduled_arrival", "status", "queried_airport", "fetched_at", "dedup_key"]
    return sorted((tuple(r[c] for c in cols) for r in out + list(by_key.values())), key=repr)


def test_merge_matches_row_by_row_fold(spark):
    d = scale_dir("sf0.01")
    state = read_table(spark, d, "flight_raw").withColumn("dedup_key", dedup_key())
    events = messages.accepted_sightings(read_table(spark, d, "flight_feed")) \
        .withColumn("dedup_key", dedup_key())
    want = _python_fold([r.asDict() for r in state.collect()],
                        [r.asDict() for r in events.collect()])
    got_df = warehouse_refresh.flight_state_merge(spark, d)
    cols = ["flight_number", "airline", "origin_iata", "destination_iata", "scheduled_departure",
            "scheduled_arrival", "status", "queried_airport", "fetched_at", "dedup_key"]
    got = sorted((tuple(r) for r in got_df.select(*cols).collect()), key=repr)
    assert got == want
    ids = [r.id for r in got_df.select("id").collect()]
    assert len(ids) == len(set(ids))
    given = {r.id: r for r in read_table(spark, d, "flight_raw").collect()}
    merged = {r.id: r for r in got_df.collect()}
    for i, r in given.items():
        assert merged[i].flight_number == r.flight_number


def test_fold_does_not_depend_on_batch_cuts_and_replays(spark):
    d = scale_dir("sf0.01")
    events = messages.accepted_sightings(read_table(spark, d, "flight_feed")).cache()
    empty = spark.createDataFrame([], read_table_schema(spark))
    one = fold_into_state(empty, events, 0, load_time=F.lit(None).cast("timestamp"))
    cut = events.agg(F.percentile_approx("seq", 0.5)).first()[0]
    first = fold_into_state(empty, events.where(F.col("seq") <= cut), 0,
                            load_time=F.lit(None).cast("timestamp")).drop("dedup_key")
    second = fold_into_state(first, events.where(F.col("seq") > cut), 0,
                             load_time=F.lit(None).cast("timestamp")).drop("dedup_key")
    replayed = fold_into_state(second, events.where(F.col("seq") > cut), 0,
                               load_time=F.lit(None).cast("timestamp")).drop("dedup_key")
    late_first = fold_into_state(empty, events.where(F.col("seq") > cut), 0,
                                 load_time=F.lit(None).cast("timestamp")).drop("dedup_key")
    reversed_cut = fold_into_state(late_first, events.where(F.col("seq") <= cut), 0,
                                   load_time=F.lit(None).cast("timestamp")).drop("dedup_key")
    a = sorted(map(tuple, one.drop("dedup_key").collect()), key=repr)
    assert a == sorted(map(tuple, second.collect()), key=repr)
    assert a == sorted(map(tuple, replayed.collect()), key=repr)
    # Ids stay as first given, so only they tell that the later half came first.
    assert sorted((r[1:] for r in a), key=repr) == sorted((tuple(r)[1:] for r in reversed_cut.collect()), key=repr)


def _accepted_with_keys(spark, d):
    rows = (messages.accepted_sightings(read_table(spark, d, "flight_feed"))
            .withColumn("dedup_key", dedup_key()).collect())
    return [r.asDict() for r in rows]


def test_sighting_counts_match_python(spark):
    from stratus.jobs import ingest
    d = scale_dir("odd")
    want = {}
    for r in sorted(_accepted_with_keys(spark, d), key=lambda r: r["seq"]):
        k = r["dedup_key"]
        if k is None:
            continue
        w = want.setdefault(k, {"n": 0, "first": r["fetched_at"], "last": r["fetched_at"],
                                "statuses": set(), "last_status": None})
        w["n"] += 1
        w["first"] = min(w["first"], r["fetched_at"])
        w["last"] = max(w["last"], r["fetched_at"])
        if r["status"] is not None:
            w["statuses"].add(r["status"])
        w["last_status"] = r["status"]
    got = {r.dedup_key: r for r in ingest.flight_sighting_counts(spark, d).collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        assert (g.sightings, g.first_fetched_at, g.last_fetched_at, g.statuses, g.last_status) == \
            (w["n"], w["first"], w["last"], len(w["statuses"]), w["last_status"])


def test_approx_distinct_flights_within_bounds(spark):
    from stratus.jobs import ingest
    for scale in ("sf0.01", "odd"):
        d = scale_dir(scale)
        exact, sightings = {}, {}
        for r in _accepted_with_keys(spark, d):
            if r["dedup_key"] is None:
                continue
            when = r["scheduled_departure"] or r["scheduled_arrival"]
            key = (r["origin_iata"], r["destination_iata"], when.date())
            exact.setdefault(key, set()).add(r["dedup_key"])
            sightings[key] = sightings.get(key, 0) + 1
        got = {(r.origin_iata, r.destination_iata, r.day): r for r in
               ingest.approx_distinct_flights_per_route_day(spark, d).collect()}
        assert set(got) == set(exact)
        for key, keys in exact.items():
            n = len(keys)
            assert got[key].sightings == sightings[key]
            bound = 1 if n < 20 else 0.05 * n
            assert abs(got[key].approx_flights - n) <= bound, (key, n, got[key].approx_flights)
