"""Generic operators and column functions on small hand-built inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stratus.functions.numeric import pct2, round2
from stratus.functions.timestamps import pg_timestamptz_text
from stratus.operators.keys import grain_id, number_consecutively
from stratus.operators.latest import latest_per_key
from stratus.operators.merge import add_counters, insert_if_absent, upsert_by_key


def test_round2_is_half_away_from_zero_after_15_digits(spark):
    values = [0.125, 2.675, -2.675, 1.005, 30.004999999999995, None, 1e-9, 12.0]
    df = spark.createDataFrame([(v,) for v in values], "x DOUBLE")
    got = [r.y for r in df.select(round2("x").alias("y")).collect()]
    assert got == [0.13, 2.68, -2.68, 1.01, 30.01, None, 0.0, 12.0]


def test_pct2_is_exact(spark):
    pairs = [(1, 3), (2, 3), (1, 8), (0, 5), (0, 0), (1, 200000), (5, 5)]
    df = spark.createDataFrame(pairs, "a BIGINT, b BIGINT")
    got = [r.p for r in df.select(pct2("a", "b").alias("p")).collect()]
    assert got == [33.33, 66.67, 12.5, 0.0, None, 0.0, 100.0]


def test_pg_text_of_timestamps(spark):
    utc = dt.timezone.utc
    df = spark.createDataFrame(
        [(dt.datetime(2026, 7, 1, 10, 5, tzinfo=utc),),
         (dt.datetime(2026, 7, 1, 10, 5, 3, 120000, tzinfo=utc),),
         (dt.datetime(2026, 7, 1, 10, 5, 3, 7, tzinfo=utc),)], "t TIMESTAMP")
    got = [r.s for r in df.select(pg_timestamptz_text("t").alias("s")).collect()]
    assert got == ["2026-07-01 10:05:00+00", "2026-07-01 10:05:03.12+00",
                   "2026-07-01 10:05:03.000007+00"]


def test_number_consecutively_across_partitions(spark):
    keys = spark.range(5000).select(F.format_string("k%05d", (F.col("id") * 7919) % 5000)
                                    .alias("key")).repartition(16)
    rows = number_consecutively(keys, ["key"], 100, "id").collect()
    ordered = sorted(rows, key=lambda r: r.key)
    assert [r.id for r in ordered] == list(range(101, 5101))


def test_grain_ids_are_stable_and_distinct(spark):
    df = spark.range(20000).select((F.col("id") % 100).alias("a"), F.floor(F.col("id") / 100).alias("b"))
    ids = df.select(grain_id("a", "b").alias("g")).collect()
    again = df.select(grain_id("a", "b").alias("g")).collect()
    assert [r.g for r in ids] == [r.g for r in again]
    assert len({r.g for r in ids}) == 20000 and min(r.g for r in ids) >= 1 << 62


def test_latest_per_key_breaks_ties_by_id(spark):
    df = spark.createDataFrame(
        [("a", 1, 10, "x"), ("a", 2, 10, "y"), ("a", 3, 9, "z"), (None, 4, 1, "n"),
         (None, 5, 2, "m")], "k STRING, id BIGINT, t BIGINT, v STRING")
    got = {r.k: r.v for r in latest_per_key(df, ["k"], ["t", "id"], ["v"]).collect()}
    assert got == {"a": "y", None: "m"}


def test_merges(spark):
    target = spark.createDataFrame([(1, "a", 10), (2, "b", 20)], "id BIGINT, k STRING, v BIGINT")
    source = spark.createDataFrame([(9, "b", 21), (8, "c", 30)], "id BIGINT, k STRING, v BIGINT")
    assert sorted(r.k for r in insert_if_absent(target, source, ["k"]).collect()) == ["c"]
    merged = {r.k: (r.id, r.v) for r in
              upsert_by_key(target, source, ["k"], keep_from_target=["id"]).collect()}
    assert merged == {"a": (1, 10), "b": (2, 21), "c": (8, 30)}
    summed = {r.k: r.v for r in add_counters(target, source, ["k"], ["v"]).collect()}
    assert summed == {"a": 10, "b": 41, "c": 30}


def test_integrity_audit_finds_each_violation(spark):
    from stratus.operators.audit import flight_star_violations, star_integrity_violations
    facts = spark.createDataFrame(
        [(1, 1, 1, 0), (2, 1, 1, 0), (3, 9, 1, 5), (3, 1, 8, 24)],
        "fact_id BIGINT, city_id BIGINT, date_id BIGINT, hour INT")
    cities = spark.createDataFrame([(1,)], "city_id BIGINT")
    dates = spark.createDataFrame([(1,)], "date_id BIGINT")
    got = sorted(tuple(r) for r in star_integrity_violations(facts, cities, dates).collect())
    assert got == [("bad_hour", 3), ("duplicate_fact_id", 3), ("duplicate_fact_id", 3),
                   ("duplicate_grain", 1), ("duplicate_grain", 2), ("missing_city", 3),
                   ("missing_date", 3)]
    flights = spark.createDataFrame(
        [(1, 1, 2, 1, "", 3, 0), (2, 1, 7, 1, "", -1, 0)],
        "fact_id BIGINT, origin_airport_id BIGINT, destination_airport_id BIGINT, "
        "date_id BIGINT, airline STRING, scheduled_flights BIGINT, cancelled_flights BIGINT")
    airports = spark.createDataFrame([(1,), (2,)], "airport_id BIGINT")
    got = sorted(tuple(r) for r in flight_star_violations(flights, airports, dates).collect())
    assert got == [("missing_destination", 2), ("negative_count", 2)]


def test_spread_only_under_split_inputs(spark):
    from stratus.operators.partitioning import spread
    target = spark.sparkContext.defaultParallelism
    one = spark.range(100).coalesce(1)
    assert spread(one).rdd.getNumPartitions() == target
    many = spark.range(100).repartition(target * 2)
    assert spread(many).rdd.getNumPartitions() == target * 2
    stream = spark.readStream.format("rate").load()
    assert spread(stream) is stream


def test_numbering_many_rows_with_other_columns(spark):
    from pyspark.sql import functions as F
    from stratus.operators.keys import number_consecutively
    rows = spark.range(100_000).select(F.format_string("c%07d", F.pmod(F.col("id") * 7919, F.lit(100_000))).alias("name"),
                                       F.rand(1).alias("latitude"), F.rand(2).alias("longitude"))
    numbered = number_consecutively(rows, ["name"], 5, "city_id")
    assert numbered.where("city_id = cast(substr(name, 2) as long) + 6").count() == 100_000


def test_zoned_times_without_seconds(spark):
    from stratus.functions.timestamps import iso_timestamp
    texts = ["2026-08-01T10:00Z", "2026-08-01T10:00+05:00", "2026-08-01T10:00", "2026-08-01T10:00:30Z"]
    got = [str(r[0]) for r in spark.createDataFrame([(t,) for t in texts], "t STRING")
           .select(iso_timestamp("t").cast("string")).collect()]
    assert got == ["2026-08-01 10:00:00", "2026-08-01 05:00:00", "2026-08-01 10:00:00", "2026-08-01 10:00:30"]


def test_rounding_keeps_very_large_values(spark):
    from stratus.functions.numeric import round2
    got = spark.createDataFrame([(1e20,), (-3.25e30,), (2.675,)], "x DOUBLE").select(round2("x")).collect()
    assert [r[0] for r in got] == [1e20, -3.25e30, 2.68]
