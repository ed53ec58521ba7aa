"""Warehouse refresh jobs over a ``TableStore``: dimensions first, then facts.

A refresh aggregates staging first and derives every later step from that, so a
reading that lands meanwhile waits for the next run instead of reaching a fact
without its dimension row. Facts are stored partitioned by ``date_id``; a refresh
rewrites only the dates it recomputes. Both refreshes may run at the same time, and
beside the jobs that load staging.

Of a staging table in the store, only the days that changed since the last refresh
are read; the facts remember up to which version of staging they are complete.
Where staging is given as a DataFrame, ``since`` does the same by load time: all
rows of the city-days (or flight days) touched at or after it are recomputed. Either
way data of any age corrects its facts, and ids stay.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.plans import warehouse as wh
from stratus.sources.store import TableStore


def upsert_fact_table(store: TableStore, name: str, build: DataFrame, keys: list[str],
                      mark: dict[str, int] | None = None) -> None:
    """Merge a fact build into the stored facts, rewriting only its dates
    (or writing the seeded table in full on first use)."""
    whole = not store.owns(name)

    def merged() -> DataFrame:
        stored = store.read(name) if whole else store.read_partitions(name, "date_id", build.select("date_id"))
        return wh.upsert_facts(stored, build, keys)

    store.update(name, merged, "date_id", "whole" if whole else "partitions", mark)


def changed_rows(store: TableStore, table: str, facts: str, day_column: str,
                 day: Column) -> tuple[DataFrame | None, int]:
    """The rows of all days of a staging table that changed after ``facts`` were last
    refreshed (all rows the first time, none if nothing changed), and the version they
    are complete to.

    ``day_column`` is the table's partition column; ``day`` computes it for rows of
    the seed folder."""
    version, done = store.version(table), store.applied(facts, table)
    if done < 0:
        return store.read(table), version
    days = [date.fromisoformat(d) for d in store.changed_since(table, done) if d != "__HIVE_DEFAULT_PARTITION__"]
    if not days:
        return None, version
    rows = store.written(table).where(F.col(day_column).isin(days))
    if not store.owns(table) and (seeded := store.seed(table)) is not None:
        rows = seeded.where(day.isin(days)).unionByName(rows.select(*seeded.columns))
    return rows, version


def _touched(rows: DataFrame, since: datetime, times: list[str], *days: Column) -> DataFrame:
    """All rows of the ``days`` on which some row has one of its ``times`` at or after ``since``."""
    keys = {f"_day{i}": day for i, day in enumerate(days)}
    late = F.greatest(*times) if len(times) > 1 else F.col(times[0])
    touched = rows.where(late >= F.lit(since)).select(*[day.alias(key) for key, day in keys.items()]).distinct()
    return rows.withColumns(keys).join(touched, list(keys), "left_semi").drop(*keys)


def refresh_weather_warehouse(store: TableStore, readings: DataFrame | None = None,
                              since: datetime | None = None) -> None:
    """Load new cities and dates, then recompute and upsert hourly and daily facts.

    Staging is scanned once, into the hourly grain of ``weather_grain``,
    which is checkpointed (it is small: one row per city-hour) and feeds
    every later step.
    """
    mark = None
    if readings is None:
        readings, version = changed_rows(store, "weather_raw", "fact_weather_daily", "event_date",
                                         F.to_date("event_timestamp"))
        mark = {"weather_raw": version}
        if readings is None:
            return
    elif since is not None:
        readings = _touched(readings, since, ["inserted_at"], F.col("city"), F.to_date("event_timestamp"))
    grain = wh.weather_grain(readings).checkpoint()

    store.append_rows("dim_city", lambda: wh.new_cities(readings, store.read("dim_city"), grain=grain))
    store.append_rows("dim_date", lambda: wh.new_dates(wh.weather_dates(grain), store.read("dim_date")))
    dim_city, dim_date = store.read("dim_city"), store.read("dim_date")
    upsert_fact_table(store, "fact_weather_hourly",
                      wh.fact_weather_hourly_build(None, dim_city, dim_date, grain=grain), wh.HOURLY_KEYS)
    upsert_fact_table(store, "fact_weather_daily",
                      wh.fact_weather_daily_build(None, dim_city, dim_date, grain=grain), wh.DAILY_KEYS, mark)


def add_weather_dates(store: TableStore, readings: DataFrame) -> None:
    """The weather refresh's date step alone: add the readings' dates to the
    shared date dimension."""
    store.append_rows("dim_date", lambda: wh.new_dates(wh.weather_dates(readings), store.read("dim_date")))


def refresh_flight_warehouse(store: TableStore, flights: DataFrame | None = None,
                             since: datetime | None = None) -> None:
    """Load new airports and flight dates (into the shared date dimension),
    then recompute and upsert daily flight facts."""
    mark = None
    if flights is None:
        flights, version = changed_rows(store, "flight_raw", "fact_flight_daily", "flight_date", wh.flight_date())
        mark = {"flight_raw": version}
        if flights is None:
            return
    elif since is not None:
        times = [c for c in ("inserted_at", "fetched_at", "updated_at") if c in flights.columns]
        flights = _touched(flights, since, times, wh.flight_date())
    counts = wh.daily_flight_counts_by_code(flights).checkpoint()

    store.append_rows("dim_airport", lambda: wh.new_airports(counts, store.read("dim_airport")))
    store.append_rows("dim_date", lambda: wh.new_dates(counts.select("full_date").distinct(), store.read("dim_date")))
    upsert_fact_table(store, "fact_flight_daily",
                      wh.facts_of_flight_counts(counts, store.read("dim_airport"), store.read("dim_date")),
                      wh.FLIGHT_KEYS, mark)
