"""Merges of new rows into keyed tables, expressed as joins and unions.

Parquet has no ``MERGE``; each merge returns the whole new table state as a
DataFrame and the caller publishes it as a new table version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def insert_if_absent(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``source`` whose keys ``target`` lacks (conflict does nothing).

    Keys compare exactly; a null key never matches. Returns only the new
    rows, so callers can number them before appending.
    """
    cond = [source[k] == target[k] for k in keys]
    return source.join(target.select(*keys), cond, "left_anti")


def upsert_by_key(target: DataFrame, source: DataFrame, keys: Sequence[str],
                  keep_from_target: Sequence[str] = ()) -> DataFrame:
    """Merge ``source`` into ``target`` on ``keys``.

    A key only in ``target`` keeps its row; a key in ``source`` takes the
    source row, except for ``keep_from_target`` columns (ids), which keep the
    target's value when the key existed. Columns follow ``target``.
    """
    cols = target.columns
    t = target.alias("t")
    s = source.alias("s")
    cond = [F.col(f"t.{k}") == F.col(f"s.{k}") for k in keys]
    joined = t.join(s, cond, "full_outer")
    in_source = F.col(f"s.{keys[0]}").isNotNull()
    for k in keys[1:]:
        in_source = in_source & F.col(f"s.{k}").isNotNull()
    out = []
    for c in cols:
        if c in keys:
            out.append(F.coalesce(F.col(f"s.{c}"), F.col(f"t.{c}")).alias(c))
        elif c in keep_from_target:
            out.append(F.coalesce(F.col(f"t.{c}"), F.col(f"s.{c}")).alias(c))
        else:
            out.append(F.when(in_source, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
    return joined.select(*out)


def add_counters(target: DataFrame, deltas: DataFrame, keys: Sequence[str],
                 counters: Sequence[str]) -> DataFrame:
    """Add ``deltas`` counters into ``target`` per key; a side without the
    key counts 0. Pre-aggregated union then one grouped sum, so a hot key is
    combined map-side."""
    both = (target.select(*keys, *counters)
            .unionByName(deltas.select(*keys, *counters)))
    return both.groupBy(*keys).agg(*[F.sum(c).cast("long").alias(c) for c in counters])


def first_and_last(events: DataFrame, key: Column | str, order: str,
                   first_cols: Sequence[str], last_cols: Sequence[str]) -> DataFrame:
    """Per non-null key, ``first_cols`` of the lowest-``order`` row and
    ``last_cols`` of the highest-``order`` row (values kept even when null),
    plus ``_first_order``, ``_last_order`` and ``_rows``.

    Grouped ``min_by`` / ``max_by`` over structs: partial aggregation keeps
    one candidate per key per map task, so repeated keys do not pile up in
    one reducer.
    """
    k = F.col(key) if isinstance(key, str) else key
    return (events.where(k.isNotNull())
            .groupBy(k.alias("_key"))
            .agg(F.min_by(F.struct(*first_cols), F.col(order)).alias("_first"),
                 F.max_by(F.struct(*last_cols), F.col(order)).alias("_last"),
                 F.min(order).alias("_first_order"),
                 F.max(order).alias("_last_order"),
                 F.count(F.lit(1)).alias("_rows")))
