"""Top-1 per group: the whole row with the greatest ordering value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   columns: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct ``keys`` (nulls forming their own group): the row
    whose ``order`` tuple is greatest, later columns breaking ties.

    Planned as a grouped ``max`` over a struct led by the ordering columns,
    so each map task keeps one row per key before the shuffle; a key holding
    a large share of all rows costs no more shuffle than any other.
    ``order`` columns should be non-null, since null sorts lowest.
    """
    columns = list(columns if columns is not None else
                   [c for c in df.columns if c not in keys])
    payload = list(order) + [c for c in columns if c not in order]
    best = F.max(F.struct(*[F.col(c).alias(f"_o{i}") if i < len(order) else F.col(c)
                            for i, c in enumerate(payload)])).alias("_best")
    out = df.groupBy(*keys).agg(best)
    picked = []
    for i, c in enumerate(payload):
        field = f"_o{i}" if i < len(order) else c
        picked.append(F.col("_best")[field].alias(c))
    return out.select(*[F.col(k) for k in keys], *picked).select(
        *keys, *[c for c in columns if c not in keys])
