"""Surrogate keys.

Dimension members are numbered consecutively after the largest existing id,
in natural-key order; fact rows get an id derived from their grain, so a
rerun or a late refresh gives every key the same id without coordination.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Fact ids derived from a key hash live in [2**62, 2**63): far above ids a
# serial counter hands out, so derived and counted ids never meet.
_HASH_ID_BASE = 1 << 62
_HASH_ID_MASK = (1 << 62) - 1


def grain_id(*cols: Column | str) -> Column:
    """A BIGINT id that depends only on the grain columns."""
    h = F.xxhash64(*[F.col(c) if isinstance(c, str) else c for c in cols])
    return (F.lit(_HASH_ID_BASE) + h.bitwiseAND(F.lit(_HASH_ID_MASK))).cast("long")


def number_consecutively(df: DataFrame, order: Sequence[str], start: int,
                         id_col: str) -> DataFrame:
    """Add ``id_col`` = start + 1, start + 2, ... in ascending ``order``.

    ``order`` must be unique. Rows are range-partitioned on the order so
    several tasks number them: each partition sorts and counts its rows, and a
    prefix sum over those counts (one row per partition) gives every partition
    its offset. The rows are shuffled once and checkpointed with their place:
    planned a second time, ranges could be cut elsewhere.
    """
    # Spark's increasing ids hold the partition above 33 bits that count its rows.
    ranged = (df.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_place", F.monotonically_increasing_id()).checkpoint()
              .withColumns({"_part": F.shiftright("_place", 33), "_nth": F.col("_place") % (1 << 33) + 1}))
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    numbered = (ranged.join(F.broadcast(offsets), "_part")
                .withColumn(id_col, (F.lit(int(start)) + F.col("_offset") + F.col("_nth")).cast("long")))
    return numbered.drop("_part", "_offset", "_place", "_nth")


def max_id(df: DataFrame, id_col: str) -> int:
    """Largest value of ``id_col`` (0 for an empty table), as a Python int.

    One aggregate row reaches the driver; Parquet footers often answer it
    without scanning data.
    """
    row = df.agg(F.max(id_col).alias("m")).first()
    return int(row["m"]) if row is not None and row["m"] is not None else 0
