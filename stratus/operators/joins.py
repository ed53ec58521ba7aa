"""Joins against tables that are usually small.

They carry no hint: Spark broadcasts a side whose size, known from file
statistics or, under adaptive execution, from the measured output of its shuffle
stage, is below ``spark.sql.autoBroadcastJoinThreshold``, and uses a sort-merge
join otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame


def join_small(big: DataFrame, small: DataFrame, on: Sequence[str] | Column,
               how: str = "inner") -> DataFrame:
    """``big.join(small, on, how)``; semi and anti joins keep the order of
    ``big``'s columns."""
    joined = big.join(small, on if isinstance(on, Column) else list(on), how)
    return joined.select(*big.columns) if how in ("left_semi", "left_anti") else joined
