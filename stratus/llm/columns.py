"""Keep a caller's columns apart from those an operator works with."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def without(frame: DataFrame, *names: str) -> DataFrame:
    """Drop columns that an operator's result columns of these names replace."""
    taken = {n.lower() for n in names}
    return frame.select([F.col(quoted(c)) for c in frame.columns if c.lower() not in taken])


def row_struct(frame: DataFrame) -> Column:
    """All columns as one struct, so that their names clash with no other."""
    return F.struct(*[F.col(quoted(c)) for c in frame.columns])


def parked(frame: DataFrame) -> list[Column]:
    """All columns under names that no operator uses. Unlike a struct of them, they
    are dropped one by one where nobody asks for them."""
    return [F.col(quoted(c)).alias(f"column {i}") for i, c in enumerate(frame.columns)]


def unparked(frame: DataFrame) -> list[Column]:
    """The columns of ``frame`` again, after ``parked``."""
    return [F.col(f"`column {i}`").alias(c) for i, c in enumerate(frame.columns)]


def text_fingerprint(text: str = "text") -> Column:
    """Tells apart rows that share an id but not their text."""
    return F.xxhash64(F.col(quoted(text)))
