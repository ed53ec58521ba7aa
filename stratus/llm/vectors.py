"""Vector columns: which vectors count, and their values as matrices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def finite(vector: str) -> Column:
    """Whether a vector is there, has components, and all of them are finite numbers."""
    infinity = F.lit(float("inf"))
    return (F.coalesce(F.size(vector) > 0, F.lit(False))
            & F.forall(vector, lambda x: F.coalesce(F.abs(x) < infinity, F.lit(False))))


def matrices(rows: pa.RecordBatch, vector: str, most_values: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """The vectors as matrices of at most ``most_values`` components (one row at
    least), each with the numbers of its rows. Vectors of different lengths never
    share a matrix."""
    lengths = rows.column(vector).value_lengths().to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        own = np.flatnonzero(lengths == length)
        step = max(1, most_values // int(length))
        for low in range(0, len(own), step):
            taken = pa.array(own[low:low + step])
            values = rows.column(vector).take(taken).flatten().to_numpy(zero_copy_only=False)
            yield taken, values.reshape(len(taken), length)
