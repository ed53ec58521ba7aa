"""Nearest neighbours by a block matrix join.

Vectors are cut into blocks and rounded to 8-bit integers. Every block of queries
meets every block of candidates, and one product of the two integer matrices gives
all their distances, each with a bound of the error that rounding makes. Only
pairs that may still be among the nearest are computed again from the original
vectors. Each task keeps a heap of the nearest per query, and Spark merges the
tasks' heaps, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappush, heapreplace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.llm.columns import quoted
from stratus.llm.scratch import Scratch
from stratus.llm.vectors import finite, matrices

#: Vector components in a block: 2,048 vectors of 64.
BLOCK_VALUES = 1 << 17
#: Blocks that one task of the join reads from either side.
BLOCKS_PER_TASK = 64
#: Pairs whose distance is computed from the original vectors at once.
PAIRS = 1 << 15
#: Sums of so many products of 8-bit integers are exact in 32-bit floats.
EXACT_WIDTH = 1024


def nearest_vectors(vectors: DataFrame, queries: Column, k: int = 10, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors of every row for which ``queries`` holds.

    All rows but the query's own are candidates; nearness is Euclidean distance in
    double precision. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``, the distance; equal distances rank by id. With fewer candidates
    there are fewer rows.

    Rows without an id and vectors that are null, empty, zero or hold a null or
    non-finite component take no part. Vectors are compared with those of their own
    length only. Of rows that repeat an id the smallest vector counts.

    The work grows with queries times candidates. Neither side is shuffled for it:
    a task reads some blocks of both.
    """
    scratch = Scratch(vectors.sparkSession, "nearest-vectors")
    rows = scratch.store(
        vectors.select(F.col(quoted(id_col)).cast("long").alias("id"), F.col(quoted(vector_col)).alias("vector"),
                       F.coalesce(queries, F.lit(False)).alias("asks"))
        .where(F.col("id").isNotNull() & finite("vector") & F.exists("vector", lambda x: x != 0))
        .groupBy("id").agg(F.min("vector").alias("vector"), F.bool_or("asks").alias("asks")))
    asking = _blocks(rows.where("asks"), scratch).withColumnsRenamed({c: f"q_{c}" for c in BLOCK.names})
    # The join is of blocks, not rows: a few thousand vectors are one row here.
    tiles = asking.crossJoin(_blocks(rows, scratch))
    found = scratch.store(tiles.mapInArrow(_nearest(k), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


BLOCK = T.StructType([
    T.StructField("width", T.IntegerType()), T.StructField("ids", T.ArrayType(T.LongType())),
    T.StructField("vectors", T.BinaryType()), T.StructField("codes", T.BinaryType()),
    T.StructField("steps", T.ArrayType(T.DoubleType())), T.StructField("norms", T.ArrayType(T.DoubleType())),
    T.StructField("errors", T.ArrayType(T.DoubleType()))])


def _blocks(rows: DataFrame, scratch: Scratch) -> DataFrame:
    """Store ``rows`` as blocks, dealt evenly to as many tasks as they need."""
    size = rows.agg(F.coalesce(F.sum(F.size("vector")), F.lit(0))).first()[0]
    blocks = -(-size // BLOCK_VALUES)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    tasks = max(1, -(-blocks // BLOCKS_PER_TASK), min(blocks, cores))
    return scratch.store(rows.select("id", "vector").repartition(tasks).mapInArrow(_pack, BLOCK))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Round vectors to multiples of a step of their own, at most 127 of them."""
    for batch in batches:
        for taken, original in matrices(batch, "vector", BLOCK_VALUES):
            values = original.astype(np.float64)
            steps = np.abs(values).max(axis=1) / 127
            steps[steps == 0] = 1  # a component too small to be divided
            codes = np.rint(values / steps[:, None]).astype(np.int8)
            errors = np.linalg.norm(values - codes * steps[:, None], axis=1)
            row = {"width": original.shape[1], "ids": batch.column("id").take(taken).to_numpy(),
                   "vectors": values.tobytes(), "codes": codes.tobytes(), "steps": steps,
                   "norms": np.linalg.norm(values, axis=1), "errors": errors}
            yield pa.RecordBatch.from_pylist([row], pa.schema(
                [("width", pa.int32()), ("ids", pa.list_(pa.int64())), ("vectors", pa.binary()), ("codes", pa.binary()),
                 *[(c, pa.list_(pa.float64())) for c in ("steps", "norms", "errors")]]))


class Block:
    """A block's columns as arrays."""

    def __init__(self, batch: pa.RecordBatch, row: int, prefix: str = ""):
        def column(name: str) -> pa.Scalar:
            return batch.column(prefix + name)[row]

        self.width = column("width").as_py()
        self.ids, self.steps, self.norms, self.errors = (
            column(c).values.to_numpy() for c in ("ids", "steps", "norms", "errors"))
        self.vectors = np.frombuffer(column("vectors").as_buffer(), np.float64).reshape(-1, self.width)
        self.codes = np.frombuffer(column("codes").as_buffer(), np.int8).reshape(-1, self.width).astype(np.float32)


def squared_bounds(a: Block, b: Block) -> tuple[np.ndarray, np.ndarray]:
    """Between which values the squared distance of every pair lies."""
    products = np.zeros((len(a.ids), len(b.ids)))
    for low in range(0, a.width, EXACT_WIDTH):
        part = slice(low, low + EXACT_WIDTH)
        products += a.codes[:, part] @ b.codes[:, part].T
    products *= a.steps[:, None]
    products *= b.steps
    both = (a.norms ** 2)[:, None] + b.norms ** 2
    off = 2 * (np.outer(a.norms + a.errors, b.errors) + np.outer(a.errors, b.norms)) + 1e-9 * both
    middle = both - 2 * products
    return middle - off, middle + off


def _nearest(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps: dict[int, list[tuple[float, int]]] = {}  # of (-distance, -id), the farthest first
        for batch in batches:
            for row in range(batch.num_rows):
                asking, block = Block(batch, row, "q_"), Block(batch, row)
                if asking.width == block.width:
                    _search(asking, block, heaps, k)
        rows = [(query, -i, -far) for query, heap in heaps.items() for far, i in heap]
        for low in range(0, len(rows), 1 << 16):
            queries, ids, distances = zip(*rows[low:low + (1 << 16)])
            yield pa.RecordBatch.from_arrays([pa.array(queries, pa.int64()), pa.array(ids, pa.int64()),
                                              pa.array(distances, pa.float64())], ["query_id", "vec_id", "score"])
    return run


def _search(asking: Block, block: Block, heaps: dict[int, list[tuple[float, int]]], k: int) -> None:
    """Put the block's vectors that are among a query's ``k`` nearest so far into its heap."""
    least, most = squared_bounds(asking, block)
    own = asking.ids[:, None] == block.ids
    least[own] = most[own] = np.inf
    limit = np.partition(most, k - 1, axis=1)[:, k - 1] if len(block.ids) >= k else np.full(len(most), np.inf)
    known = [heaps.setdefault(query, []) for query in asking.ids.tolist()]
    farthest = np.array([-heap[0][0] if len(heap) == k else np.inf for heap in known])
    queries, found = np.nonzero((least <= np.minimum(limit, farthest ** 2 * (1 + 1e-9))[:, None]) & ~own)
    distances = np.concatenate([np.zeros(0)] + [
        np.sqrt(((asking.vectors[queries[low:low + PAIRS]] - block.vectors[found[low:low + PAIRS]]) ** 2).sum(axis=1))
        for low in range(0, len(queries), PAIRS)])
    ids = block.ids[found]
    order = np.lexsort((ids, distances, queries))
    nth = np.arange(len(order)) - np.searchsorted(queries, queries)
    order = order[nth < k]
    for query, far, i in zip(queries[order].tolist(), (-distances[order]).tolist(), (-ids[order]).tolist()):
        heap = known[query]
        if len(heap) < k:
            heappush(heap, (far, i))
        elif (far, i) > heap[0]:
            heapreplace(heap, (far, i))
