"""Compress vectors to short codes by product quantisation in whole numbers.

A vector is cut into equal parts, and each part is replaced by the number of the
nearest entry of a codebook that belongs to its position. Codebooks are improved
in rounds: every part goes to its nearest entry, and entries move to the mean of
their parts.

Most parts are never compared with most entries. Within a chunk of vectors, the
parts of a position are sorted along a Hilbert curve and cut into flat blocks with
their bounding box and their sum. The distances of a box to the entries leave a
shortlist that holds the nearest entry of every part in it. A shortlist of one
settles the whole block by its sum; the others are evaluated part by part. All
arithmetic is in integers, so results do not depend on how the rows are spread.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.llm.columns import quoted, row_struct, without
from stratus.llm.scratch import Scratch
from stratus.llm.vectors import finite, matrices

#: Vector components in a chunk: 16,384 vectors of 64.
CHUNK_VALUES = 1 << 20
#: Parts in a block.
BLOCK = 32
#: Distances computed at once.
COMPARISONS = 1 << 20
#: Distances stay below this, so that a distance and an entry's number fit into 64 bits.
DISTANCE_LIMIT = 1 << 54


def compress_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256,
                     id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """Give every vector a code of ``parts`` entry numbers; returns the coded rows
    and the codebooks (by part, entry and position within the part).

    Components become ``floor(scale * x)``. Codebooks start as the parts of the
    vectors with the ``entries`` smallest ids (fewer if there are fewer). A part
    goes to the entry at the least squared Euclidean distance, of equal ones the
    first; an entry becomes the floor of its parts' mean, or stays if it has none.

    The rows have the other columns of ``vectors`` with ``code`` (two hexadecimal
    digits per part) and ``error`` (squared distance to the entries); input columns
    of these names are replaced. Vectors that are null, empty or hold a null or
    non-finite component are left out, and so are those of another length than
    the vector with the smallest id. That length must be a multiple of ``parts``.
    Components so large that distances exceed 64 bits are an error.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has room for 1 to 256 entries")
    scratch = Scratch(vectors.sparkSession, "vector-codes")
    vectors = without(vectors, "code", "error")
    kept = vectors.where(finite(quoted(vector_col)))
    scaled = F.transform(quoted(vector_col), lambda x: F.floor(x.cast("double") * scale))
    seeds = [r.vector for r in kept.select(F.col(quoted(id_col)).alias("id"), scaled.alias("vector"))
             .orderBy(F.asc_nulls_last("id"), "vector").limit(entries).collect()]
    width = len(seeds[0]) if seeds else parts
    if width % parts:
        raise ValueError(f"vectors of {width} components cannot be cut into {parts} equal parts")
    books = np.array([s for s in seeds if len(s) == width], dtype=np.int64).reshape(-1, parts, width // parts)
    books = books.transpose(1, 0, 2)

    rest = without(kept, vector_col)
    row = rest.select(row_struct(rest).alias("row"))
    chunks = scratch.store(
        kept.where(F.size(quoted(vector_col)) == width).select(row_struct(rest).alias("row"), scaled.alias("vector"))
        .mapInArrow(_pack(parts), T.StructType(
            [T.StructField("rows", T.ArrayType(row.schema["row"].dataType))]
            + [T.StructField(name, T.BinaryType()) for name in Chunk.ARRAYS])))
    for _ in range(rounds):
        books = _improve(books, chunks)
    coded = chunks.mapInArrow(_encode(books), T.StructType(
        rest.schema.fields + [T.StructField("code", T.StringType()), T.StructField("error", T.LongType())]))
    return coded, books


def _improve(books: np.ndarray, chunks: DataFrame) -> np.ndarray:
    """The codebooks after one round. One row per entry and axis reaches the driver."""
    sums = (chunks.select(*Chunk.ARRAYS).mapInArrow(_sum_up(books), "part int, entry int, axis int, total long, found long")
            .groupBy("part", "entry", "axis")
            .agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("found").alias("found")))
    moved = books.copy()
    for row in sums.collect():
        moved[row["part"], row["entry"], row["axis"]] = int(row["total"]) // row["found"]
    return moved


class Chunk:
    """Vectors of one chunk by part: ``points`` in blocks along the curve, the last
    one filled up with its last point; ``order``, the row of each point; and of
    each block the bounding box (``low``, ``high``) and the ``sums`` of its points."""

    ARRAYS = {"points": np.int32, "order": np.int32, "low": np.int32, "high": np.int32, "sums": np.int64}

    def __init__(self, batch: pa.RecordBatch, row: int, parts: int):
        def array(name: str) -> np.ndarray:
            return np.frombuffer(batch.column(name)[row].as_buffer(), self.ARRAYS[name])

        self.order = array("order").reshape(parts, -1)
        self.size = self.order.shape[1]
        blocks = -(-self.size // BLOCK)
        self.low, self.high, self.sums = (array(name).reshape(parts, blocks, -1) for name in ("low", "high", "sums"))
        self.points = array("points").reshape(parts, blocks, BLOCK, -1)
        self.filled = np.full(blocks, BLOCK)
        self.filled[-1] = self.size - BLOCK * (blocks - 1)


def _pack(parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for taken, values in matrices(batch, "vector", CHUNK_VALUES):
                largest = max(int(values.max()), -int(values.min()))
                if values.shape[1] // parts * (2 * largest) ** 2 >= DISTANCE_LIMIT:
                    raise ValueError("vector components are too large to be compared in 64 bits")
                arrays: dict[str, list[np.ndarray]] = {name: [] for name in Chunk.ARRAYS}
                for part in np.split(values, parts, axis=1):
                    order = np.argsort(hilbert_index(part), kind="stable")
                    points = part[order]
                    starts = np.arange(0, len(points), BLOCK)
                    for name, array in (("order", order), ("points", np.pad(points, ((0, -len(points) % BLOCK), (0, 0)), "edge")),
                                        ("low", np.minimum.reduceat(points, starts)),
                                        ("high", np.maximum.reduceat(points, starts)),
                                        ("sums", np.add.reduceat(points, starts))):
                        arrays[name].append(array)
                rows = batch.column("row").take(taken)
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows)]
                    + [pa.array([np.stack(arrays[name]).astype(kind).tobytes()], pa.binary())
                       for name, kind in Chunk.ARRAYS.items()], ["rows", *Chunk.ARRAYS])
    return run


def hilbert_index(points: np.ndarray) -> np.ndarray:
    """Where points lie along a Hilbert curve through their bounding box.

    The curve has up to 8 bits per axis and 62 in all; of points with more axes than
    that, only the first 62 count.
    """
    points = points[:, :62]
    bits = min(8, 62 // points.shape[1])
    low = points.min(axis=0)
    span = np.maximum(points.max(axis=0) - low, 1)
    axes = list(((points - low) / span * ((1 << bits) - 1)).astype(np.int64).T)
    # From the coarsest level down, the finer bits are mirrored or exchanged so that
    # the curve leaves a cell next to where it enters the following one.
    for level in range(bits - 1, 0, -1):
        finer = (1 << level) - 1
        for i, axis in enumerate(axes):
            upper = axis >> level & 1 == 1
            exchanged = np.where(upper, 0, (axes[0] ^ axis) & finer)
            axes[0] = axes[0] ^ np.where(upper, finer, exchanged)
            if i:
                axes[i] = axis ^ exchanged
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    mirrored = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        mirrored ^= np.where(axes[-1] >> level & 1 == 1, (1 << level) - 1, 0)
    index = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            index = index << 1 | (axis ^ mirrored) >> level & 1
    return index


def shortlists(low: np.ndarray, high: np.ndarray, book: np.ndarray) -> np.ndarray:
    """By box and entry, whether the entry may be nearest to a point of the box: not
    if even its least distance exceeds what another entry has at most."""
    least = np.zeros((len(low), len(book)), dtype=np.int64)
    most = np.zeros_like(least)
    for axis in range(book.shape[1]):
        below = low[:, axis, None] - book[:, axis]
        above = book[:, axis] - high[:, axis, None]
        least += np.maximum(np.maximum(below, above), 0) ** 2
        most += np.maximum(np.abs(below), np.abs(above)) ** 2
    return least <= most.min(axis=1)[:, None]


def nearest_listed(points: np.ndarray, listed: np.ndarray, book: np.ndarray) -> np.ndarray:
    """For blocks of points, the nearest of the entries on the block's shortlist; of
    equally near ones the first."""
    found = np.zeros(points.shape[:2], dtype=np.int64)
    step = max(1, COMPARISONS // (BLOCK * len(book)))
    for start in range(0, len(points), step):
        block, entry = np.nonzero(listed[start:start + step])
        own = points[start:start + step]
        distance = np.zeros((len(block), BLOCK), dtype=np.int64)
        for axis in range(book.shape[1]):
            distance += (own[block, :, axis] - book[entry, axis, None]) ** 2
        heads = np.searchsorted(block, np.arange(len(own)))
        found[start:start + step] = np.minimum.reduceat(distance << 8 | entry[:, None], heads, axis=0) & 255
    return found


def _sum_up(books: np.ndarray):
    """Count and add up the parts that go to each entry."""
    parts, entries, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((parts, entries), dtype=np.int64)
        totals = np.zeros(books.shape, dtype=np.int64)
        for batch in batches:
            for row in range(batch.num_rows):
                chunk = Chunk(batch, row, parts)
                for i, book in enumerate(books):
                    listed = shortlists(chunk.low[i], chunk.high[i], book)
                    alone = listed.sum(axis=1) == 1
                    entry = listed[alone].argmax(axis=1)
                    np.add.at(found[i], entry, chunk.filled[alone])
                    np.add.at(totals[i], entry, chunk.sums[i, alone])
                    real = (np.arange(BLOCK) < chunk.filled[~alone, None])
                    entry = nearest_listed(chunk.points[i, ~alone], listed[~alone], book)[real]
                    found[i] += np.bincount(entry, minlength=entries)
                    np.add.at(totals[i], entry, chunk.points[i, ~alone][real])
        part, entry, axis = (x.reshape(-1) for x in np.indices(books.shape, dtype=np.int32))
        used = found[part, entry] > 0
        yield pa.RecordBatch.from_arrays(
            [pa.array(x[used]) for x in (part, entry, axis, totals.reshape(-1), found[part, entry])],
            ["part", "entry", "axis", "total", "found"])
    return run


def _encode(books: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                chunk = Chunk(batch, row, len(books))
                codes = np.zeros((chunk.size, len(books)), dtype=np.uint8)
                errors = np.zeros(chunk.size, dtype=np.int64)
                for i, book in enumerate(books):
                    entry = nearest_listed(chunk.points[i], shortlists(chunk.low[i], chunk.high[i], book), book)
                    entry = entry.reshape(-1)[:chunk.size]
                    points = chunk.points[i].reshape(-1, book.shape[1])[:chunk.size]
                    codes[chunk.order[i], i] = entry
                    errors[chunk.order[i]] += ((points - book[entry]) ** 2).sum(axis=1)
                rows = batch.column("rows")[row].values
                digits = codes.tobytes().hex()
                step = 2 * len(books)
                yield pa.RecordBatch.from_arrays(
                    [rows.field(f) for f in range(rows.type.num_fields)]
                    + [pa.array([digits[at:at + step] for at in range(0, len(digits), step)], pa.string()), pa.array(errors)],
                    [rows.type.field(f).name for f in range(rows.type.num_fields)] + ["code", "error"])
    return run
