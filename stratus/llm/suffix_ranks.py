"""Remove byte strings that occurred earlier, found by ranking ever longer strings.

As in prefix doubling, positions are told apart by short strings first, and each
turn takes strings about twice as long; what is unique drops out at once. With a
width of 100 bytes, strings of 25, 63 and 100 bytes are compared.

Neighbouring positions are ranked together, as a stretch: the windows that share an
anchor (see ``textscan.anchored_windows``). A stretch that occurred earlier as a whole
is settled in the first turn. Only windows of stretches that agree with others in part,
mostly where repeats begin and end, are ranked one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.llm.columns import quoted, text_fingerprint
from stratus.llm.prefilter import likely_matches, sure_misses
from stratus.llm.scratch import Scratch
from stratus.llm.textscan import Piece, RollingHash, anchored_windows, mix, pieces


def remove_repeated_bytes(docs: DataFrame, width: int = 100, first_width: int = 25,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every byte covered by a ``width``-byte string that also starts earlier:
    in a document with a smaller id, or further up in the same one.

    Texts count as UTF-8, null as empty. Strings are judged on the input and stay
    within one document. ``first_width`` is the length of the strings ranked
    first. Returns a row per input row: ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed runs) and ``kept``, the bytes left. Rows without
    an id are returned whole; rows that repeat an id count as one document's.
    """
    scratch = Scratch(docs.sparkSession, "suffix-ranks")
    texts = docs.select(F.col(quoted(id_col)).cast("long").alias("id"), text_fingerprint(text_col).alias("print"),
                        F.encode(F.coalesce(F.col(quoted(text_col)), F.lit("")), "UTF-8").alias("text"))
    document = ["id", "print"]
    stretches = scratch.store(_rank_stretches(texts.where("id is not null").mapInArrow(
        _stretches(width, first_width),
        "gram long, whole long, sides long, id long, print long, run long, repeated boolean")))

    unsure = scratch.store(stretches.where("size(unsure) > 0").select(*document, F.col("unsure").alias("runs")))
    windows = likely_matches(texts, unsure, document).join(unsure, document).mapInArrow(
        _single_windows(width), "string long, id long, print long, run long")
    later = (windows.withColumn("repeated", _is_later("string")).where("repeated")
             .groupBy(*document).agg(F.collect_set("run").alias("runs")))

    repeats = scratch.store(stretches.where("size(runs) > 0").select(*document, "runs").unionByName(later)
                            .groupBy(*document).agg(F.flatten(F.collect_list("runs")).alias("runs")))
    touched = likely_matches(texts, repeats, document).join(repeats, document, "left")
    whole = sure_misses(texts, repeats, document)
    return touched.unionByName(whole, allowMissingColumns=True).mapInArrow(
        _cut(width), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def _rank_stretches(stretches: DataFrame) -> DataFrame:
    """Per document, the ``runs`` that occurred earlier as a whole, and those that are
    ``unsure``: others agree with them in part. Both hold start and size of each.

    Two stretches that share a window also share the bytes on one side of their
    anchor, so those that share neither side are told apart here.
    """
    before, after = F.shiftright("sides", 32), F.col("sides").bitwiseAND(0xFFFFFFFF)

    def others_share(side: Column) -> Column:
        same = Window.partitionBy("gram", side)
        return F.min("whole").over(same) < F.max("whole").over(same)

    return (stretches.withColumn("found", F.count("*").over(Window.partitionBy("gram"))).where("repeated or found > 1")
            .withColumn("repeated", F.col("repeated") | _is_later("gram", "whole"))
            .withColumn("unsure", ~F.col("repeated") & (others_share(before) | others_share(after)))
            .where("repeated or unsure").groupBy("id", "print")
            .agg(F.collect_set(F.when(F.col("repeated"), F.col("run"))).alias("runs"),
                 F.collect_set(F.when(F.col("unsure"), F.col("run"))).alias("unsure")))


def _is_later(*string: str) -> Column:
    """Whether the same string also starts in a smaller id or further up."""
    place = F.struct("id", "run")
    return place > F.min(place).over(Window.partitionBy(*string))


def _stretches(width: int, first_width: int):
    """Stretches of windows that share an anchor of ``first_width`` bytes: hashes of the
    anchor, of all their bytes, and of the anchor with half of what a window has
    besides, before it and after it."""
    reach = (width - first_width + 1) // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy(zero_copy_only=False)
            for piece in pieces(batch.column("text")):
                codes = piece.byte_codes()
                found = anchored_windows(codes, piece.bounds, width, first_width)
                if not found:
                    continue
                rolling, anchor, rows = RollingHash(codes), found["anchor"], piece.first + found["row"]
                begin = piece.bounds[found["row"]] + found["start"]
                end = begin + found["size"] + width - 1
                whole = rolling.spans(begin, end)
                # A side that no window of the stretch has in full matches only equal stretches.
                low, high = anchor - reach, anchor + first_width + reach
                before, after = whole.copy(), whole.copy()
                full = begin <= low
                before[full] = rolling.spans(low[full], anchor[full] + first_width)
                full = high <= end
                after[full] = rolling.spans(anchor[full], high[full])
                sides = (before & np.uint64(0xFFFFFFFF00000000)) | (after >> np.uint64(32))
                # Copies that stand close together are settled here, so that text that very
                # many documents share does not meet in one place.
                repeated = _repeats_earlier(whole, ids[rows], found["start"])
                gram = np.where(repeated, mix(whole + begin.astype(np.uint64)), found["gram"])
                taken = pa.array(rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(gram.view(np.int64)), pa.array(whole.view(np.int64)), pa.array(sides.view(np.int64)),
                     batch.column("id").take(taken), batch.column("print").take(taken),
                     pa.array((found["start"] << 32) + found["size"]), pa.array(repeated)],
                    ["gram", "whole", "sides", "id", "print", "run", "repeated"])
    return run


def _repeats_earlier(whole: np.ndarray, ids: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Whether an equal stretch stands in a smaller id or further up."""
    order = np.lexsort((start, ids, whole))
    heads = np.concatenate(([True], whole[order][1:] != whole[order][:-1]))
    first = order[heads][np.cumsum(heads) - 1]
    out = np.empty(len(ids), dtype=bool)
    out[order] = (ids[order] > ids[first]) | (start[order] > start[first])
    return out


def _single_windows(width: int):
    """A hash of every window in the runs in question."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column("text")):
                begin, size = _windows(piece, batch.column("runs"))
                at = np.flatnonzero(_covered(len(piece.data), begin, begin + size))
                rows = np.searchsorted(piece.bounds, at, side="right") - 1
                strings = RollingHash(piece.byte_codes()).spans(at, at + width)
                taken = pa.array(piece.first + rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(strings.view(np.int64)), batch.column("id").take(taken), batch.column("print").take(taken),
                     pa.array(((at - piece.bounds[rows]) << 32) + 1)], ["string", "id", "print", "run"])
    return run


def _windows(piece: Piece, runs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where in the piece each of its texts' runs begins, and its number of windows."""
    own = runs.slice(piece.first, piece.rows)
    codes = own.flatten().to_numpy(zero_copy_only=False)
    each = own.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return np.repeat(piece.bounds[:-1], each) + (codes >> 32), codes & 0xFFFFFFFF


def _covered(size: int, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    edges = np.zeros(size + 1, dtype=np.int64)
    np.add.at(edges, begin, 1)
    np.add.at(edges, end, -1)
    return np.cumsum(edges[:-1]) > 0


def _cut(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = batch.column("runs")
            for piece in pieces(batch.column("text")):
                begin, size = _windows(piece, runs)
                gone = _covered(len(piece.data), begin, begin + size + width - 1)
                heads = gone.copy()
                heads[1:] &= ~gone[:-1]
                borders = piece.bounds[:-1][piece.bounds[:-1] < len(gone)]
                heads[borders] = gone[borders]
                lost, spans = (np.diff(np.concatenate(([0], np.cumsum(x)))[piece.bounds]) for x in (gone, heads))
                sizes = np.diff(piece.bounds)
                offsets = np.concatenate(([0], np.cumsum(sizes - lost)))
                kept = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), piece.rows, [None, pa.py_buffer(offsets), pa.py_buffer(piece.data[~gone])])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(piece.first, piece.rows), pa.array(sizes), pa.array(lost),
                     pa.array(spans), kept.cast(pa.binary())],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
    return run
