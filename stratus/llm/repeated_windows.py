"""Remove word passages that an earlier document already has.

Every window of a fixed number of words gets a Rabin-Karp hash. Spark brings
equal hashes together and finds the smallest document id that has each; windows
that a smaller id also has are merged into maximal intervals, whose words are
cut from the text.

Windows travel in groups that share an anchor (see
``textscan.anchored_windows``), one row per group, so the shuffle carries eight
bytes per window and little else. A group whose whole content a smaller id of
the same piece of the input repeats is settled before the shuffle; a passage
that very many documents share thus arrives once per piece, not once per
document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.llm.columns import quoted, row_struct, text_fingerprint, without
from stratus.llm.scratch import prepare_workers
from stratus.llm.textscan import (RollingHash, anchored_windows, mix, pieces, texts_from)


def remove_repeated_windows(docs: DataFrame, width: int = 50, id_col: str = "doc_id",
                            text_col: str = "text") -> DataFrame:
    """Cut every word covered by a ``width``-word window that also starts in a
    document with a smaller id.

    Words are runs of anything but ASCII white space and compare byte by byte.
    Windows are judged on the input, not on what is left. A removed word goes
    with the white space behind it; the rest of the text stays as it is.

    Returns the columns of ``docs`` with the shortened text, ``n_words`` (words
    before) and ``n_removed``; input columns of these two names are replaced.
    A null text stays null and has no words. Rows that repeat an id do not count
    as earlier than each other. A row with a null id is returned whole and
    removes nothing elsewhere.
    """
    prepare_workers(docs.sparkSession)
    docs = without(docs, "n_words", "n_removed")
    keys = docs.select(F.col(quoted(id_col)).cast("long").alias("id"),
                       text_fingerprint(text_col).alias("print"),
                       F.col(quoted(text_col)).alias("text"))
    groups = keys.where("id is not null and text is not null").mapInArrow(
        _groups(width), "gram long, id long, print long, start int, size int, hashes array<long>")

    shared = Window.partitionBy("gram")
    same = Window.partitionBy("gram", "hash")
    settled = F.size("hashes") == 0
    runs = (groups.withColumns({"lo": F.min("id").over(shared), "hi": F.max("id").over(shared)})
            .where(settled | (F.col("lo") < F.col("hi")))
            .select("gram", "id", "print", "start", "size", F.posexplode_outer("hashes").alias("nth", "hash"))
            .withColumn("lo", F.min("id").over(same))
            .where(F.col("nth").isNull() | (F.col("lo") < F.col("id")))
            .select("id", "print", (F.shiftleft((F.col("start") + F.coalesce("nth", F.lit(0))).cast("long"), 32)
                                    + F.when(F.col("nth").isNull(), F.col("size")).otherwise(1)).alias("run"))
            .groupBy("id", "print").agg(F.collect_list("run").alias("runs")))

    rows = docs.select(F.col(quoted(id_col)).cast("long").alias("id"),
                       text_fingerprint(text_col).alias("print"), row_struct(docs).alias("row"))
    schema = T.StructType(docs.schema.fields + [T.StructField("n_words", T.LongType()),
                                                T.StructField("n_removed", T.LongType())])
    return (rows.join(runs, ["id", "print"], "left").select("row", "runs")
            .mapInArrow(_cut(width, docs.columns.index(text_col)), schema))


def _groups(width: int):
    gram = max(1, width // 5)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, prints = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "print"))
            for piece in pieces(batch.column("text")):
                words = piece.word_hashes()
                found = anchored_windows(words, piece.word_bounds, width, gram)
                if not found:
                    continue
                rolling = RollingHash(words)
                size, positions = found["size"], found["positions"]
                hashes = rolling.spans(positions, positions + width)
                heads = np.cumsum(size) - size
                rows = piece.first + found["row"]
                begin = positions[heads]
                content = rolling.spans(begin, begin + size + width - 1)
                repeat = _repeats_smaller_id(content, ids[rows])
                kept = np.where(repeat, 0, size)
                gram_key = np.where(repeat, mix(content + begin.astype(np.uint64)), found["gram"])
                offsets = np.zeros(len(size) + 1, dtype=np.int32)
                np.cumsum(kept, out=offsets[1:])
                values = hashes[np.repeat(~repeat, size)].view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(gram_key.view(np.int64)), pa.array(ids[rows]), pa.array(prints[rows]),
                     pa.array(found["start"].astype(np.int32)), pa.array(size.astype(np.int32)),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))],
                    ["gram", "id", "print", "start", "size", "hashes"])
    return run


def _repeats_smaller_id(content: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Whether an entry's content also belongs to a smaller id."""
    order = np.lexsort((ids, content))
    heads = np.concatenate(([True], content[order][1:] != content[order][:-1]))
    least = ids[order][heads][np.cumsum(heads) - 1]
    out = np.empty(len(ids), dtype=bool)
    out[order] = ids[order] > least
    return out


def _cut(width: int, text_index: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = batch.column("row")
            columns = [row.field(i) for i in range(row.type.num_fields)]
            texts = columns[text_index]
            runs = batch.column("runs")
            ends = np.cumsum(runs.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            codes = runs.flatten().to_numpy(zero_copy_only=False)
            lengths, data, totals, gone = [], [], [], []
            for piece in pieces(texts):
                mine = slice(piece.first, piece.first + piece.rows)
                low = ends[piece.first - 1] if piece.first else 0
                removed = _covered_words(codes[low:ends[mine][-1]], ends[mine] - low,
                                         piece.word_bounds, width)
                kept, size = _without_words(piece, removed)
                lengths.append(size)
                data.append(kept)
                totals.append(np.diff(piece.word_bounds))
                before = np.concatenate(([0], np.cumsum(removed)))
                gone.append(np.diff(before[piece.word_bounds]))
            if not lengths:
                continue
            columns[text_index] = texts_from(np.concatenate(lengths), np.concatenate(data),
                                             texts.is_null())
            columns += [pa.array(np.concatenate(x).astype(np.int64)) for x in (totals, gone)]
            yield pa.RecordBatch.from_arrays(
                columns, [row.type.field(i).name for i in range(row.type.num_fields)]
                + ["n_words", "n_removed"])
    return run


def _covered_words(codes: np.ndarray, ends: np.ndarray, word_bounds: np.ndarray,
                   width: int) -> np.ndarray:
    """Which words of a piece the encoded runs of windows cover."""
    edges = np.zeros(word_bounds[-1] + 1, dtype=np.int64)
    text_of = np.searchsorted(ends, np.arange(len(codes)), side="right")
    first = word_bounds[text_of] + (codes >> 32)
    np.add.at(edges, first, 1)
    np.add.at(edges, first + (codes & 0xFFFFFFFF) + width - 1, -1)
    return np.cumsum(edges[:-1]) > 0


def _without_words(piece, removed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The piece's bytes without some words, and the length of each text left."""
    if not removed.any():
        return piece.data, np.diff(piece.bounds)
    starts = piece.word_spans[0]
    upto = np.append(starts[1:], len(piece.data))
    last = piece.word_bounds[1:][np.diff(piece.word_bounds) > 0] - 1
    upto[last] = piece.bounds[1:][np.diff(piece.word_bounds) > 0]
    edges = np.zeros(len(piece.data) + 1, dtype=np.int8)
    edges[starts[removed]] += 1
    np.subtract.at(edges, upto[removed], 1)
    kept = np.cumsum(edges[:-1], dtype=np.int8) == 0
    before = np.concatenate(([0], np.cumsum(kept)))
    return piece.data[kept], np.diff(before[piece.bounds])
