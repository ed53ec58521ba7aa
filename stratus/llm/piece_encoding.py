"""Encode texts as ids of an existing piece vocabulary, and decode them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from stratus.llm.columns import row_struct, without
from stratus.llm.piece_lattice import PieceLattice, distinct_spans, vocabulary_path
from stratus.llm.scratch import prepare_workers
from stratus.llm.textscan import Piece, pieces, texts_from

PIECE_BYTES = 1 << 20


def encode_pieces(docs: DataFrame, vocabulary: str | None = None, text_col: str = "text",
                  verify: bool = False) -> DataFrame:
    """Add ``piece_ids``, the best-scoring segmentation of each whole text.

    As in SentencePiece, a space is set before the text and characters without a
    piece become byte pieces, so ``decode_pieces`` gives back every text exactly.
    An empty text has no ids, a null text null. ``vocabulary`` is the path of a
    ``.model`` file on the driver (default: the one in ``TOKENIZER_DIR``).

    ``verify`` also decodes the ids again and adds ``exact``, whether they spell the
    text (true for null). Input columns of the added names are replaced.
    """
    added = ["piece_ids", "exact"] if verify else ["piece_ids"]
    docs = without(docs, *added)
    prepare_workers(docs.sparkSession)
    lattice = docs.sparkSession.sparkContext.broadcast(PieceLattice.load(vocabulary or vocabulary_path()))
    index = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = batch.column("row")
            for piece in pieces(row.field(index), PIECE_BYTES):
                ids, counts = encode(lattice.value, piece)
                own = row.slice(piece.first, piece.rows)
                columns = [own.field(i) for i in range(row.type.num_fields)]
                offsets = np.zeros(piece.rows + 1, dtype=np.int32)
                np.cumsum(counts, out=offsets[1:])
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids),
                                                 mask=columns[index].is_null())
                extra = [lists, pa.array(spells(lattice.value, piece, ids, counts))] if verify else [lists]
                yield pa.RecordBatch.from_arrays(
                    columns + extra, [row.type.field(i).name for i in range(row.type.num_fields)] + added)

    types = [T.ArrayType(T.IntegerType()), T.BooleanType()]
    schema = T.StructType(docs.schema.fields + [T.StructField(name, kind) for name, kind in zip(added, types)])
    return docs.select(row_struct(docs).alias("row")).mapInArrow(run, schema)


def decode_pieces(encoded: DataFrame, vocabulary: str | None = None, ids_col: str = "piece_ids") -> DataFrame:
    """Add ``decoded``, the text that the ids of each row spell; null for null."""
    encoded = without(encoded, "decoded")
    prepare_workers(encoded.sparkSession)
    lattice = encoded.sparkSession.sparkContext.broadcast(PieceLattice.load(vocabulary or vocabulary_path()))
    index = encoded.columns.index(ids_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = batch.column("row")
            columns = [row.field(i) for i in range(row.type.num_fields)]
            ids = columns[index]
            counts = ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            data, lengths = decode(lattice.value, ids.flatten().to_numpy(zero_copy_only=False), counts)
            yield pa.RecordBatch.from_arrays(
                columns + [texts_from(lengths, data, ids.is_null())],
                [row.type.field(i).name for i in range(row.type.num_fields)] + ["decoded"])

    schema = T.StructType(encoded.schema.fields + [T.StructField("decoded", T.StringType())])
    return encoded.select(row_struct(encoded).alias("row")).mapInArrow(run, schema)


def encode(lattice: PieceLattice, piece: Piece) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts of a piece back to back, and how many each has."""
    filled = np.diff(piece.bounds) > 0
    data = np.insert(piece.data, piece.bounds[:-1][filled], 32)
    bounds = piece.bounds + np.concatenate(([0], np.cumsum(filled)))
    if not len(data):
        return np.zeros(0, dtype=np.int32), np.zeros(piece.rows, dtype=np.int64)
    starts = lattice.chunk_starts(data, bounds)
    ends = np.append(starts[1:], len(data))
    first, same = distinct_spans(data, starts, ends)
    ids, counts = lattice.segment(data, starts[first], ends[first])
    begin = np.cumsum(counts) - counts
    each = counts[same]
    within = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
    upto = np.concatenate(([0], np.cumsum(each)))
    return ids[np.repeat(begin[same], each) + within], np.diff(upto[np.searchsorted(starts, bounds)])


def spells(lattice: PieceLattice, piece: Piece, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Whether the ids of each text of a piece decode to that text."""
    data, lengths = decode(lattice, ids, counts)
    same = lengths == np.diff(piece.bounds)
    if same.all() and len(data):
        wrong = np.concatenate(([0], np.cumsum(data != piece.data)))
        return np.diff(wrong[piece.bounds]) == 0
    ends = np.cumsum(lengths)
    return np.array([data[end - size:end].tobytes() == piece.text(row)
                     for row, (end, size) in enumerate(zip(ends, lengths))], dtype=bool)


def decode(lattice: PieceLattice, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all id lists back to back, and how many each has; the
    space before a text is dropped."""
    spelled = [b""] * len(lattice.scores)
    for i, text in lattice.pieces.items():
        spelled[i] = text
    for byte, i in enumerate(lattice.byte_ids):
        spelled[i] = bytes([byte])
    letters = np.frombuffer(b"".join(spelled), dtype=np.uint8)
    sizes = np.array([len(s) for s in spelled])
    begin = np.cumsum(sizes) - sizes
    each = sizes[ids]
    upto = np.concatenate(([0], np.cumsum(each)))
    data = letters[np.repeat(begin[ids] - upto[:-1], each) + np.arange(upto[-1])]
    bounds = upto[np.concatenate(([0], np.cumsum(counts)))]
    lengths = np.diff(bounds)
    return np.delete(data, bounds[:-1][lengths > 0]), lengths - (lengths > 0)
