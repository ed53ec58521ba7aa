"""Score texts by a language model over words and their spellings in subword pieces.

A word of the training texts has the probability of its frequency, less a discount.
What the discounts set free goes to all words, known or not, by their spelling: the
probability of a spelling is the product of its pieces' probabilities, and a forward
recursion over the lattice of pieces adds up all ways to spell a word in pieces of an
existing vocabulary.

The pieces' probabilities are learned from the distinct words of the training texts,
each counted once, as words not seen before resemble these more than they resemble
running text. In a few rounds, Spark adds up how often each piece is expected over
all spellings. A plain word-frequency score is given beside it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.llm.columns import quoted
from stratus.llm.piece_lattice import PieceLattice, vocabulary_path
from stratus.llm.scratch import Scratch
from stratus.llm.textscan import Piece, pieces

PIECE_BYTES = 2 << 20

#: Words that make up more than one in so many training tokens are looked up in
#: every task; there can be no more of them than this.
FREQUENT = 300_000

#: What every training word's count gives up for spellings.
DISCOUNT = 0.75

#: Rounds in which the pieces' probabilities are learned; more change scores little.
ROUNDS = 3

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def score_texts(docs: DataFrame, training: Column, vocabulary: str | None = None,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text, learning from the rows where ``training`` holds.

    A-Z count as a-z. Tokens are the runs of anything but ASCII white space and,
    after them, one end of text, which a null or empty text has too.

    Returns a row per input row: ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen
    in training), ``train_tokens``, ``base_score`` (sum of log10 word frequencies,
    half a count added) and ``score`` (log10 probability under the model).
    """
    scratch = Scratch(docs.sparkSession, "subword-scores")
    context = docs.sparkSession.sparkContext
    texts = docs.select(F.col(quoted(id_col)).cast("long").alias("doc_id"), F.col(quoted(text_col)).alias("text"),
                        F.coalesce(training, F.lit(False)).alias("training"))
    learned = texts.where("training")

    words = scratch.store(learned.select("text").mapInArrow(_count_words, "word long, spelled binary, found long")
                          .groupBy("word", "spelled").agg(F.sum("found").alias("found")))
    running, distinct = words.agg(F.coalesce(F.sum("found"), F.lit(0)), F.count("*")).first()
    ends = learned.count()
    total = running + ends
    lattice = context.broadcast(PieceLattice.load(vocabulary or vocabulary_path()))
    model = lattice, context.broadcast(_learn_pieces(words, lattice))
    word_share = (running + 0.5) / (total + 1)
    freed = word_share * (DISCOUNT * distinct / running if running else 1.0)

    price = _price(model, freed, word_share / max(running, 1))
    priced = "word long, found long, spelling double, score double"
    frequent = words.where(F.col("found") * FREQUENT > total).mapInArrow(price, priced).orderBy("word").toArrow()
    known = context.broadcast({c: frequent.column(c).to_numpy() for c in ("word", "found", "score")})
    scored = scratch.store(texts.select("doc_id", "text").mapInArrow(
        _score(model, known, freed), "doc_id long, n_tokens long, n_known long, logs double, score double, "
        "rare array<long>").withColumn("row", F.monotonically_increasing_id()))
    rare = (scored.select("row", F.explode("rare").alias("word"))
            .join(words.mapInArrow(price, priced), "word").groupBy("row")
            .agg(F.count("*").alias("known"), F.sum(F.log10(F.col("found") + 0.5)).alias("more"),
                 F.sum(F.col("score") - F.col("spelling")).alias("gain")))
    unseen = F.size("rare") - F.coalesce("known", F.lit(0))
    logs = F.col("logs") + F.coalesce("more", F.lit(0.0)) + unseen * F.log10(F.lit(0.5)) + float(np.log10(ends + 0.5))
    vocabulary_size = distinct + (ends > 0)
    return (scored.join(rare, "row", "left")
            .select("doc_id", "n_tokens",
                    (F.col("n_known") + F.coalesce("known", F.lit(0)) + int(ends > 0)).alias("n_known"),
                    F.lit(total).cast("long").alias("train_tokens"),
                    (logs - F.col("n_tokens") * F.log10(F.lit(total + 0.5 * (vocabulary_size + 1)))).alias("base_score"),
                    (F.col("score") + F.coalesce("gain", F.lit(0.0)) + float(np.log10((ends + 0.5) / (total + 1))))
                    .alias("score")))


def _learn_pieces(words: DataFrame, lattice: Broadcast) -> np.ndarray:
    """Logarithms of the pieces' probabilities that make the distinct ``words`` likely.
    The lattice is sent to the workers once, each round only sends probabilities."""
    context, size = words.sparkSession.sparkContext, len(lattice.value.scores)
    scores = np.full(size, -np.log(size))
    for _ in range(ROUNDS):
        used = np.zeros(size)
        expect = _expect_pieces(lattice, context.broadcast(scores))
        for row in (words.select("spelled").mapInArrow(expect, "piece int, used double")
                    .groupBy("piece").agg(F.sum("used").alias("used")).collect()):
            used[row.piece] = round(row.used, 6)  # sums in another order give the same model
        scores = np.log((used + 0.01) / (used.sum() + 0.01 * size))
    return scores


def _distinct_words(piece: Piece) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The piece's distinct words: hashes; bytes, each word after a space; where each
    begins (and the last ends); and which of them every word is."""
    starts, ends = piece.word_spans
    words, first, same = np.unique(piece.word_hashes(fold_case=True).view(np.int64), return_index=True, return_inverse=True)
    starts, sizes = starts[first], (ends - starts)[first]
    bounds = np.concatenate(([0], np.cumsum(sizes + 1)))
    spelled = np.full(bounds[-1], 32, dtype=np.uint8)
    within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    spelled[np.repeat(bounds[:-1] + 1, sizes) + within] = _LOWER[piece.data[np.repeat(starts, sizes) + within]]
    return words, spelled, bounds, same


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch.column("text"), PIECE_BYTES):
            words, spelled, bounds, same = _distinct_words(piece)
            column = pa.Array.from_buffers(pa.binary(), len(words), [
                None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(spelled)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(words), column, pa.array(np.bincount(same, minlength=len(words)))], ["word", "spelled", "found"])


def _expect_pieces(lattice: Broadcast, scores: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, used = lattice.value.with_scores(scores.value), np.zeros(len(scores.value))
        for batch in batches:
            for piece in pieces(batch.column("spelled")):
                used += model.expected_pieces(piece.data, piece.bounds[:-1], piece.bounds[1:])
        seen = np.flatnonzero(used)
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(used[seen])], ["piece", "used"])
    return run


def _price(model: tuple[Broadcast, Broadcast], freed: float, each: float):
    """Logarithms of a training word's probability: by its spelling alone, and whole.
    ``each`` is what one occurrence is worth."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = model[0].value.with_scores(model[1].value)
        for batch in batches:
            for piece in pieces(batch.column("spelled")):
                found = batch.column("found").slice(piece.first, piece.rows)
                spelling = _spelling(lattice, piece.data, piece.bounds[:-1], piece.bounds[1:], freed)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("word").slice(piece.first, piece.rows), found, pa.array(spelling),
                     pa.array(np.log10((found.to_numpy() - DISCOUNT) * each + 10 ** spelling))],
                    ["word", "found", "spelling", "score"])
    return run


def _spelling(lattice: PieceLattice, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, freed: float) -> np.ndarray:
    return lattice.log_probability(data, starts, ends) / np.log(10) + np.log10(freed)


def _score(model: tuple[Broadcast, Broadcast], frequent: Broadcast, freed: float):
    """Sum up each text's frequent words, and the others as if no training text had them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice, known = model[0].value.with_scores(model[1].value), frequent.value["word"]
        logs = np.log10(frequent.value["found"] + 0.5)
        for batch in batches:
            for piece in pieces(batch.column("text"), PIECE_BYTES):
                words, spelled, bounds, same = _distinct_words(piece)
                at = np.minimum(np.searchsorted(known, words), max(len(known) - 1, 0))
                hit = known[at] == words if len(known) else np.zeros(len(words), dtype=bool)
                each, base = np.empty(len(words)), np.zeros(len(words))
                each[hit], base[hit] = frequent.value["score"][at[hit]], logs[at[hit]]
                each[~hit] = _spelling(lattice, spelled, bounds[:-1][~hit], bounds[1:][~hit], freed)
                sizes = np.diff(piece.word_bounds)
                rows, rare = np.repeat(np.arange(piece.rows), sizes), ~hit[same]
                n_rare = np.bincount(rows[rare], minlength=piece.rows)
                offsets = np.concatenate(([0], np.cumsum(n_rare))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(piece.first, piece.rows), pa.array(sizes + 1), pa.array(sizes - n_rare),
                     *(pa.array(np.bincount(rows, x[same], piece.rows).astype(float)) for x in (base, each)),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(words[same[rare]]))],
                    ["doc_id", "n_tokens", "n_known", "logs", "score", "rare"])
    return run
