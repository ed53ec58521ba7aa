"""Exact BM25 search over an inverted index.

The index is a table of segments: some documents with the postings of their words.
Each task searches its segments in shards of a bounded size, one after the other. A shard
answers all queries, which the task reads from where they are stored, and the task returns
only the best of all its shards: neither queries nor answers are shuffled for each shard.
Document frequencies and the average length are those of the whole corpus, so scores
from different shards compare and merge to the exact top k.

A shard adds up the postings of a query's rarer words. What frequent words add is one
matrix product for many queries at once, as their postings would be most of the work.
These sums are rounded; only documents that they put near the k-th best are scored in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyarrow import parquet
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.llm.columns import quoted
from stratus.llm.scratch import Scratch, prepare_workers
from stratus.llm.textscan import Piece, mix, pieces
from stratus.llm.warc import locate

K1, B = 1.2, 0.75
#: Postings in a shard, which a task holds in memory, and those that are worth a task.
SHARD_POSTINGS, LEAST_POSTINGS = 6_000_000, 1_000_000
#: So many documents stand for each other when looking for the k-th best: only their best counts.
BLOCK = 16
#: Share of a shard's documents from which a word counts as frequent.
FREQUENT = 0.06
#: First sums are in single precision; this much of them covers their rounding.
SLACK = 1e-3
#: What a word adds to a score is rounded to so many parts of one. Sums of such numbers are
#: exact in double precision, so equal texts get equal scores in whatever order words are added.
PARTS = 2.0 ** 36
#: First sums that a shard holds at once, and for how many queries at most.
SUMS, QUERIES = 4_000_000, 128

#: Readers unpack a whole row group of long arrays at once, so it holds few segments.
_FEW_ROWS = {"parquet.block.row.count.limit": "8"}
#: Every shard's task reads the stored queries, a small row group at a time.
_SMALL_GROUPS = {"parquet.block.size": str(8 << 20)}
_SEGMENT = ("ids array<long>, lengths array<int>, prints array<long>, terms array<long>, sizes array<int>, "
            "docs array<int>, counts array<int>")


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Index every text, a row per segment: of its documents ``ids``, ``lengths`` in
    words and ``prints`` (equal for equal word counts); its ``terms`` (hashes of words,
    A-Z as a-z) and how many documents have each (``sizes``); and, term after term,
    which ``docs`` these are and how often they have it (``counts``). Rows without an id
    or without words have nothing to index."""
    prepare_workers(docs.sparkSession)
    return _texts(docs, id_col, text_col).mapInArrow(_segments, _SEGMENT)


def similar_documents(docs: DataFrame, query_every: int = 20, terms: int | None = None, k: int = 10) -> DataFrame:
    """For each document whose id is divisible by ``query_every``, the ``k`` best
    matches among all documents.

    A document's query is every different word of its text. ``terms`` limits it to
    so many words of greatest BM25 weight; words that no other document has can
    match nothing else, so they come last. Returns ``query_id``, ``rank``,
    ``doc_id`` and ``score``; equal scores rank by id. The document itself is among
    its matches.

    Rows that share an id ask one query together and are found once, with the best of
    their scores. Frequencies and the average length count every row.
    """
    scratch = Scratch(docs.sparkSession, "search")
    index = scratch.store(build_index(docs), **_FEW_ROWS)
    total, length = index.select(F.sum(F.size("ids")), F.sum(_sum("lengths"))).first()
    total, mean = total or 0, (length or 0) / max(total or 0, 1)
    found = (index.select(F.inline(F.arrays_zip("terms", "sizes"))).groupBy(F.col("terms").alias("term"))
             .agg(F.sum("sizes").alias("found")))
    asked = (_texts(docs).where(F.col("id") % query_every == 0)
             .mapInArrow(_words, "query_id long, term long, count int, length int"))
    queries = asked.join(found, "term")
    if terms is not None:
        gain = (_weight(F.col("found"), total) * F.col("count")
                / (F.col("count") + K1 * (1 - B + B * F.col("length") / mean)))
        best = Window.partitionBy("query_id").orderBy(F.col("found") == 1, F.desc(gain), "term")
        queries = queries.withColumn("nth", F.row_number().over(best)).where(F.col("nth") <= terms)
    queries = (queries.groupBy("query_id").agg(F.collect_set(F.struct("term", "found")).alias("asked"))
               .select("query_id", F.col("asked.term").alias("terms"), F.col("asked.found").alias("found")))
    return search(index, scratch.store(queries, **_SMALL_GROUPS), total, mean, k)


def search(index: DataFrame, queries: DataFrame, total: int, mean_length: float, k: int) -> DataFrame:
    """Answer ``queries`` (``query_id``, ``terms``, and how many of all ``total``
    documents have each, ``found``) from all shards. They are a table of Parquet files
    in a folder that all executors share."""
    postings = index.select(F.sum(F.size("docs"))).first()[0] or 0
    cores = index.sparkSession.sparkContext.defaultParallelism
    tasks = max(min(cores, -(-postings // LEAST_POSTINGS)), 1)
    answers = (index.withColumn("task", F.pmod(F.xxhash64("ids"), F.lit(tasks)).cast("int"))
               .repartitionById(tasks, "task").select(*Shard.COLUMNS)
               .mapInArrow(_answer(queries.inputFiles(), total, mean_length, k, SHARD_POSTINGS),
                           "query_id long, doc_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return (answers.groupBy("query_id", "doc_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "doc_id", "score"))


def _texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    return (docs.select(F.col(quoted(id_col)).cast("long").alias("id"), F.col(quoted(text_col)).alias("text"))
            .where("id is not null and text is not null"))


def _sum(numbers: str) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda total, x: total + x)


def _weight(found, total: int):
    """Weight of words that ``found`` of all ``total`` documents have."""
    log = F.log if isinstance(found, Column) else np.log
    return log(1 + (total - found + 0.5) / (found + 0.5))


def _heads(*sorted_keys: np.ndarray) -> np.ndarray:
    """Where a new combination of neighbouring keys begins."""
    new = np.zeros(len(sorted_keys[0]), dtype=bool)
    new[:1] = True
    for keys in sorted_keys:
        new[1:] |= keys[1:] != keys[:-1]
    return np.flatnonzero(new)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


def _word_counts(piece: Piece) -> tuple[np.ndarray, ...]:
    """Different words of each text: row, word, count; and each row's length."""
    words, lengths = piece.word_hashes(fold_case=True).view(np.int64), np.diff(piece.word_bounds)
    rows = np.repeat(np.arange(piece.rows), lengths)
    order = np.lexsort((words, rows))
    words, rows = words[order], rows[order]
    new = _heads(rows, words)
    return rows[new], words[new], np.diff(np.append(new, len(words))), lengths


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("id").to_numpy(zero_copy_only=False)
        for piece in pieces(batch.column("text")):
            rows, words, counts, lengths = _word_counts(piece)
            if not len(rows):
                continue
            firsts = _heads(rows)
            prints = np.add.reduceat(mix(words.view(np.uint64) + mix(counts.astype(np.uint64))), firsts)
            filled, docs = rows[firsts], np.repeat(np.arange(len(firsts)), np.diff(np.append(firsts, len(rows))))
            order = np.argsort(words, kind="stable")
            terms = _heads(words[order])
            columns = {"ids": ids[piece.first + filled], "lengths": lengths[filled].astype(np.int32),
                       "prints": prints.view(np.int64), "terms": words[order][terms],
                       "sizes": np.diff(np.append(terms, len(order))).astype(np.int32),
                       "docs": docs[order].astype(np.int32), "counts": counts[order].astype(np.int32)}
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), pa.array(x)) for x in columns.values()],
                list(columns))


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("id").to_numpy(zero_copy_only=False)
        for piece in pieces(batch.column("text")):
            rows, words, counts, lengths = _word_counts(piece)
            yield pa.RecordBatch.from_pydict({
                "query_id": ids[piece.first + rows], "term": words, "count": counts.astype(np.int32),
                "length": lengths[rows].astype(np.int32)})


def _answer(files: list[str], total: int, mean_length: float, k: int, postings: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[tuple[np.ndarray, ...]] = []
        for segments in _shards(batches, postings):
            shard = Shard(segments, mean_length, k)
            segments.clear()
            for i, asked in enumerate(_stored_queries(files)):
                weights = _weight(asked.column("found").flatten().to_numpy(), total)
                answers = shard.answer(asked.column("terms").flatten().to_numpy(), weights,
                                       asked.column("terms").value_lengths().to_numpy(), k)
                found = (np.repeat(asked.column("query_id").to_numpy(), [len(ids) for ids, _ in answers]),
                         np.concatenate([ids for ids, _ in answers]),
                         np.concatenate([scores for _, scores in answers]))
                if i == len(best):
                    best.append(found)
                else:
                    best[i] = _best(*(np.concatenate(both) for both in zip(best[i], found)), k)
            del shard
        for found in best:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query_id", "doc_id", "score"])
    return run


def _shards(batches: Iterator[pa.RecordBatch], postings: int) -> Iterator[list[dict[str, np.ndarray]]]:
    """Segments in lists of about so many ``postings``."""
    segments, held = [], 0
    for batch in batches:
        for i in range(batch.num_rows):
            segments.append({c: batch.column(c)[i].values.to_numpy() for c in Shard.COLUMNS})
            held += len(segments[-1]["docs"])
            if held >= postings:
                yield segments
                segments, held = [], 0
    if segments:
        yield segments


def _best(queries: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` best different ids of each query, ties by id."""
    order = np.lexsort((-scores, ids, queries))
    order = order[_heads(queries[order], ids[order])]
    order = order[np.lexsort((ids[order], -scores[order], queries[order]))]
    heads = _heads(queries[order])
    nth = np.arange(len(order)) - np.repeat(heads, np.diff(np.append(heads, len(order))))
    order = order[nth < k]
    return queries[order], ids[order], scores[order]


def _stored_queries(files: list[str]) -> Iterator[pa.RecordBatch]:
    for file in files:
        store, path = locate(unquote(file))
        with store.open_input_file(path) as source:
            yield from parquet.ParquetFile(source).iter_batches(500, columns=["query_id", "terms", "found"])


class Shard:
    """Documents that a task searches at once.

    Of equal texts only the ``k`` smallest ids are held, as no other can be among
    the ``k`` best. ``scored`` counts the documents that were scored in full.
    """

    COLUMNS = ("ids", "lengths", "prints", "terms", "sizes", "docs", "counts")

    def __init__(self, segments: list[dict[str, np.ndarray]], mean_length: float, k: int):
        ids, lengths, prints = (np.concatenate([s[c] for s in segments]) for c in ("ids", "lengths", "prints"))
        place = self._places(ids, lengths, prints, k)
        kept = np.flatnonzero(place >= 0)
        kept = kept[np.argsort(place[kept])]
        self.ids, self.scored = ids[kept], 0
        self.damping = K1 * (1 - B + B * lengths[kept] / mean_length)

        self.terms, codes = np.unique(np.concatenate([s["terms"] for s in segments]), return_inverse=True)
        codes = np.repeat(codes.astype(np.int32), np.concatenate([s["sizes"] for s in segments]))
        starts = np.cumsum([0] + [len(s["ids"]) for s in segments])
        docs = np.concatenate([place[start:][s["docs"]] for s, start in zip(segments, starts)])
        counts = np.concatenate([s["counts"] for s in segments])
        if len(kept) < len(place):
            held = docs >= 0
            docs, codes, counts = docs[held], codes[held], counts[held]

        by_term = np.argsort(codes, kind="stable")
        docs, codes, counts = docs[by_term], codes[by_term], counts[by_term]
        self.found = np.bincount(codes, minlength=len(self.terms))
        self.firsts = np.cumsum(self.found) - self.found
        self.docs, self.counts = docs, counts
        #: What each posting adds to a score, once a query has brought its word's weight.
        self.weights, self.gains = np.zeros(len(self.terms)), np.zeros(len(docs))

        # As many frequent words as keep their table near the size of the postings.
        frequent = np.argsort(-self.found, kind="stable")[:2 * len(docs) // len(kept)]
        frequent = frequent[self.found[frequent] > FREQUENT * len(kept)]
        self.column = np.full(len(self.terms), -1, np.int32)
        self.column[frequent] = np.arange(len(frequent))
        self.table = np.zeros((len(frequent), -(-len(kept) // BLOCK) * BLOCK), np.float32)
        for row, term in zip(self.table, frequent.tolist()):
            span = slice(self.firsts[term], self.firsts[term] + self.found[term])
            row[docs[span]] = counts[span] / (counts[span] + self.damping[docs[span]])
        own = np.flatnonzero(self.column[codes] >= 0)
        own = own[np.argsort(docs[own], kind="stable")]
        self.own_columns, self.own_counts = self.column[codes[own]], counts[own]
        self.ends = np.cumsum(np.bincount(docs[own], minlength=len(kept)))

    @staticmethod
    def _places(ids: np.ndarray, lengths: np.ndarray, prints: np.ndarray, k: int) -> np.ndarray:
        """Each document's place by length, or -1 for copies that no top k needs."""
        order = np.lexsort((ids, prints, lengths))
        order = order[_heads(lengths[order], prints[order], ids[order])]
        heads = _heads(lengths[order], prints[order])
        nth = np.arange(len(order)) - np.repeat(heads, np.diff(np.append(heads, len(order))))
        order = order[nth < k]
        place = np.full(len(ids), -1, dtype=np.int32)
        place[order] = np.arange(len(order))
        return place

    def answer(self, terms: np.ndarray, weights: np.ndarray, sizes: np.ndarray,
               k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids and scores of the best ``k`` documents for each of several queries,
        whose terms stand one query after the other."""
        codes = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        known = self.terms[codes] == terms
        codes, weights, query = codes[known], weights[known], np.repeat(np.arange(len(sizes)), sizes)[known]
        self._weigh(codes, weights)
        found, step = [], min(max(SUMS // self.table.shape[1], 1), QUERIES)
        for first in range(0, len(sizes), step):
            bounds = np.searchsorted(query, np.arange(first, min(first + step, len(sizes)) + 1))
            span = slice(bounds[0], bounds[-1])
            column = self.column[codes[span]]
            frequent = column >= 0
            asked = np.zeros((len(bounds) - 1, len(self.table)))
            asked[query[span][frequent] - first, column[frequent]] = weights[span][frequent]
            sums = asked.astype(np.float32) @ self.table
            for row, own, start, end in zip(sums, asked, bounds[:-1].tolist(), bounds[1:].tolist()):
                rare = self._rare(codes[start:end])
                row += rare
                near = self._near(row, k)
                found.append(self._top(near, rare[near] + self._frequent(near, own), k))
        return found

    def _weigh(self, terms: np.ndarray, weights: np.ndarray) -> None:
        """Work out what postings of rarer words add, for words not asked for before."""
        new = (self.weights[terms] != weights) & (self.column[terms] < 0)
        terms, firsts = np.unique(terms[new], return_index=True)
        self.weights[terms] = weights[new][firsts]
        spans = _ranges(self.firsts[terms], self.found[terms])
        self.gains[spans] = self._gains(np.repeat(self.weights[terms], self.found[terms]), self.counts[spans],
                                        self.damping[self.docs[spans]])

    @staticmethod
    def _gains(weights: np.ndarray, counts: np.ndarray, damping: np.ndarray) -> np.ndarray:
        return np.rint(weights * (counts / (counts + damping)) * PARTS) / PARTS

    def _rare(self, terms: np.ndarray) -> np.ndarray:
        """What the rarer words of a query add to every document."""
        terms = terms[self.column[terms] < 0]
        spans = _ranges(self.firsts[terms], self.found[terms])
        return np.bincount(self.docs[spans], self.gains[spans], self.table.shape[1])

    def _frequent(self, docs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """What the frequent words of a query add to some documents, in double precision."""
        self.scored += len(docs)
        ends = self.ends[docs]
        sizes = ends - np.where(docs > 0, self.ends[docs - 1], 0)
        spans = _ranges(ends - sizes, sizes)
        gains = self._gains(weights[self.own_columns[spans]], self.own_counts[spans],
                            np.repeat(self.damping[docs], sizes)) if len(weights) else np.zeros(0)
        return np.bincount(np.repeat(np.arange(len(docs)), sizes), gains, len(docs))

    def _near(self, sums: np.ndarray, k: int) -> np.ndarray:
        """Documents that can be among the best ``k`` ids, given their rounded scores."""
        best = np.sort(sums.reshape(BLOCK, -1).max(axis=0))
        nth = k
        while nth <= len(best) and best[-nth] > 0:
            if len(np.unique(self.ids[np.flatnonzero(sums >= best[-nth])])) >= k:
                return np.flatnonzero(sums >= best[-nth] * (1 - SLACK))
            nth *= 4
        return np.flatnonzero(sums > 0)

    def _top(self, docs: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best different ids with their scores, ties by id."""
        ids = self.ids[docs]
        order = np.lexsort((ids, -scores))
        order = order[np.sort(np.unique(ids[order], return_index=True)[1])][:k]
        return ids[order], scores[order]
