"""Find documents whose sets of word shingles are nearly equal.

Each set gets a fast similarity sketch: in a round, every shingle is hashed
into one of the sketch's bins, and a bin keeps the least value of the first
round that reaches it. After as many rounds as there are bins, further rounds
each place all shingles into one given bin, so every coordinate fills, and the
share of equal coordinates is concentrated around the Jaccard similarity.
Sets that agree in a whole band of coordinates become candidates, and candidates
are linked only if their full sets are similar enough.

Sets, not documents, are compared, so a text copied a thousand times counts
once. In a bucket of equal bands all sets are first compared with one leader, the
set that meets most others. Two sets that share nothing outside their leader have
at most in common what each shares with it. So only sets in different components
that this bound allows, or that share a shingle the leader lacks, are compared
with each other; a large group around one text needs no comparison of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.llm.columns import quoted, row_struct, text_fingerprint
from stratus.llm.links import components
from stratus.llm.prefilter import likely_matches
from stratus.llm.scratch import Scratch
from stratus.llm.textscan import Piece, RollingHash, mix, pieces

#: 32 bands of 5 coordinates: a pair at similarity 0.8 shares no band with a
#: probability of 3 in a million.
BANDS, BAND_SIZE = 32, 5

_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_ROUND_BITS = np.uint64(54)


def duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose shingle sets reach a Jaccard similarity.

    A-Z count as a-z; words are runs of anything but ASCII white space. A set
    holds the distinct runs of ``shingle_words`` words; a text with fewer words
    has one shingle, all its words; one without words (or null) has none and
    belongs to no group. Documents are linked if 100 times the intersection is
    at least ``percent`` times the union.

    Returns a row per input row: ``doc_id``, ``print`` (a hash that tells apart
    texts under one id), ``n_shingles``, ``component_id`` (the smallest id that
    links lead to, at most its own) and ``kept`` (it is its own). A row without
    an id is compared with nothing, has a null component and is kept.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col(quoted(id_col)).cast("long").alias("doc_id"),
                        text_fingerprint(text_col).alias("print"),
                        F.col(quoted(text_col)).alias("text"))
    sets = scratch.store(texts.mapInArrow(
        _sketches(shingle_words), "doc_id long, print long, n_shingles long, node long, bands array<long>"))
    compared = sets.where("doc_id is not null and n_shingles > 0")

    members = compared.select(F.explode("bands").alias("band"), "node")
    shared = scratch.store(members.groupBy("band")
                           .agg(F.count("*").alias("size"), F.min("node").alias("lo"), F.max("node").alias("hi"))
                           .where("lo < hi").select("band", "size"))
    members = scratch.store(members.join(shared, "band").distinct())
    full = _full_sets(texts, compared, members, shingle_words, scratch)

    met = members.groupBy("node").agg(F.sum("size").alias("met"))
    leaders = (members.join(met, "node").groupBy("band")
               .agg(F.max_by("node", F.struct("met", "node")).alias("leader")))
    stars = scratch.store(members.join(leaders, "band").select("node", "leader").distinct())
    judged = scratch.store(_compared(stars, full))
    links = scratch.store(judged.where(_alike("common", "n_node", "n_leader", percent))
                          .select(F.col("node").alias("a"), F.col("leader").alias("b")))
    rest = _unsettled(judged, components(links, scratch), percent, scratch)
    more = (_compared(rest.select(F.col("a").alias("node"), F.col("b").alias("leader")), full)
            .where(_alike("common", "n_node", "n_leader", percent))
            .select(F.col("node").alias("a"), F.col("leader").alias("b")))
    grouped = components(links.unionByName(more), scratch)

    rooted = scratch.store(compared.select("doc_id", "node").join(grouped, "node", "left")
                           .select("doc_id", "node", F.coalesce("root", "node").alias("root")))
    lowest = scratch.store(rooted.groupBy("root").agg(F.min("doc_id").alias("component_id")))
    named = scratch.store(rooted.select("node", "root").distinct().join(lowest, "root")
                          .select("node", "component_id"))
    own = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return (sets.drop("bands").join(named, "node", "left")
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), own))
            .select("doc_id", "print", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep one document of each group of near-duplicates, that of smallest id.

    Of rows that repeat both id and text one stays. Rows without an id and
    texts without words are all kept. Returns the columns of ``docs``.
    """
    groups = duplicate_groups(docs, shingle_words, percent, id_col, text_col)
    kept = groups.where("kept and doc_id is not null").select("doc_id", "print").distinct()
    rows = docs.select(F.col(quoted(id_col)).cast("long").alias("doc_id"),
                       text_fingerprint(text_col).alias("print"), row_struct(docs).alias("row"))
    once = Window.partitionBy("doc_id", "print").orderBy(F.lit(0))
    chosen = (rows.join(kept, ["doc_id", "print"])
              .withColumn("nth", F.row_number().over(once)).where("nth = 1"))
    return chosen.select("row.*").unionByName(docs.where(F.col(quoted(id_col)).isNull()))


def _full_sets(texts: DataFrame, compared: DataFrame, members: DataFrame, shingle_words: int,
               scratch: Scratch) -> DataFrame:
    """The whole shingle set of every node that has a candidate."""
    wanted = members.select("node").distinct()
    holders = (compared.join(wanted, "node", "left_semi")
               .groupBy("node").agg(F.min_by(F.struct("doc_id", "print"), "doc_id").alias("d"))
               .select("d.*", "node"))
    holders = scratch.store(holders)
    once = Window.partitionBy("doc_id", "print").orderBy(F.lit(0))
    found = (likely_matches(texts, holders, ["doc_id", "print"]).join(holders, ["doc_id", "print"])
             .withColumn("nth", F.row_number().over(once)).where("nth = 1").select("node", "text"))
    return scratch.store(found.mapInArrow(_sets(shingle_words),
                                          "node long, shingles array<long>"))


def _alike(common: str, size_a: str, size_b: str, percent: int) -> Column:
    """Whether so many common shingles reach the similarity."""
    return F.expr(f"100 * {common} >= {percent} * ({size_a} + {size_b} - {common})")


def _compared(pairs: DataFrame, full: DataFrame) -> DataFrame:
    """Both sizes of each pair of ``node`` and ``leader``, the number of common
    shingles, and the node's ``others`` that the leader lacks."""
    def of(side: str) -> DataFrame:
        sets = full.select(F.col("node").alias(side), F.col("shingles").alias(f"{side}_set"))
        return likely_matches(sets, pairs, [side])

    others = F.array_except("node_set", "leader_set")
    return (pairs.join(of("leader"), "leader").join(of("node"), "node")
            .select("node", "leader", F.size("node_set").alias("n_node"), F.size("leader_set").alias("n_leader"),
                    others.alias("others"))
            .withColumn("common", F.col("n_node") - F.size("others")))


def _unsettled(judged: DataFrame, roots: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """Pairs under one leader that may be similar but are not yet in one component."""
    placed = (judged.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
              .select("leader", "node", "root", F.col("n_node").alias("n"), "common", "others"))
    split = (placed.groupBy("leader")
             .agg(F.min("root").alias("lo"), F.max("root").alias("hi"), F.min("n").alias("least"))
             .where("lo < hi").select("leader", "least"))
    placed = scratch.store(placed.join(split, "leader"))

    def pairs(rows: DataFrame, keys: list[str]) -> DataFrame:
        left, right = (rows.select(*keys, *[F.col(c).alias(f"{c}_{side}") for c in ("node", "root", "n", "common")])
                       for side in "ab")
        return (left.join(right, keys).where("node_a < node_b and root_a != root_b")
                .where(_alike("least(common_a, common_b)", "n_a", "n_b", percent))
                .select(F.col("node_a").alias("a"), F.col("node_b").alias("b")))

    within = placed.where(_alike("common", "n", "greatest(least, common)", percent)).drop("others")
    beyond = placed.select("leader", "node", "root", "n", "common", F.explode("others").alias("shingle"))
    known = (beyond.groupBy("leader", "shingle").agg(F.min("root").alias("lo"), F.max("root").alias("hi"))
             .where("lo < hi").select("leader", "shingle"))
    beyond = scratch.store(beyond.join(known, ["leader", "shingle"]))
    reach = beyond.groupBy("leader", "node").agg(F.count("*").alias("more"))
    beyond = (beyond.join(reach, ["leader", "node"]).withColumn("common", F.col("common") + F.col("more"))
              .where(f"100 * common >= {percent} * n"))
    return scratch.store(pairs(within, ["leader"]).unionByName(pairs(beyond, ["leader", "shingle"])).distinct())


def _shingles(piece: Piece, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every text, and the row each belongs to."""
    words = piece.word_hashes(fold_case=True)
    bounds = piece.word_bounds
    counts = np.diff(bounds)
    rolling = RollingHash(words)
    spans = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    rows = np.repeat(np.arange(piece.rows), spans)
    within = np.arange(len(rows)) - np.repeat(np.cumsum(spans) - spans, spans)
    starts = bounds[rows] + within
    hashes = rolling.spans(starts, np.minimum(starts + size, bounds[rows + 1]))
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return hashes[new], rows[new]


def similarity_sketch(hashes: np.ndarray, rows: np.ndarray, n_rows: int, bins: int) -> np.ndarray:
    """Fast similarity sketches of the sets of ``n_rows`` rows, one per line.

    ``hashes`` are the sets' elements and ``rows`` (ascending) their sets. Lines
    of empty sets keep the largest value throughout.
    """
    sketch = np.full((n_rows, bins), _EMPTY, dtype=np.uint64)
    flat = sketch.reshape(-1)
    for turn in range(2 * bins):
        if turn:
            open_rows = (sketch == _EMPTY).any(axis=1)
            keep = open_rows[rows]
            hashes, rows = hashes[keep], rows[keep]
        if not len(rows):
            break
        drawn = mix(hashes, turn + 1)
        value = (np.uint64(turn) << _ROUND_BITS) | ((drawn & np.uint64(0xFFFFFFFF)) << np.uint64(22))
        place = (((drawn >> np.uint64(32)) * np.uint64(bins)) >> np.uint64(32)).astype(np.int64) \
            if turn < bins else turn - bins
        np.minimum.at(flat, rows * bins + place, value)
    return sketch


def _sketches(shingle_words: int):
    bins = BANDS * BAND_SIZE

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column("text")):
                hashes, rows = _shingles(piece, shingle_words)
                sketch = similarity_sketch(hashes, rows, piece.rows, bins).reshape(-1, BANDS, BAND_SIZE)
                bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), sketch.shape[:2]).copy()
                for k in range(BAND_SIZE):
                    bands = mix(bands ^ sketch[:, :, k], k)
                sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(hashes, 7))))
                bounds = np.searchsorted(rows, np.arange(piece.rows + 1))
                node = mix(sums[bounds[1:]] - sums[bounds[:-1]])
                own = batch.slice(piece.first, piece.rows)
                yield pa.RecordBatch.from_arrays(
                    [own.column("doc_id"), own.column("print"), pa.array(np.diff(bounds)),
                     pa.array(node.view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(np.arange(piece.rows + 1, dtype=np.int32) * BANDS),
                                              pa.array(bands.reshape(-1).view(np.int64)))],
                    ["doc_id", "print", "n_shingles", "node", "bands"])
    return run


def _sets(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column("text")):
                hashes, rows = _shingles(piece, shingle_words)
                bounds = np.searchsorted(rows, np.arange(piece.rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("node").slice(piece.first, piece.rows),
                     pa.ListArray.from_arrays(pa.array(bounds), pa.array(hashes.view(np.int64)))],
                    ["node", "shingles"])
    return run
