"""Group the spelling variants of a corpus's words.

Two words are near if one letter inserted, deleted or replaced turns one into the
other. Every beginning of a word is a node of a trie, every ending a node of the
trie of the words read backwards, and both kinds are numbered. A word without its
i-th letter is then a pair of numbers: the node before that letter and the node
after it. Words that differ in one letter meet at the pair that skips it; a word
with a letter more meets the shorter one at the pair that cuts the shorter one in
two. Spark brings equal pairs together, so neighbours are exact and no two words
are ever compared letter by letter.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import count, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.llm.columns import quoted
from stratus.llm.scratch import Scratch, prepare_workers

#: Distinct words that a task counts before it passes them on.
HELD_WORDS = 200_000
#: Letters of a text that are split into words together.
PORTION = 1 << 20

_LETTERS = bytes(range(ord("a"), ord("z") + 1)) + bytes(range(0xC0, 0x100))
#: Latin-1 letters as they are, A-Z as a-z, everything else a space.
WORD_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b in _LETTERS else 32 for b in range(256))


def count_words(docs: DataFrame, text_col: str = "text", min_letters: int = 5, min_count: int = 3) -> DataFrame:
    """How often each word stands in all texts: ``word`` and ``n``.

    Words are maximal runs of A-Z, a-z and U+00C0 to U+00FF; only A-Z are
    lower-cased. Shorter or rarer words than the limits are left out. Null texts
    have no words.
    """
    prepare_workers(docs.sparkSession)
    return (docs.select(F.col(quoted(text_col)).alias("text")).where("text is not null")
            .mapInArrow(_count(min_letters), "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def group_spellings(words: DataFrame, ratio: int = 2) -> DataFrame:
    """Lead every word back to the spelling it is probably a variant of.

    ``words`` has ``word`` and ``n``, how often it occurs; a null word is left
    out, and counts of a repeated word add up. A word's ``form`` is its near word
    of largest ``n`` (of equal ones the first in code-point order), if that is at
    least ``ratio`` times its own. ``root`` is where the forms lead in the end, the
    word itself if it has none. Returns ``word, form, root, n, n_near, form_n``.

    ``ratio`` must exceed 1: forms then grow in ``n``, so they never lead in a circle.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1")
    scratch = Scratch(words.sparkSession, "spellings")
    words = words.where("word is not null").groupBy("word").agg(F.sum("n").cast("long").alias("n"))
    ahead = _number_nodes(words, F.col("word"), "ahead").withColumnRenamed("place", "id")
    nodes = scratch.store(_number_nodes(ahead, F.reverse("word"), "behind").drop("place"))

    best = scratch.store(_near_words(nodes))
    near = nodes.select("id", "n").join(best, "id")
    forms = scratch.store(near.select("id", "n_near", F.when(F.col("best.n") >= ratio * F.col("n"), F.col("best"))
                                      .alias("form")))
    roots = _follow(forms.where("form is not null").select("id", F.col("form.id").alias("root")), scratch)

    spelled = nodes.select(F.col("id").alias("of"), F.col("word").alias("text"))
    return (nodes.select("id", "word", "n").join(forms, "id", "left").join(roots, "id", "left")
            .join(spelled.withColumnsRenamed({"text": "form_word"}), F.col("form.id") == F.col("of"), "left").drop("of")
            .join(spelled.withColumnsRenamed({"text": "root_word"}), F.col("root") == F.col("of"), "left")
            .select("word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.col("form.n").alias("form_n")))


def _near_words(nodes: DataFrame) -> DataFrame:
    """For every word with a near one: ``id``, ``n_near`` and ``best`` (``n``, ``id``).

    A pair of nodes is met by at most one whole word, which it cuts in two, and by
    the words with one letter more in between: no more of them than there are
    letters. In a run of equal letters only the first is left out to reach a
    shorter word, so each neighbour counts once.
    """
    letters = F.split("word", "")

    def pair(i: Column, skipped: int, **more: Column) -> Column:
        return F.struct(F.get("ahead", i).alias("before"), F.get("behind", F.size(letters) - i - skipped).alias("after"),
                        *[value.alias(name) for name, value in more.items()])

    cuts = F.transform(F.sequence(F.lit(0), F.size(letters)), lambda i: pair(i, 0, whole=F.lit(True), first=F.lit(True)))
    skips = F.transform(letters, lambda letter, i: pair(
        i, 1, whole=F.lit(False), first=(i == 0) | (letter != F.get(letters, i - 1))))
    met = (nodes.select("id", "n", F.inline(F.concat(cuts, skips))).groupBy("before", "after")
           .agg(F.max(F.when(F.col("whole"), F.struct("n", "id"))).alias("short"),
                F.sort_array(F.collect_list(F.when(~F.col("whole"), F.struct((-F.col("n")).alias("less"), "id", "first"))))
                .alias("long"))
           .where(F.size("long") + F.col("short").isNotNull().cast("int") > 1))

    def ranked(word: Column) -> Column:
        return F.when(word.isNotNull(), F.struct(word["less"].alias("less"), word["id"].alias("id")))

    short = F.when(F.col("short").isNotNull(), F.struct((-F.col("short.n")).alias("less"), F.col("short.id").alias("id")))
    of_long = F.transform("long", lambda word, i: F.struct(
        word["id"].alias("id"),
        (F.size("long") - 1 + (word["first"] & F.col("short").isNotNull()).cast("int")).alias("near"),
        F.array_min(F.array(ranked(F.get("long", F.when(i == 0, 1).otherwise(0))), F.when(word["first"], short)))
        .alias("best")))
    shorter = F.filter("long", lambda word: word["first"])
    of_short = F.array(F.struct(F.col("short.id").alias("id"), F.size(shorter).alias("near"),
                                ranked(F.get(shorter, F.lit(0))).alias("best")))
    return (met.select(F.inline(F.concat(of_long, F.when(F.col("short").isNotNull(), of_short)
                                         .otherwise(F.slice(of_short, 1, 0)))))
            .where("near > 0").groupBy("id").agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))
            .select("id", "n_near", F.struct((-F.col("best.less")).alias("n"), F.col("best.id").alias("id")).alias("best")))


def _follow(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Where each chain of links ends. Every turn doubles the steps taken; a chain
    has fewer links than its largest count has bits."""
    links = scratch.store(links)
    while True:
        further = links.select(F.col("id").alias("root"), F.col("root").alias("next"))
        longer = scratch.store(links.join(further, "root", "left"))
        links = longer.select("id", F.coalesce("next", "root").alias("root"))
        if longer.where("next is not null").isEmpty():
            return links


def _number_nodes(words: DataFrame, key: Column, name: str) -> DataFrame:
    """Add ``name``, the numbers of the trie nodes on the way to ``key`` (its
    beginnings, the empty one first), and ``place``, which orders rows by ``key``.

    Rows are sorted, so words with a common beginning follow each other and a task
    needs to remember the last word only. A beginning that words of two tasks share
    is one where they border on each other; the driver numbers these, from the
    first and last word of each task.
    """
    ordered = (words.withColumn("key", key).repartitionByRange("key").sortWithinPartitions("key")
               .withColumn("part", F.spark_partition_id()).checkpoint())
    spans = ordered.groupBy("part").agg(F.min("key").alias("first"), F.max("key").alias("last")).collect()
    spans.sort(key=lambda span: span["part"])
    numbers = count(1)
    borders = [("", [0])]
    for left, right in pairwise(spans):
        known, path = borders[-1]
        common = right["first"][:_common(left["last"], right["first"])]
        path = path[:_common(known, common) + 1]
        borders.append((common, path + [next(numbers) for _ in range(len(common) + 1 - len(path))]))
    borders.append(("", [0]))
    around = {span["part"]: (borders[i], borders[i + 1]) for i, span in enumerate(spans)}
    schema = T.StructType(words.schema.fields + [T.StructField(name, T.ArrayType(T.LongType())),
                                                 T.StructField("place", T.LongType())])
    return ordered.mapInArrow(_walk(around, words.columns), schema)


def _walk(around: dict, columns: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if numbers is None:
                part = batch.column("part")[0].as_py()
                (last, path), (border, beyond) = around[part]
                numbers, places = count((part + 1) << 40), count(part << 40)
            paths = []
            for word in batch.column("key").to_pylist():
                path = path[:_common(last, word) + 1]
                path += [next(numbers) for _ in range(len(word) + 1 - len(path))]
                shared = _common(word, border) + 1
                path[:shared] = beyond[:shared]
                paths.append(path)
                last = word
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in columns]
                + [pa.array(paths, pa.list_(pa.int64())), pa.array([next(places) for _ in paths], pa.int64())],
                [*columns, "nodes", "place"])
    return run


def _common(a: str, b: str) -> int:
    """How many letters two words begin with alike."""
    size = min(len(a), len(b))
    if a[:size] == b[:size]:
        return size
    return next(i for i in range(size) if a[i] != b[i])


def _count(min_letters: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column("text"):
                for portion in _portions(text.as_py().encode("latin-1", "replace").translate(WORD_LETTERS)):
                    found.update(portion.split())
                if len(found) > HELD_WORDS:
                    yield _counted(found, min_letters)
                    found.clear()
        yield _counted(found, min_letters)
    return run


def _portions(letters: bytes) -> Iterator[bytes]:
    """Cut a very long text at spaces."""
    start = 0
    while len(letters) - start > PORTION:
        end = letters.find(b" ", start + PORTION)
        if end < 0:
            break
        yield letters[start:end]
        start = end
    yield letters[start:] if start else letters


def _counted(found: Counter[bytes], min_letters: int) -> pa.RecordBatch:
    words = [w for w in found if len(w) >= min_letters]
    return pa.RecordBatch.from_arrays(
        [pa.array([w.decode("latin-1") for w in words], pa.string()), pa.array([found[w] for w in words], pa.int64())],
        ["word", "n"])
