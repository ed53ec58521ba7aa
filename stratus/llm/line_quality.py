"""Judge documents by counts of their own and by how much of them a host repeats.

Lines are normalised and hashed, and Spark counts in how many different texts of
a host each occurs. Lines above the limit are site furniture: they are removed,
and a document that loses too much of its text with them is rejected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.llm.columns import parked, quoted, text_fingerprint, unparked, without
from stratus.llm.scratch import Scratch

SYMBOLS = "#*$%&|<>"
WORD = r"[^\x20\x09-\x0D]+"
WINDOW = 8
RESULTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it several times in ``body``."""
    return F.transform(F.array(value), body)[0]


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.translate(text, "\t\n\x0b\x0c\r", "     "), " "), "")


def _repeated_words(words: Column) -> Column:
    """Words inside windows of eight words that a text has twice or more."""
    def widen(hashes: Column, by: int) -> Column:
        return _let(hashes, lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + by))))

    windows = widen(widen(widen(F.transform(words, lambda w: F.xxhash64(w)), 1), 2), 4)

    def covered(starts: Column) -> Column:
        gaps = F.transform(starts, lambda p, j: F.least(p - F.coalesce(F.get(starts, j - 1), p - WINDOW),
                                                        F.lit(WINDOW)))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def repeated(ordered: Column) -> Column:
        def equals(s: Column, other: Column) -> Column:
            return F.coalesce(s["h"] == other["h"], F.lit(False))

        same = F.filter(ordered, lambda s, j: equals(s, F.get(ordered, j - 1)) | equals(s, F.get(ordered, j + 1)))
        return _let(F.array_sort(F.transform(same, lambda s: s["i"])), covered)

    def count(hashes: Column) -> Column:
        pairs = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(_let(pairs, repeated))

    return F.when(F.size(words) < WINDOW, 0).otherwise(
        _let(F.slice(windows, F.lit(1), F.greatest(F.size(words) - WINDOW + 1, F.lit(0))), count))


def _lines_with_words(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def _line_hash(line: Column) -> Column:
    """Case, digits and outer white space make no difference."""
    return F.xxhash64(F.lower(F.btrim(F.translate(line, "123456789", "000000000"), F.lit(" \t\r"))))


def judge_lines(docs: DataFrame, host_col: str = "source", id_col: str = "doc_id", text_col: str = "text",
                min_texts: int = 20, min_left: float = 0.5, min_words: int = 20) -> DataFrame:
    """Count signs of poor text, remove a host's repeated lines, give a verdict.

    A line is removed if at least ``min_texts`` different texts of its host have it,
    however large the host is; copies of one text count once. A document is kept
    unless it has fewer than ``min_words`` words, over 30 % of its words stand in
    repeated 8-word windows, or the removed lines leave it fewer than ``min_words``
    words or a smaller share of them than ``min_left``.

    Returns the columns of ``docs``, the text without removed lines, and the
    counts and verdicts named in ``RESULTS``, which replace input columns of
    those names and describe the text as it came. A null text has no words. A
    null host is a host of its own. Texts are shuffled only if the result's text is used.
    """
    scratch = Scratch(docs.sparkSession, "line-quality")
    docs = without(docs, *RESULTS)
    text = F.coalesce(F.col(quoted(text_col)), F.lit(""))
    keys = [F.col(quoted(id_col)).alias("id"), text_fingerprint(text_col).alias("print")]
    lines = scratch.store(
        docs.select(*keys, F.col(quoted(host_col)).alias("host"),
                    F.explode(F.transform(_lines_with_words(text), lambda line: F.struct(
                        _line_hash(line).alias("line"), F.regexp_count(line, F.lit(WORD)).alias("words")))).alias("l"))
        .select("id", "print", "host", "l.*"))
    frequent = scratch.store(
        lines.select("host", "line", "print").distinct().groupBy("host", "line").agg(F.count("*").alias("found"))
        .where(F.col("found") >= min_texts).select(F.col("host").alias("of_host"), F.col("line").alias("of_line")))
    marked = lines.join(frequent, F.col("host").eqNullSafe(F.col("of_host")) & (F.col("line") == F.col("of_line")))
    gone = scratch.store(
        marked.select("id", "print", "line", "words").groupBy(F.col("id").alias("of_id"), F.col("print").alias("of_print"))
        .agg(F.sum("words").alias("cut"), F.collect_set("line").alias("removed")))

    counts = _let(_words(text), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        _repeated_words(words).cast("long").alias("n_repeat_words")))
    with_words = _lines_with_words(text)
    base = docs.select(
        *keys, *parked(docs), counts.alias("c"),
        F.length(F.translate(text, " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        _let(with_words, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))
    joined = base.join(gone, F.col("id").eqNullSafe(F.col("of_id")) & F.col("print").eqNullSafe(F.col("of_print")), "left")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    left = F.col("n_words") - F.coalesce("cut", F.lit(0))
    place = f"column {docs.columns.index(text_col)}"
    rest = F.array_join(F.filter(F.split(quoted(place), "\n"),
                                 lambda line: ~F.array_contains("removed", _line_hash(line))), "\n")
    return (joined.select("*", "c.*").withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (left >= min_words) & (left >= min_left * F.col("n_words")))
            .withColumn(place, F.when(F.col("removed").isNull(), F.col(quoted(place))).otherwise(rest))
            .select(*unparked(docs), *RESULTS))
