"""Archives, line quality, source mixing and search."""

from __future__ import annotations

import base64
import hashlib
import math
import re
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stratus.llm.line_quality import judge_lines
from stratus.llm.ranked_search import similar_documents
from stratus.llm.source_mixing import mix_sources, word_count
from stratus.llm.warc import archive_pages, page_of
from tests.llm.texts import odd_rows, table, words


def test_archive_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pages = [(1, "u 1", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u", ""), (4, "u", None), (5, "u", "x" * 300_000),
             (None, "u", "<p>é</p>"), (9, "u", "WARC/1.1\r\n\r\n")]
    archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), folder, "2026-01-01T00:00:00Z")
    records = spark.read.format("warc").load(folder)
    got = {r.page: r for r in records.withColumn("page", page_of("record_id")).collect()}
    same = {1: 2, 3: 4}
    for page, _, html in pages:
        data, r = (html or "").encode(), got[page]
        assert r.payload_digest == "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert r.payload_bytes == len(data)
        assert r.record_type == ("revisit" if page in same else "response")
        assert r.refers_to == (f"<urn:page:{same[page]}>" if page in same else None)
        assert r.payload == (None if page in same else data)
    revisits = records.where("record_type = 'revisit'").select("record_id")
    assert revisits.count() == 2
    assert not re.search(r"\bFilter\b", revisits._jdf.queryExecution().sparkPlan().toString())


def test_line_counts_equal_plain_python(spark):
    got = judge_lines(table(spark)).collect()
    assert len(got) == len(odd_rows())
    text = {r[0]: r[1] or "" for r in odd_rows()}
    for r in got:
        own = words(text[r.doc_id])
        windows = [tuple(own[i:i + 8]) for i in range(len(own) - 7)]
        often = Counter(windows)
        repeated = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 8)}
        lines = [line for line in text[r.doc_id].split("\n") if words(line)]
        failed = len(own) < 20 or 100 * len(repeated) > 30 * len(own)
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words, r.base_failed, r.kept) == (
            len(own), sum(map(len, own)), len(lines) - len(set(lines)), len(repeated), failed, not failed)
    assert judge_lines(table(spark, [])).count() == 0


def test_lines_of_a_host_are_removed(spark):
    menu = "Home About Contact 12"
    own = [" ".join(chr(97 + i) * (j + 1) for j in range(30)) for i in range(12)]
    rows = [(i, f"{menu}\n{own[i]}", None, "h", 0, "") for i in range(10)]
    rows += [(10, f"home about contact 34\n{own[0][:12]}", None, "h", 0, ""), (11, f"{menu}\n{own[11]}", None, None, 0, "")]
    got = {r.doc_id: r for r in judge_lines(table(spark, rows), min_texts=5).collect()}
    assert all(got[i].text == own[i] and got[i].kept for i in range(10))
    assert got[10].text == own[0][:12] and not got[10].kept
    assert got[11].text == f"{menu}\n{own[11]}" and got[11].kept


def test_a_line_in_a_tenth_of_a_large_host_is_removed(spark):
    line = " ".join(f"notice{j}" for j in range(200))
    own = [" ".join(chr(97 + i % 20) * (i // 20 + 1) + chr(97 + j) * 2 for j in range(26)) for i in range(400)]
    rows = [(i, own[i] if i % 10 else f"{line}\n{own[i]}", None, "h", 0, "") for i in range(400)]
    got = judge_lines(table(spark, rows)).collect()
    assert all(r.text == own[r.doc_id] and not r.base_failed and r.kept == (r.doc_id % 10 > 0) for r in got)


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (i % 40 + 1), None, s, 0, "") for i, s in enumerate(["a", "b", "c", None] * 300)]
    docs = table(spark, rows).withColumn("size", word_count())
    mixed = mix_sources(docs, "size").collect()
    assert sorted(map(tuple, mixed)) == sorted(map(tuple, mix_sources(docs, "size").collect()))
    sizes, taken, target = Counter(), Counter(), {}
    for r in mixed:
        sizes[r.source] += r["size"]
        taken[r.source] += r["size"] * r.copies
        target[r.source] = r.target
        assert 0 <= r.copies <= 2 and r["size"] == len(words(r.text))
    assert sum(target.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for source, words_taken in taken.items():
        assert target[source] <= 2 * sizes[source] * (1 + 1e-9)
        assert abs(words_taken - target[source]) <= 0.01 * target[source]


def test_mix_of_odd_and_empty_tables(spark):
    assert mix_sources(table(spark).withColumn("size", word_count()), "size").count() == len(odd_rows())
    assert mix_sources(table(spark, []).withColumn("size", word_count()), "size").count() == 0


def test_search_equals_full_scan(spark):
    rows = [r for r in dict((r[0], r) for r in odd_rows() if r[0] is not None).values()]
    counts = {r[0]: Counter(words((r[1] or "").translate({c: c + 32 for c in range(65, 91)}))) for r in rows}
    counts = {i: c for i, c in counts.items() if c}
    mean = sum(sum(c.values()) for c in counts.values()) / len(counts)
    found = Counter(w for c in counts.values() for w in c)

    def gain(word, doc):
        tf = counts[doc][word]
        return (math.log(1 + (len(counts) - found[word] + 0.5) / (found[word] + 0.5))
                * tf / (tf + 1.2 * (0.25 + 0.75 * sum(counts[doc].values()) / mean)))

    got: dict = {}
    for r in similar_documents(table(spark, rows), query_every=3, terms=1000, k=4).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.score)
    assert set(got) == {i for i in counts if i % 3 == 0}
    for query, scores in got.items():
        want = sorted((sum(gain(w, d) for w in counts[query]) for d in counts if counts[query].keys() & counts[d].keys()),
                      reverse=True)[:4]
        assert scores == pytest.approx(want)
    assert similar_documents(table(spark, [])).count() == 0


def test_every_word_of_a_document_is_asked(spark):
    heavy, light = [f"rare{i}" for i in range(12)], [f"usual{i}" for i in range(15)]
    texts = [" ".join(heavy + light), *heavy, *[" ".join(light)] * 3]
    rows = [(i, t, None, None, None, None) for i, t in enumerate(texts)]
    got = similar_documents(table(spark, rows), query_every=100, k=4).orderBy("rank").collect()
    assert [r.doc_id for r in got] == [0, 13, 14, 15]


def test_words_of_one_document_do_not_crowd_a_query(spark):
    texts = ["only here stand these words beside lantern", "a lantern", "nothing alike", "unmatched"]
    rows = [(i, t, None, None, None, None) for i, t in enumerate(texts)]
    got = similar_documents(table(spark, rows), query_every=3, terms=1).collect()
    assert {(r.query_id, r.doc_id) for r in got} == {(0, 0), (0, 1), (3, 3)}


def test_search_columns_may_clash(spark):
    assert similar_documents(table(spark).withColumn("term", F.lit(1))).columns == ["query_id", "rank", "doc_id", "score"]
