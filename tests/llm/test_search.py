"""Search prunes documents without changing what it finds."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import parquet

from stratus.llm import ranked_search
from stratus.llm.ranked_search import Shard, similar_documents
from tests.llm.texts import table


def rows_of(texts: list[tuple[int, str]]) -> list[tuple]:
    return [(i, text, None, None, None, None) for i, text in texts]


def random_texts(n: int) -> list[str]:
    """Texts of common and rare words, some of them copies."""
    rng = np.random.default_rng(7)
    texts = [" ".join(f"w{x}" for x in np.minimum(rng.zipf(1.3, rng.integers(5, 60)), 3000)) for _ in range(n)]
    return texts[:-n // 4] + texts[:n - len(texts[:-n // 4])]


@pytest.mark.parametrize("share", [0.0, 0.15, 1.0])
def test_shard_skips_documents_and_finds_the_best(monkeypatch, share):
    monkeypatch.setattr(ranked_search, "FREQUENT", share)
    texts = random_texts(1200)
    batch = pa.RecordBatch.from_pydict({"id": np.arange(len(texts)), "text": texts})
    segments = [{c: b.column(c)[0].values.to_numpy() for c in Shard.COLUMNS}
                for b in ranked_search._segments(iter([batch.slice(0, 700), batch.slice(700)]))]
    lengths = np.array([len(t.split()) for t in texts])
    shard = Shard(segments, lengths.mean(), 5)

    words = {w: i for i, w in enumerate(sorted({w for t in texts for w in t.split()}))}
    counts = np.zeros((len(texts), len(words)))
    for row, text in enumerate(texts):
        np.add.at(counts[row], [words[w] for w in text.split()], 1)
    weights = ranked_search._weight((counts > 0).sum(axis=0), len(texts))
    gains = weights * counts / (counts + 1.2 * (0.25 + 0.75 * lengths[:, None] / lengths.mean()))

    asked = range(0, len(texts), 20)
    for query in asked:
        own = sorted(set(texts[query].split()))
        hashes = ranked_search._word_counts(next(ranked_search.pieces(pa.array(own))))[1]
        [(ids, scores)] = shard.answer(hashes, weights[[words[w] for w in own]], np.array([len(own)]), 5)
        want = gains[:, [words[w] for w in own]].sum(axis=1).round(9)
        best = np.lexsort((np.arange(len(want)), -want))[:5]
        assert ids.tolist() == best.tolist()
        assert scores == pytest.approx(want[best])
    assert shard.scored < len(asked) * len(texts) / 20


def test_repeated_ids_are_found_once_with_their_best_score(spark):
    rows = rows_of([(0, "red lantern"), (0, "red lantern"), (1, "red lantern"), (2, "red"), (2, "red lantern"),
                    (3, "blue")])
    for parts in (1, 6):
        got = similar_documents(table(spark, rows).repartition(parts), query_every=5, k=4).orderBy("rank").collect()
        assert [(r["rank"], r.doc_id) for r in got] == [(1, 0), (2, 1), (3, 2)]
        assert len({r.score for r in got}) == 1


def test_copies_of_one_text_rank_by_id(spark):
    rows = rows_of([(i, "the same words") for i in range(1, 200)] + [(200, "other words")])
    got = similar_documents(table(spark, rows).repartition(5), query_every=100, k=3).orderBy("query_id", "rank").collect()
    assert [r.doc_id for r in got] == [1, 2, 3, 200, 1, 2]


def test_more_shards_find_the_same_and_shuffle_no_queries(spark, monkeypatch):
    docs = table(spark, rows_of(list(enumerate(random_texts(400)))))
    order = ["query_id", "rank"]
    want = similar_documents(docs).orderBy(order).collect()
    monkeypatch.setattr(ranked_search, "SHARD_POSTINGS", 500)
    found = similar_documents(docs)
    assert len({file.rsplit("/", 2)[-2] for file in found.inputFiles()}) == 1  # the index alone
    got = found.orderBy(order).collect()
    assert [(r.query_id, r["rank"], r.doc_id) for r in got] == [(r.query_id, r["rank"], r.doc_id) for r in want]
    assert [r.score for r in got] == pytest.approx([r.score for r in want])


def test_a_task_returns_only_the_best_of_all_its_shards():
    ids = np.array([4, 1, 4, 2, 3, 1])
    got = ranked_search._best(np.array([0, 0, 0, 0, 0, 20]), ids, np.array([1.0, 3.0, 5.0, 3.0, 2.0, 1.0]), 3)
    assert [x.tolist() for x in got] == [[0, 0, 0, 20], [4, 1, 2, 1], [5.0, 3.0, 3.0, 1.0]]


def test_answers_do_not_grow_with_the_number_of_shards(tmp_path):
    texts = random_texts(400)
    batch = pa.RecordBatch.from_pydict({"id": np.arange(len(texts)), "text": texts})
    segments = [b for start in range(0, 400, 50) for b in ranked_search._segments(iter([batch.slice(start, 50)]))]
    terms = np.unique(np.concatenate([b.column("terms")[0].values.to_numpy() for b in segments]))[:40]
    asked = pa.table({"query_id": [0, 20], "terms": [terms[:20], terms[20:]], "found": [np.full(20, 9)] * 2})
    parquet.write_table(asked, tmp_path / "asked.parquet")
    one, many = ([row for b in ranked_search._answer([f"file://{tmp_path}/asked.parquet"], 400, 30.0, 5, postings)(
        iter(segments)) for row in b.to_pylist()] for postings in (10**9, 1))
    assert one == many and len(one) == 10
