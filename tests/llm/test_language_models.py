"""Language identification, subword scores and piece encoding."""

from __future__ import annotations

import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import keep_known_languages
from stratus.llm.language_id import PhraseParser, identify_language, learn_languages
from stratus.llm.piece_encoding import decode_pieces, encode_pieces
from stratus.llm.piece_lattice import PieceLattice, vocabulary_path
from stratus.llm.subword_scoring import score_texts
from stratus.llm.textscan import pieces
from tests.conftest import scale_dir
from tests.llm.texts import odd_rows, table, words


def test_phrases_are_longest_matches():
    import pyarrow as pa
    parser, text = PhraseParser(b"abcabd xyz"), "abdabcxqyzz"
    phrases, rest = 0, text
    while rest:
        size = max((n for n in range(1, len(rest) + 1) if rest[:n] in "abcabd xyz"), default=1)
        phrases, rest = phrases + 1, rest[size:]
    assert parser.phrases(next(pieces(pa.array([text])))).tolist() == [phrases]


def test_held_out_accuracy(spark):
    docs = spark.read.parquet(os.path.join(scale_dir("sf0.01"), "documents.parquet"))
    test = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify_language(docs.where(test), learn_languages(docs.where(~test)))
    assert found.where("lang_pred = lang").count() >= 0.97 * found.count()


def test_languages_of_odd_rows(spark):
    parsers = learn_languages(table(spark))
    got = identify_language(table(spark), parsers).collect()
    assert len(got) == len(odd_rows())
    for r in got:
        readable = any(c.isalpha() for c in r.text or "")
        assert r.lang_pred == ("en" if readable else "und") and 0 <= r.score <= 1
    assert {r.lang_pred for r in identify_language(table(spark), {}).collect()} == {"und"}
    assert learn_languages(table(spark, [])) == {} and identify_language(table(spark, []), parsers).count() == 0


def test_missing_languages_are_filled_in(spark):
    texts = {"en": "the house by the river was old and the children liked it",
             "de": "das Haus an dem Fluss war alt und die Kinder mochten es"}
    rows = [(i, text, lang, None, 0, "") for i, (lang, text) in enumerate(texts.items())]
    rows += [(2, "the old house and the river", None, None, 0, ""), (3, "das alte Haus und die Kinder", None, None, 0, ""),
             (4, "12 34", "en", None, 0, ""), (5, None, "de", None, 0, "")]
    got = keep_known_languages(spark, table(spark, rows), "")
    assert got.columns == table(spark, rows).columns
    assert {r.doc_id: r.lang for r in got.collect()} == {0: "en", 1: "de", 2: "en", 3: "de"}
    unlabelled = table(spark, rows).withColumn("lang", F.lit(None).cast("string"))
    assert {r.doc_id: r.lang for r in keep_known_languages(spark, unlabelled, "").collect()} == dict.fromkeys(range(4), "und")


def test_base_scores_equal_word_frequencies(spark):
    rows = [r for r in odd_rows() if r[0] is not None]
    fold = {c: c + 32 for c in range(65, 91)}
    tokens = [(r[0], [*words((r[1] or "").translate(fold)), None]) for r in rows]
    counts = Counter(w for i, ws in tokens if i % 2 for w in ws)
    total = sum(counts.values())
    want = {i: (len(ws), sum(counts[w] > 0 for w in ws), total, pytest.approx(sum(
        math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in ws))) for i, ws in tokens}
    got = score_texts(table(spark, rows), F.col("doc_id") % 2 == 1).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in got} == want
    assert all(-1e9 < r.score < 0 for r in got)
    assert score_texts(table(spark, []), F.lit(True)).count() == 0


def test_texts_not_learned_from_score_near_their_word_frequencies(spark):
    docs = spark.read.parquet(os.path.join(scale_dir("sf0.01"), "documents.parquet"))
    test = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    base, score, tokens = (score_texts(docs, ~test).join(docs.where(test).select("doc_id"), "doc_id")
                           .agg(F.sum("base_score"), F.sum("score"), F.sum("n_tokens")).first())
    assert score > base - 0.8 * tokens


def _lattice() -> PieceLattice:
    scores = np.log(np.array([0.1, 0.2, 0.1, 0.15, 0.05, 0.3] + [0.001] * 256))
    return PieceLattice({0: b" a", 1: b"a", 2: b"ab", 3: b"b", 4: b" ab", 5: b" "}, scores,
                        np.arange(6, 262, dtype=np.int32))


def _spellings(lattice: PieceLattice, text: bytes):
    if not text:
        yield ()
    for i, piece in lattice.pieces.items():
        if text.startswith(piece):
            yield from ((i, *rest) for rest in _spellings(lattice, text[len(piece):]))


def test_lattice_sums_and_finds_best_of_all_spellings():
    lattice, text = _lattice(), b" abaabba"
    data = np.frombuffer(text, dtype=np.uint8)
    weights = {s: sum(lattice.scores[list(s)]) for s in _spellings(lattice, text)}
    span = np.array([0]), np.array([len(text)])
    assert lattice.log_probability(data, *span)[0] == pytest.approx(math.log(sum(map(math.exp, weights.values()))))
    ids, counts = lattice.segment(data, *span)
    assert weights[tuple(ids)] == pytest.approx(max(weights.values())) and counts.tolist() == [len(ids)]


def test_expected_pieces_are_those_of_all_spellings_by_probability():
    lattice, texts = _lattice(), [b" abaabba", b" b", b" ab\xc3\xa9"]
    want = np.zeros(len(lattice.scores))
    for text in texts:
        tail = text[text.find(b"\xc3"):] if b"\xc3" in text else b""
        want[lattice.byte_ids[list(tail)]] += 1
        spelled = {s: math.exp(sum(lattice.scores[list(s)])) for s in _spellings(lattice, text[:len(text) - len(tail)])}
        for spelling, weight in spelled.items():
            np.add.at(want, list(spelling), weight / sum(spelled.values()))
    ends = np.cumsum([len(t) for t in texts])
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    got = lattice.expected_pieces(data, ends - [len(t) for t in texts], ends)
    assert got == pytest.approx(want)


def test_best_score_on_real_vocabulary():
    lattice = PieceLattice.load(vocabulary_path())
    known = {p: lattice.scores[i] for i, p in lattice.pieces.items()}
    for text in (b" unbelievable", b" thnterblere", " élèveé".encode()):
        best = [0.0] + [-math.inf] * len(text)
        for end in range(1, len(text) + 1):
            for begin in range(end):
                best[end] = max(best[end], best[begin] + known.get(text[begin:end], -math.inf))
        ids, _ = lattice.segment(np.frombuffer(text, dtype=np.uint8), np.array([0]), np.array([len(text)]))
        assert sum(lattice.scores[ids]) == best[-1]


def test_encoding_round_trip(spark):
    got = decode_pieces(encode_pieces(table(spark))).collect()
    assert len(got) == len(odd_rows())
    assert all(r.decoded == r.text and (r.piece_ids is None) == (r.text is None) for r in got)
    assert decode_pieces(encode_pieces(table(spark, []))).count() == 0
