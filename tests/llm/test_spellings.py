"""Spelling variants against a search through all one-letter edits."""

from __future__ import annotations

import random

import pytest

from stratus.llm.spelling_variants import count_words, group_spellings


def near(word: str, known: dict[str, int]) -> set[str]:
    letters = sorted({letter for w in known for letter in w})
    shorter = {word[:i] + word[i + 1:] for i in range(len(word))}
    longer = {word[:i] + x + word[i:] for i in range(len(word) + 1) for x in letters}
    replaced = {word[:i] + x + word[i + 1:] for i in range(len(word)) for x in letters}
    return ((shorter | longer | replaced) - {word}) & known.keys()


def expected(known: dict[str, int]) -> dict[str, tuple]:
    beside = {w: near(w, known) for w in known}
    form = {}
    for word, n in known.items():
        best = min(beside[word], key=lambda w: (-known[w], w), default=None)
        form[word] = best if best and known[best] >= 2 * n else None

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return {w: (form[w], root(w), n, len(beside[w]), known.get(form[w])) for w, n in known.items()}


def test_variants_equal_trying_every_edit(spark):
    rng = random.Random(4)
    known = {"".join(rng.choice("abé") for _ in range(rng.randint(1, 6))): rng.choice([1, 2, 4, 9, 40]) for _ in range(400)}
    known |= {"": 3, "aaaaaa": 5, "a" * 3000: 5, "a" * 3001: 10, "a" * 1500 + "b" + "a" * 1499: 2, "日本": 1, "日本語": 7}
    rows = [(w, n, "x") for w, n in known.items()] + [(None, 5, "x")]
    words = spark.createDataFrame(rows, "word string, n long, id string").repartition(5)
    got = {r.word: tuple(r)[1:] for r in group_spellings(words).collect()}
    assert got == expected(known)


def test_counts_of_repeated_words_add_up(spark):
    words = spark.createDataFrame([("house", 1), ("house", 5), ("hose", 3)], "word string, n int")
    assert {tuple(r) for r in group_spellings(words).collect()} == {
        ("house", None, "house", 6, 1, None), ("hose", "house", "house", 3, 1, 6)}


def test_no_words_give_no_rows(spark):
    assert group_spellings(spark.createDataFrame([], "word string, n long")).isEmpty()


def test_ratio_must_make_counts_grow(spark):
    with pytest.raises(ValueError):
        group_spellings(spark.createDataFrame([], "word string, n long"), ratio=1)


def test_words_are_runs_of_western_letters(spark):
    rows = [("Étude ÉTUDE étude! étude", 1), ("x" * 3_000_000 + " don't étude9étude", 2), (None, 3), ("", 4), ("日本語étude", 5)]
    docs = spark.createDataFrame(rows, "text string, n int")
    got = {r.word: r.n for r in count_words(docs, min_letters=4, min_count=1).collect()}
    assert got == {"Étude": 2, "étude": 5, "x" * 3_000_000: 1}
