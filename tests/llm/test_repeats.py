"""Near-duplicates and repeated passages against brute force."""

from __future__ import annotations

import random
from pathlib import Path

import pytest

from stratus.llm.links import components
from stratus.llm.near_duplicates import drop_near_duplicates, duplicate_groups, similarity_sketch
from stratus.llm.prefilter import likely_matches, sure_misses
from stratus.llm.repeated_windows import remove_repeated_windows
from stratus.llm.scratch import Scratch
from stratus.llm.suffix_ranks import remove_repeated_bytes
from stratus.session import checkpoint_root
from tests.llm.texts import odd_rows, table, words


def _shingles(text, size):
    found = words((text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(found[i:i + size]) for i in range(max(1, len(found) - size + 1))} if found else set()


def _groups(rows, size):
    sets = {r[0]: _shingles(r[1], size) for r in rows if r[0] is not None}
    group = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


@pytest.mark.parametrize("size", [2, 5])
def test_groups_equal_brute_force(spark, size):
    rows = odd_rows()
    got = duplicate_groups(table(spark, rows), size).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got if r.doc_id is not None} == _groups(rows, size)


def test_edits_of_one_text_around_the_threshold(spark):
    rng = random.Random(5)
    base = [f"w{i}" for i in range(150)]
    rows = []
    for doc_id in range(60):
        text, drop = list(base), rng.choice([0, 0, 6])
        for _ in range(rng.randrange(8)):
            text[rng.randrange(150)] = rng.choice(["shared", f"own{doc_id}"])
        rows.append((doc_id, " ".join(text[drop:]), None, None, None, None))
    got = duplicate_groups(table(spark, rows), 4).collect()
    want = _groups(rows, 4)
    assert 1 < sum(g[2] for g in want.values()) < 60
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == want


def test_one_document_of_each_group_stays(spark):
    rows = odd_rows()
    kept = drop_near_duplicates(table(spark, rows))
    assert kept.columns == table(spark).columns
    want = sorted(i for i, g in _groups(rows, 5).items() if g[2])
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == want


def test_filter_keeps_every_match(spark):
    rows = spark.range(-20_000, 20_000).selectExpr("id as a", "id % 7 as b", "'x' as text")
    keys = rows.where("a % 10 = 0").select("a", "b")
    left = likely_matches(rows, keys, ["a", "b"])
    assert left.columns == rows.columns
    assert left.join(keys, ["a", "b"]).count() == 4000
    assert left.count() < 4100
    assert likely_matches(rows, keys.limit(0), ["a"]).count() == 0


def test_sketches_fill_and_estimate_similarity():
    import numpy as np
    both = np.arange(1, 1001, dtype=np.uint64)
    hashes = np.concatenate((both[:900], both[100:], both[:1]))
    rows = np.repeat([0, 1, 2], [900, 900, 1])
    a, b, single = similarity_sketch(hashes, rows, 3, 160)
    assert (single != np.uint64(2**64 - 1)).all()
    assert abs((a == b).mean() - 0.8) < 0.15


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r.node: r.root for r in components(links, Scratch(spark, "test")).collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, 101: 100}


def test_passages_equal_brute_force(spark):
    rows = odd_rows()
    first = {}
    for row in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        for i in range(len(words(row[1])) - 9):
            first.setdefault(tuple(words(row[1])[i:i + 10]), row[0])
    got = remove_repeated_windows(table(spark, rows), width=10).collect()
    assert len(got) == len(rows)
    text = {r[0]: r[1] for r in rows}
    for r in got:
        own, gone = words(text[r.doc_id]), set()
        for i in range(len(own) - 9):
            if r.doc_id is not None and first[tuple(own[i:i + 10])] < r.doc_id:
                gone.update(range(i, i + 10))
        assert (r.n_words, r.n_removed) == (len(own), len(gone))
        assert words(r.text) == [w for i, w in enumerate(own) if i not in gone]
        assert (r.text is None) == (text[r.doc_id] is None)


def test_byte_strings_equal_brute_force(spark):
    rows = odd_rows()
    got = {r.doc_id: r for r in remove_repeated_bytes(table(spark, rows), width=30, first_width=10).collect()}
    seen: set[bytes] = set()
    for doc_id, text in sorted({r[0]: r[1] for r in rows if r[0] is not None}.items()):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 29):
            if data[i:i + 30] in seen:
                gone[i:i + 30] = b"\x01" * 30
            seen.add(data[i:i + 30])
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        r = got[doc_id]
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(data), sum(gone), spans)
        assert bytes(r.kept) == bytes(b for b, g in zip(data, gone) if not g)


def test_repeated_bytes_take_less_room_than_the_text(spark):
    rng = random.Random(3)
    base = "".join(rng.choice("abcdefgh ") for _ in range(20_000))
    rows = [(i, base[:i * 300] + "#" + base[i * 300:], None, None, None, None) for i in range(1, 40)]
    folder = Path(checkpoint_root(spark).removeprefix("file:"))
    before = set(folder.glob("suffix-ranks-*"))
    got = remove_repeated_bytes(table(spark, rows)).agg({"n_removed": "sum"}).first()[0]
    assert got == 38 * 20_000  # all but the sign in each later text
    [own] = set(folder.glob("suffix-ranks-*")) - before
    assert sum(f.stat().st_size for f in own.rglob("*.parquet")) < 39 * 20_000 / 4


def test_matches_and_sure_misses_are_all_rows(spark):
    rows = spark.range(2000).selectExpr("if(id % 9 = 0, null, id) as a", "id % 7 as b")
    keys = rows.where("a % 10 = 0")
    missed = sure_misses(rows, keys, ["a", "b"])
    assert missed.join(keys, ["a", "b"]).count() == 0
    assert missed.count() + likely_matches(rows, keys, ["a", "b"]).count() == 2000
    assert sure_misses(rows, keys.limit(0), ["a"]).count() == 2000


@pytest.mark.parametrize("operator", [duplicate_groups, drop_near_duplicates, remove_repeated_windows,
                                      remove_repeated_bytes])
def test_empty_tables(spark, operator):
    assert operator(table(spark, [])).count() == 0
