"""Nearest vectors and vector codes against plain NumPy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratus.llm.nearest_vectors import nearest_vectors
from stratus.llm.vector_codes import compress_vectors, hilbert_index

SCHEMA = "vec_id long, embedding array<float>, label int, score string, rank int, row string"
INFINITY, NAN = float("inf"), float("nan")


def vectors(seed: int = 0, width: int = 8) -> list[tuple]:
    """Random vectors with copies, and rows whose vector cannot be used."""
    rng = np.random.default_rng(seed)
    values = rng.normal(size=(300, width)).astype(np.float32)
    values[50:90] = values[7]
    values[100] *= 1e-6
    values[101] *= 1e4
    rows = [v.tolist() for v in values]
    rows += [None, [], [None] * width, [NAN] * width, [INFINITY] + [0.0] * (width - 1)]
    return [(i * 3, v, i % 4 or None, "s", 1, "r") for i, v in enumerate(rows)]


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def usable(rows: list[tuple], width: int = 8) -> tuple[np.ndarray, np.ndarray]:
    kept = sorted((r[0], r[1]) for r in rows
                  if r[0] is not None and r[1] and len(r[1]) == width and all(x is not None and np.isfinite(x) for x in r[1]))
    return np.array([i for i, _ in kept]), np.array([v for _, v in kept], dtype=np.float32).astype(float)


def test_neighbours_equal_full_scan(spark):
    rows = vectors() + [(9999, [0.0] * 8, 1, None, None, None), (10_000, [1.0, 2.0], 1, None, None, None),
                        (None, [1.0] * 8, 1, None, None, None)]
    got = {(r.query_id, r.rank): (r.vec_id, r.score)
           for r in nearest_vectors(frame(spark, rows + rows[7:9]), F.col("vec_id") % 5 == 0, k=10).collect()}
    ids, values = usable(rows)
    ids, values = ids[np.abs(values).max(axis=1) > 0], values[np.abs(values).max(axis=1) > 0]
    want = {}
    for query in np.flatnonzero(ids % 5 == 0):
        far = np.sqrt(((values - values[query]) ** 2).sum(axis=1))
        far[query] = INFINITY
        for rank, i in enumerate(np.lexsort((ids, far))[:10], 1):
            want[int(ids[query]), rank] = (int(ids[i]), float(far[i]))
    assert got.keys() == want.keys()
    assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in want.items()}
    assert max(abs(got[k][1] - want[k][1]) for k in want) < 1e-12


def test_few_candidates_give_few_neighbours(spark):
    rows = [(i, [1.0, float(i)], None, None, None, None) for i in range(3)]
    assert nearest_vectors(frame(spark, rows), F.col("vec_id") == 0).count() == 2
    assert nearest_vectors(frame(spark, rows[:1]), F.col("vec_id") == 0).isEmpty()
    assert nearest_vectors(frame(spark, []), F.col("vec_id") == 0).isEmpty()


def test_curve_visits_neighbours_in_turn():
    cells = np.indices((16, 16, 16)).reshape(3, -1).T
    along = cells[np.argsort(hilbert_index(cells))]
    assert np.abs(np.diff(along, axis=0)).sum(axis=1).max() == 1


@pytest.mark.parametrize("parts,entries", [(4, 16), (8, 256), (1, 3)])
def test_codes_equal_plain_numpy(spark, parts, entries):
    rows = vectors(1)
    coded, books = compress_vectors(frame(spark, rows), parts=parts, entries=entries, rounds=2)
    ids, values = usable(rows)
    split = np.floor(values * 256).astype(np.int64).reshape(len(ids), parts, -1).transpose(1, 0, 2)
    want = split[:, :entries].copy()

    def assign():
        far = ((split[:, :, None] - want[:, None]) ** 2).sum(axis=3)
        return far.argmin(axis=2), far.min(axis=2).sum(axis=0)

    for _ in range(2):
        nearest, _ = assign()
        for part, entry in np.ndindex(want.shape[:2]):
            own = split[part][nearest[part] == entry]
            if len(own):
                want[part, entry] = own.sum(axis=0) // len(own)
    nearest, errors = assign()
    assert (books == want).all()
    assert coded.columns == ["vec_id", "label", "score", "rank", "row", "code", "error"]
    assert {r.vec_id: (r.code, r.error, r.score) for r in coded.collect()} == {
        int(i): ("".join(f"{c:02x}" for c in nearest[:, n]), int(errors[n]), "s") for n, i in enumerate(ids)}


def test_codes_of_odd_tables(spark):
    coded, _ = compress_vectors(frame(spark, []))
    assert coded.isEmpty()
    same = [(1, [0.5] * 8, 1, None, None, None)] * 3 + [(2, [0.5] * 4, 1, None, None, None)]
    coded, _ = compress_vectors(frame(spark, same), parts=4)
    assert [(r.code, r.error) for r in coded.collect()] == [("00000000", 0)] * 3
    with pytest.raises(ValueError):
        compress_vectors(frame(spark, same), parts=3)
