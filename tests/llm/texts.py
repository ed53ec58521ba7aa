"""Small document tables, and plain Python versions of what operators compute."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, print int, row string"


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def odd_rows(seed: int = 0) -> list[tuple]:
    """Random texts with copies, near copies and shared passages, and rows that
    lack an id, a text or a source, or repeat another row. Columns named like
    the operators' own are along."""
    rng = random.Random(seed)

    def prose(n: int) -> str:
        return "".join(rng.choice("abcdeé") + rng.choice(["", "", " ", "\n", " B"]) for _ in range(n * 3))

    shared = prose(90)
    texts = [prose(rng.choice([3, 40, 200])) for _ in range(12)]
    texts += [texts[2], texts[3] + " more", shared, prose(60) + " " + shared + "\n" + prose(30), shared + " " + shared,
              "", None, "   \n\t", "x", "1234 5678", "na na " * 200, "unbroken" * 3000, "日本語 ▁ 😀\x00"]
    rows = [(i, t, "en", rng.choice(["a", "b", None]), i, "r") for i, t in enumerate(texts)]
    rng.shuffle(rows)
    return rows + [rows[0], rows[5], (None, shared, None, None, None, None)]


def table(spark, rows=None):
    return spark.createDataFrame(odd_rows() if rows is None else rows, SCHEMA).repartition(3)
