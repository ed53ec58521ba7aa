"""Tell a text's language by how long its phrases occur in known text.

For each language a suffix automaton is built over a bounded sample of labelled
text. A text is then parsed against it: the longest phrase that the sample
contains is taken, again and again. A text needs few phrases in its own language
and many in others; the language with the fewest phrases per letter wins.

The automata are small arrays sent to every task. Many blocks of text are parsed
side by side, one byte of each at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.llm.columns import quoted, row_struct, without
from stratus.llm.scratch import prepare_workers
from stratus.llm.textscan import PIECE_BYTES, Piece, pieces

UNKNOWN = "und"

#: Per language, at most this many snippets of this many characters are learned.
SNIPPETS, SNIPPET_CHARS = 64, 400

#: A text is parsed in blocks of this many bytes; a phrase ends with its block.
BLOCK = 512

_RESTART = np.int32(1 << 30)


def _symbols() -> np.ndarray:
    """Fold A-Z to a-z and everything else in ASCII to a space."""
    table = np.arange(256, dtype=np.uint8)
    table[:128] = 32
    table[65:91] = table[97:123] = np.arange(97, 123)
    return table


_FOLD = _symbols()


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that reads every substring."""
    following, link, length = [{}], [-1], [0]
    last = 0
    for symbol in text:
        new = len(following)
        following.append({})
        length.append(length[last] + 1)
        link.append(0)
        state = last
        while state != -1 and symbol not in following[state]:
            following[state][symbol] = new
            state = link[state]
        if state != -1:
            target = following[state][symbol]
            if length[target] != length[state] + 1:
                twin = len(following)
                following.append(dict(following[target]))
                length.append(length[state] + 1)
                link.append(link[target])
                while state != -1 and following[state].get(symbol) == target:
                    following[state][symbol] = twin
                    state = link[state]
                link[target] = twin
                target = twin
            link[new] = target
        last = new
    return following


class PhraseParser:
    """The suffix automaton of a text as a table: by state and symbol, the next
    state. Where a phrase ends, the entry leads to the state that starts the
    next phrase with the same symbol, and is marked as a restart."""

    def __init__(self, sample: bytes):
        folded = _FOLD[np.frombuffer(sample, dtype=np.uint8)]
        known = np.unique(folded)
        self.codes = np.zeros(256, dtype=np.int32)
        self.codes[known] = np.arange(1, len(known) + 1)
        self.codes = self.codes[_FOLD]
        states = suffix_automaton(self.codes_of(folded).tolist())
        self.width = len(known) + 1
        start = np.zeros(self.width, dtype=np.int32)
        start[0] = len(states)  # an unknown symbol is a phrase of its own
        for symbol, state in states[0].items():
            start[symbol] = state
        table = np.tile(start | _RESTART, (len(states) + 1, 1))
        table[0, 0] = len(states)
        for i, following in enumerate(states):
            for symbol, state in following.items():
                table[i, symbol] = state
        self.table = (table & _RESTART) | ((table & ~_RESTART) * self.width)
        self.table = self.table.reshape(-1)

    def codes_of(self, data: np.ndarray) -> np.ndarray:
        return self.codes[data]

    def phrases(self, piece: Piece) -> np.ndarray:
        """Number of phrases in each text of a piece."""
        data = self.codes_of(piece.data)
        lengths = np.diff(piece.bounds)
        blocks = -(-lengths // BLOCK)
        rows = np.repeat(np.arange(piece.rows), blocks)
        nth = np.arange(len(rows)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        starts = piece.bounds[rows] + nth * BLOCK
        sizes = np.minimum(piece.bounds[rows + 1] - starts, BLOCK)
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = starts[order], sizes[order]
        active = np.searchsorted(-sizes, -np.arange(BLOCK), side="left")
        state = np.zeros(len(rows), dtype=np.int32)
        count = np.ones(len(rows), dtype=np.int64)
        for step in range(int(sizes[0]) if len(sizes) else 0):
            n = active[step]
            moved = self.table[state[:n] + data[starts[:n] + step]]
            count[:n] += moved >> 30
            state[:n] = moved & ~_RESTART
        return np.bincount(rows[order], weights=count, minlength=piece.rows)


def learn_languages(labelled: DataFrame, lang_col: str = "lang", text_col: str = "text",
                    snippets: int = SNIPPETS, chars: int = SNIPPET_CHARS) -> dict[str, PhraseParser]:
    """Build a parser per language from rows with a label and a text.

    Texts are dealt by hash into ``snippets`` groups per language, and each group
    gives ``chars`` characters from the middle of one text, so the driver gets at
    most ``snippets * chars`` characters per language however many rows there are.
    """
    text = F.col(quoted(text_col))
    order = F.xxhash64(text)
    middle = F.greatest(F.floor(F.length(text) / 2) - chars // 2, F.lit(1)).cast("int")
    chosen = (labelled.where(F.col(quoted(lang_col)).isNotNull() & (F.length(text) > 0))
              .select(F.col(quoted(lang_col)).alias("lang"), F.pmod(order, F.lit(snippets)).alias("part"),
                      F.struct((F.length(text) < chars).alias("short"), order.alias("order"),
                               F.substring(text, middle, F.lit(chars)).alias("snippet")).alias("s"))
              .groupBy("lang", "part").agg(F.min("s").alias("s")).select("lang", "part", "s.snippet").collect())
    samples: dict[str, list[str]] = {}
    for row in sorted(chosen, key=lambda r: (r.lang, r.part)):
        samples.setdefault(row.lang, []).append(row.snippet)
    return {lang: PhraseParser(" ".join(parts).encode()) for lang, parts in samples.items()}


def identify_language(docs: DataFrame, parsers: dict[str, PhraseParser], text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs``, replacing columns so named.

    The whole text is parsed. ``score`` is by what share of the second-best
    language's phrases the best one needs fewer (1 if only one is known); equal
    counts go to the first language by name. A text that is null or has no letter
    gets ``und`` and 0, and so does every text if no language was learned.
    """
    docs = without(docs, "lang_pred", "score")
    prepare_workers(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(parsers)
    index = docs.columns.index(text_col)
    schema = T.StructType(docs.schema.fields + [T.StructField("lang_pred", T.StringType()),
                                                T.StructField("score", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = sorted(shared.value)
        for batch in batches:
            row = batch.column("row")
            columns = [row.field(i) for i in range(row.type.num_fields)]
            texts = columns[index]
            readable = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False)
            best, score = [], []
            for piece in pieces(texts, PIECE_BYTES):
                if not names:
                    best.append(np.zeros(piece.rows, dtype=np.int64))
                    score.append(np.zeros(piece.rows))
                    continue
                counts = np.stack([shared.value[n].phrases(piece) for n in names])
                ranked = np.sort(counts, axis=0)
                best.append(np.argmin(counts, axis=0))
                score.append(1 - ranked[0] / np.maximum(ranked[1], 1) if len(names) > 1 else np.ones(piece.rows))
            if not best:
                continue
            found = pa.array(names or [UNKNOWN], pa.string()).take(pa.array(np.concatenate(best)))
            columns += [pc.if_else(readable, found, UNKNOWN),
                        pc.if_else(readable, pa.array(np.concatenate(score)), 0.0)]
            yield pa.RecordBatch.from_arrays(
                columns, [row.type.field(i).name for i in range(row.type.num_fields)] + ["lang_pred", "score"])

    return docs.select(row_struct(docs).alias("row")).mapInArrow(run, schema)
