"""Array arithmetic over the bytes of many texts at once.

Tasks receive texts in Arrow batches. The functions here look at the batch's
own buffers, in pieces of about a megabyte, and find words, hashes and sliding
minima for all texts of a piece together instead of looping over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute

#: Bytes of text handled together; a longer text forms a piece by itself.
PIECE_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values (the finalizer of the splitmix64 generator)."""
    z = x + np.uint64((seed * 0xD1342543DE82EF95 + 0x632BE59BD9B4E019) % (1 << 64))
    z ^= z >> np.uint64(30)
    z *= np.uint64(0xBF58476D1CE4E5B9)
    z ^= z >> np.uint64(27)
    z *= np.uint64(0x94D049BB133111EB)
    z ^= z >> np.uint64(31)
    return z


BYTE_CODES = mix(np.arange(256, dtype=np.uint64), 1)
_FOLDED_CODES = BYTE_CODES.copy()
_FOLDED_CODES[65:91] = BYTE_CODES[97:123]

_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, 1 << 16)
        steps = np.full(size, _ODD, dtype=np.uint64)
        steps[0] = 1
        _powers = np.multiply.accumulate(steps)
        steps[1:] = _ODD_INVERSE
        _inverses = np.multiply.accumulate(steps)
    return _powers[:n], _inverses[:n]


class RollingHash:
    """Rabin-Karp hashes of any spans of a sequence of 64-bit codes.

    The hash of a span is the polynomial of its codes modulo 2**64, so it
    depends on the span's codes only, not on where it stands.
    """

    def __init__(self, codes: np.ndarray):
        powers, self._inverse = _power_tables(len(codes) + 1)
        self._sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(codes * powers[: len(codes)], out=self._sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def windows(self, width: int) -> np.ndarray:
        """Hash of every span of ``width`` codes, by its start."""
        n = len(self._sums) - width
        if n <= 0:
            return np.zeros(0, dtype=np.uint64)
        return mix((self._sums[width:] - self._sums[:n]) * self._inverse[:n])


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of ``width`` neighbours, by the run's start."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


@dataclass
class Piece:
    """Some neighbouring texts of a batch: rows ``first`` to ``first + rows``.

    ``data`` holds their bytes back to back, ``bounds`` where each begins (and
    the last ends).
    """

    first: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1

    def text(self, row: int) -> bytes:
        return self.data[self.bounds[row]:self.bounds[row + 1]].tobytes()

    @cached_property
    def word_spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every word: a run of bytes other than ASCII white
        space, within one text."""
        solid = ~_SPACE[self.data]
        starts = solid.copy()
        starts[1:] &= ~solid[:-1]
        ends = solid.copy()
        ends[:-1] &= ~solid[1:]
        inner = self.bounds[(self.bounds > 0) & (self.bounds < len(self.data))]
        starts[inner] = solid[inner]
        ends[inner - 1] = solid[inner - 1]
        return np.flatnonzero(starts), np.flatnonzero(ends) + 1

    @cached_property
    def word_bounds(self) -> np.ndarray:
        """Index of each text's first word (and, last, the number of words)."""
        return np.searchsorted(self.word_spans[0], self.bounds)

    def word_hashes(self, fold_case: bool = False) -> np.ndarray:
        """A 64-bit hash per word; ``fold_case`` takes A-Z as a-z."""
        codes = (_FOLDED_CODES if fold_case else BYTE_CODES)[self.data]
        return RollingHash(codes).spans(*self.word_spans)

    def byte_codes(self) -> np.ndarray:
        return BYTE_CODES[self.data]


def pieces(texts: pa.Array, piece_bytes: int = PIECE_BYTES) -> Iterator[Piece]:
    """Cut a string or binary column into pieces; a null text is empty."""
    if len(texts) == 0:
        return
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(bounds, bounds[first] + piece_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield Piece(first, raw[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first])
        first = last


def anchored_windows(codes: np.ndarray, bounds: np.ndarray, width: int,
                     gram: int) -> dict[str, np.ndarray] | None:
    """Group the windows of ``width`` codes by a gram that equal windows share.

    Among the grams (``gram`` codes long) inside a window, the one with the
    least hash, leftmost on ties, is its anchor. Equal windows have equal
    anchors wherever they stand, so windows need comparing only where anchors
    agree. Neighbouring windows mostly share an anchor and form one group.

    Returns None without any window, else per group: ``gram`` (the anchor's
    hash), ``anchor`` (where it stands), ``row``, ``start`` (first window's offset
    within its text) and ``size``; and ``positions``, the start of every window,
    group after group.
    """
    lengths = np.diff(bounds)
    n = len(codes) - width + 1
    if n <= 0 or lengths.max() < width:
        return None
    grams = RollingHash(codes).windows(gram)
    keys = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    anchors = (sliding_minimum(keys, width - gram + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    inside = np.zeros(n + 1, dtype=np.int8)
    long_enough = lengths >= width
    inside[bounds[:-1][long_enough]] = 1
    np.add.at(inside, bounds[1:][long_enough] - width + 1, -1)
    positions = np.flatnonzero(np.cumsum(inside[:n]))
    anchors = anchors[positions]
    heads = np.flatnonzero(np.concatenate(([True], anchors[1:] != anchors[:-1])))
    first = positions[heads]
    rows = np.searchsorted(bounds, first, side="right") - 1
    return {"gram": grams[anchors[heads]], "anchor": anchors[heads], "row": rows, "start": first - bounds[rows],
            "size": np.diff(np.append(heads, len(positions))), "positions": positions}


def texts_from(lengths: np.ndarray, data: np.ndarray, nulls: pa.Array) -> pa.Array:
    """A string column from back-to-back UTF-8 bytes; null where ``nulls`` says."""
    offsets = np.zeros(len(lengths) + 1, dtype=np.int64)
    np.cumsum(lengths, out=offsets[1:])
    column = pa.LargeStringArray.from_buffers(
        len(lengths), pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data)))
    return pa.compute.if_else(nulls, pa.scalar(None, pa.large_string()), column).cast(pa.string())
