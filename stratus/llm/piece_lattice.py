"""Segment text into the pieces of an existing subword vocabulary.

An Aho-Corasick automaton over all pieces reads the text once. At every position
its output links name the pieces that end there, shortest last, and each relaxes
the value of that position from the value where the piece begins: by maximum for
the best segmentation, by sum for the probability of all segmentations together.

No piece of the vocabulary reaches over the start of a new word, so texts fall
into chunks (a run of spaces and what follows) that are segmented on their own,
each distinct chunk once and many side by side.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cached_property

import numpy as np

from stratus.llm.textscan import RollingHash, BYTE_CODES

MARK = "▁"
VOCABULARY = "piece_bpe_32k.model"


def vocabulary_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


class PieceLattice:
    """Pieces of a SentencePiece vocabulary with their scores.

    Characters that no piece holds are spelled in the vocabulary's byte pieces,
    ten below the worst score. The automaton is built once, where the lattice is
    sent to the workers from.
    """

    def __init__(self, pieces: dict[int, bytes], scores: np.ndarray, byte_ids: np.ndarray):
        self.pieces, self.scores, self.byte_ids = pieces, scores, byte_ids
        self.unknown = float(min(scores[i] for i in pieces)) - 10

    @classmethod
    def load(cls, path: str) -> PieceLattice:
        """Read a vocabulary with byte fallback from a ``.model`` file."""
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        special = {i for i in range(size) if model.is_byte(i) or model.is_control(i) or model.is_unknown(i)}
        byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], dtype=np.int32)
        return cls({i: model.id_to_piece(i).replace(MARK, " ").encode() for i in range(size) if i not in special},
                   np.array([model.get_score(i) for i in range(size)]), byte_ids)

    def with_scores(self, scores: np.ndarray) -> PieceLattice:
        scored = PieceLattice(self.pieces, scores, self.byte_ids)
        scored._automaton = self._automaton
        return scored

    def __getstate__(self) -> dict:
        return {k: getattr(self, k) for k in ("pieces", "scores", "byte_ids", "unknown", "_automaton")}

    @cached_property
    def _automaton(self) -> tuple[np.ndarray, ...]:
        used = np.unique(np.frombuffer(b"".join(self.pieces.values()), dtype=np.uint8))
        codes = np.zeros(256, dtype=np.int32)
        codes[used] = np.arange(1, len(used) + 1)
        children: list[dict[int, int]] = [{}]
        depth, piece_at = [0], [-1]
        for i, text in self.pieces.items():
            node = 0
            for byte in text:
                node_next = children[node].get(codes_byte := int(codes[byte]))
                if node_next is None:
                    node_next = len(children)
                    children[node][codes_byte] = node_next
                    children.append({})
                    depth.append(depth[node] + 1)
                    piece_at.append(-1)
                node = node_next
            piece_at[node] = i
        width = len(used) + 1
        go = np.zeros((len(children), width), dtype=np.int32)
        fail = np.zeros(len(children), dtype=np.int32)
        output = np.zeros(len(children), dtype=np.int32)  # nearest state, itself first, that ends a piece
        link = np.zeros(len(children), dtype=np.int32)    # next such state after it
        queue = [0]
        for node in queue:
            back = fail[node]
            if node:
                link[node] = output[back]
                output[node] = node if piece_at[node] >= 0 else output[back]
                inherited = go[back].copy()
            for code, child in children[node].items():
                fail[child] = go[back, code] if node else 0
                queue.append(child)
            if node:
                go[node] = inherited
            for code, child in children[node].items():
                go[node, code] = child
        # A state without children goes where the state after it would go.
        inner = np.array([bool(c) for c in children])
        inner[0] = True
        rows = np.cumsum(inner, dtype=np.int32) - 1
        for node in queue:
            if not inner[node]:
                rows[node] = rows[fail[node]]
        return (codes, go[inner].reshape(-1), rows * np.int32(width), output, link,
                np.array(depth, dtype=np.int32), np.array(piece_at, dtype=np.int32))

    @cached_property
    def _lonely(self) -> np.ndarray:
        """Bytes that stand in no piece, or only in the piece of that byte."""
        inside = np.zeros(256, dtype=bool)
        for text in self.pieces.values():
            if len(text) > 1:
                inside[list(text)] = True
        inside[128:] = True
        return ~inside

    def chunk_starts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Where chunks begin: no piece reaches over these places."""
        space = data == 32
        lonely = self._lonely[data]
        begins = space | lonely
        begins[1:] &= ~space[:-1] | lonely[1:]
        begins[1:] |= lonely[:-1]
        begins[bounds[:-1][bounds[:-1] < len(data)]] = True
        return np.flatnonzero(begins)

    def _relaxations(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> Iterator[tuple]:
        """Read spans (longest first) side by side. For each position yields
        which spans a piece ends in, its length and id; id -1 spells a character."""
        codes, go, rows, output, link, depth, piece_at = self._automaton
        coded = codes[data]
        follows = np.append((data[1:] & 0xC0) == 0x80, False)
        lead = np.maximum.accumulate(np.where((data & 0xC0) == 0x80, 0, np.arange(len(data))))
        active = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0), side="left")
        state = np.zeros(len(starts), dtype=np.int32)
        for step, n in enumerate(active):
            at = starts[:n] + step
            state[:n] = go[rows[state[:n]] + coded[at]]
            letter = at - np.maximum(lead[at], starts[:n]) + 1
            spelled = ~follows[at] | (step + 1 == sizes[:n])
            found = output[state[:n]]
            spans = np.flatnonzero(found)
            found = found[spans]
            while len(spans):
                length = depth[found]
                spelled[spans[length == letter[spans]]] = False
                yield step, spans, length, piece_at[found]
                found = link[found]
                more = found > 0
                spans, found = spans[more], found[more]
            spans = np.flatnonzero(spelled)
            if len(spans):
                yield step, spans, letter[spans], None

    def segment(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of the best segmentation of every span, back to back, and
        how many each has. Of equal scores the longest last piece wins."""
        order = np.argsort(starts - ends, kind="stable")
        starts, sizes = starts[order], (ends - starts)[order]
        base = np.cumsum(sizes + 1) - sizes - 1
        best = np.full(int((sizes + 1).sum()), -np.inf)
        best[base] = 0
        piece = np.zeros(len(best), dtype=np.int32)
        back = np.ones(len(best), dtype=np.int32)
        for step, spans, length, ids in self._relaxations(data, starts, sizes):
            here = base[spans] + step + 1
            value = best[here - length] + (self.unknown if ids is None else self.scores[ids])
            better = value > best[here]
            here, length = here[better], length[better]
            best[here] = value[better]
            if ids is not None:
                piece[here], back[here] = ids[better], length
                continue
            for k in range(int(length.max()) if len(length) else 0):  # one byte piece for each byte
                some = length > k
                at = here[some] - k
                piece[at] = self.byte_ids[data[starts[spans[better][some]] + step - k]]
                back[at] = 1
        left = sizes.copy()
        taken: list[tuple[np.ndarray, np.ndarray]] = []
        live = np.flatnonzero(left)
        while len(live):
            at = base[live] + left[live]
            taken.append((live, piece[at]))
            left[live] -= back[at]
            live = live[left[live] > 0]
        counts = np.zeros(len(sizes), dtype=np.int64)
        for spans, _ in taken:
            counts[spans] += 1
        place = np.empty(len(order), dtype=np.int64)
        place[order] = counts
        begin = (np.cumsum(place) - place)[order] + counts
        ids = np.empty(int(counts.sum()), dtype=np.int32)
        for nth, (spans, found) in enumerate(taken, 1):
            ids[begin[spans] - nth] = found
        return ids, place

    def _edges(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, base: np.ndarray) -> Iterator[tuple]:
        """The lattice in reading order: the places where pieces end (counted from
        ``base`` for each span), how far back they begin, the logarithms of their
        probabilities, their ids (none for spelled characters) and last bytes."""
        for step, spans, length, ids in self._relaxations(data, starts, sizes):
            last = starts[spans] + step
            if ids is None:
                gain = np.zeros(len(spans))
                for k in range(int(length.max())):
                    some = length > k
                    gain[some] += self.scores[self.byte_ids[data[last[some] - k]]]
            else:
                gain = self.scores[ids]
            yield base[spans] + step + 1, length, gain, ids, last

    def log_probability(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Natural logarithm of the summed probability of all segmentations of
        every span, by the forward recursion; scores are taken as logarithms."""
        order = np.argsort(starts - ends, kind="stable")
        starts, sizes = starts[order], (ends - starts)[order]
        base = np.cumsum(sizes + 1) - sizes - 1
        total = np.full(int((sizes + 1).sum()), -np.inf)
        total[base] = 0
        for here, length, gain, *_ in self._edges(data, starts, sizes, base):
            total[here] = np.logaddexp(total[here], total[here - length] + gain)
        out = np.empty(len(order))
        out[order] = total[base + sizes]
        return out

    def expected_pieces(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each piece is used in all spans together, on average over their
        segmentations by probability (forward and backward recursion)."""
        order = np.argsort(starts - ends, kind="stable")
        starts, sizes = starts[order], (ends - starts)[order]
        base = np.cumsum(sizes + 1) - sizes - 1
        before = np.full(int((sizes + 1).sum()), -np.inf)
        after = before.copy()
        before[base] = after[base + sizes] = 0
        edges = list(self._edges(data, starts, sizes, base))
        for here, length, gain, *_ in edges:
            before[here] = np.logaddexp(before[here], before[here - length] + gain)
        whole = np.repeat(before[base + sizes], sizes + 1)
        used = np.zeros(len(self.scores))
        for here, length, gain, ids, last in reversed(edges):
            onward = gain + after[here]
            after[here - length] = np.logaddexp(after[here - length], onward)
            share = np.exp(before[here - length] + onward - whole[here])
            if ids is not None:
                np.add.at(used, ids, share)
                continue
            for k in range(int(length.max())):
                some = length > k
                np.add.at(used, self.byte_ids[data[last[some] - k]], share[some])
        return used


def distinct_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of one span of each content, and which of them every span equals."""
    _, first, same = np.unique(RollingHash(BYTE_CODES[data]).spans(starts, ends),
                               return_index=True, return_inverse=True)
    return first, same
