"""A SentencePiece model as a weighted finite-state transducer from bytes to piece ids.

Three transducers are composed. The normaliser maps spaces to word boundary markers. The lexicon is
a trie of the pieces, with a fallback arc for each byte of an out-of-vocabulary character. The
grammar weights each piece given the previous one. Composing them with an input produces a lattice
whose shortest path in the tropical semiring is the encoding.

In a unigram model, a piece's weight is its negated score. BPE scores are merge ranks and are not
additive. However, BPE yields the unique sequence in which every adjacent pair, encoded in
isolation, produces the same two pieces. The BPE grammar therefore gives all other pairs infinite
weight, leaving a single path.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from orderlake.llm import arrays
from orderlake.llm.piece_model import WORD_BOUNDARY_MARKER, PieceType, PieceModel

LATTICE_BYTES = 1 << 17
# SentencePiece scores an unknown character this much below its lowest-scoring piece.
UNKNOWN_PENALTY = 10.0

_NONE = -1
_PAIR_SLOTS = 2_097_143


class _TransitionTable:
    """A sparse lookup table keyed by two small integers, such as a state and a symbol."""

    def __init__(self, transitions: dict[tuple[int, int], int]):
        self._index = pd.Index(
            [first << 32 | second for first, second in transitions], dtype="int64"
        )
        self._targets = np.array([*transitions.values(), _NONE])

    def follow(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self._targets[self._index.get_indexer(first << 32 | second)]


class MergeGrammar:
    """Adjacency constraints between BPE pieces. Arcs are computed lazily and cached."""

    def __init__(self, model: PieceModel):
        ids = {
            p.text: piece_id
            for piece_id, p in enumerate(model.pieces)
            if p.kind == PieceType.NORMAL
        }
        ranks = [-piece.score for piece in model.pieces]
        self._rank = np.array([*ranks, np.inf])
        self._merged = _TransitionTable(
            {
                (ids[text[:split]], ids[text[split:]]): piece_id
                for text, piece_id in ids.items()
                for split in range(1, len(text))
                if text[:split] in ids and text[split:] in ids
            }
        )
        # Record each piece's merge history as (leftmost part, rightmost part, next merge rank).
        steps, first_steps, unreachable = [], [], []
        for piece_id, piece in enumerate(model.pieces):
            first_steps.append(len(steps))
            parts = list(piece.text) if piece.kind == PieceType.NORMAL else []
            while merges := [
                (ranks[ids[left + right]], pos)
                for pos, (left, right) in enumerate(pairwise(parts))
                if left + right in ids
            ]:
                rank, pos = min(merges)
                steps.append((ids[parts[0]], ids[parts[-1]], rank))
                parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
            steps.append((piece_id, piece_id, np.inf))
            unreachable.append(len(parts) > 1)
        self.is_unreachable = np.array(unreachable)
        self._first_step = np.array(first_steps)
        self._leftmost, self._rightmost, self._next_rank = map(np.array, zip(*steps))
        self._known: np.ndarray | None = None

    def allows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of pieces can be adjacent in a BPE encoding."""
        if self._known is None:
            self._known = np.full(_PAIR_SLOTS, _NONE)
        pair_keys = left * len(self._rank) + right
        slots = pair_keys % _PAIR_SLOTS
        cached = self._known[slots]
        if len(misses := np.flatnonzero(cached >> 1 != pair_keys)):
            cached[misses] = pair_keys[misses] << 1 | self._stay_apart(
                left[misses], right[misses]
            )
            self._known[slots[misses]] = cached[misses]
        return (cached & 1).astype(bool)

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both merge histories in rank order, and return whether no merge crosses the pair.

        Rank ties go to the leftmost merge.
        """
        is_allowed = np.ones(len(left), bool)
        active_pairs = np.arange(len(left))
        left = self._first_step[left]
        right = self._first_step[right]
        while len(active_pairs):
            cross_rank = self._rank[
                self._merged.follow(self._rightmost[left], self._leftmost[right])
            ]
            left_rank = self._next_rank[left]
            right_rank = self._next_rank[right]
            merges_across = (cross_rank < left_rank) & (cross_rank <= right_rank)
            is_allowed[active_pairs[merges_across]] = False
            is_active = ~merges_across & (np.minimum(left_rank, right_rank) < np.inf)
            left = left + (left_rank <= right_rank)
            right = right + (left_rank > right_rank)
            active_pairs = active_pairs[is_active]
            left = left[is_active]
            right = right[is_active]
        return is_allowed


@dataclass(frozen=True)
class Transducer:
    """A compiled model. States are integers, and state 0 (the trie root) is a piece boundary."""

    lexicon: _TransitionTable
    piece_at_state: np.ndarray
    piece_of_byte: np.ndarray
    weights: np.ndarray
    grammar: MergeGrammar | None

    @classmethod
    def compile(cls, model: PieceModel) -> "Transducer":
        """Compose the normaliser with the lexicon, and compute the piece weights."""
        transitions = {}
        piece_at_state = [_NONE]
        piece_of_byte = np.zeros(256, int)

        def insert_path(state: int, symbols: bytes) -> int:
            for symbol in symbols:
                state = transitions.setdefault((state, symbol), len(piece_at_state))
                if state == len(piece_at_state):
                    piece_at_state.append(_NONE)
            return state

        for piece_id, piece in enumerate(model.pieces):
            if piece.kind == PieceType.BYTE:
                piece_of_byte[piece.surface[0]] = piece_id
            elif piece.kind == PieceType.NORMAL:
                state = 0
                for character in piece.text:
                    source, state = state, insert_path(state, character.encode())
                    if character == WORD_BOUNDARY_MARKER:
                        transitions[source, ord(" ")] = state
                piece_at_state[state] = piece_id

        if model.is_bpe:
            grammar = MergeGrammar(model)
            weights = np.where(grammar.is_unreachable, np.inf, 0.0)
        else:
            grammar = None
            weights = np.array([-piece.score for piece in model.pieces])
            is_char_start = np.arange(256) & 0xC0 != 0x80
            weights[piece_of_byte] = is_char_start * (weights.max() + UNKNOWN_PENALTY)
        return cls(
            _TransitionTable(transitions),
            np.array(piece_at_state),
            piece_of_byte,
            weights,
            grammar,
        )

    def transduce(self, inputs: pa.Array) -> pa.ListArray:
        """Return the piece ids on each input's shortest path, in time linear in input length."""
        slices = arrays.slice_by_bytes(inputs, LATTICE_BYTES)
        chunks = [self._transduce(inputs[rows]) for rows in slices]
        return pa.chunked_array(chunks, pa.list_(pa.int32())).combine_chunks()

    def _transduce(self, inputs: pa.Array) -> pa.ListArray:
        data, offsets = arrays.as_bytes(inputs)
        ends, pieces = self._shortest_path(*self._compose(data, offsets), len(data))
        return arrays.as_lists(
            pieces.astype(np.int32), np.searchsorted(ends, offsets, "right")
        )

    def _compose(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """Return each arc's start, end and piece id, walking the trie from all positions at once."""
        input_end = offsets[arrays.offsets_to_parent_indices(offsets) + 1]
        is_char_start = data & 0xC0 != 0x80
        start = end = np.flatnonzero(is_char_start)
        state = np.zeros_like(start)
        has_piece = np.zeros(len(data), bool)
        arcs = []
        while len(start):
            state = self.lexicon.follow(state, data[end])
            end = end + 1
            has_transition = state != _NONE
            accepting = np.flatnonzero(
                has_transition & (self.piece_at_state[state] != _NONE)
            )
            arcs.append(
                (
                    start[accepting],
                    end[accepting],
                    self.piece_at_state[state[accepting]],
                )
            )
            has_piece[start[accepting]] = True
            active = np.flatnonzero(has_transition & (end < input_end[start]))
            start = start[active]
            end = end[active]
            state = state[active]

        char_idx = np.cumsum(is_char_start) - 1
        fallback_idx = np.flatnonzero(~has_piece[is_char_start][char_idx])
        arcs.append(
            (fallback_idx, fallback_idx + 1, self.piece_of_byte[data[fallback_idx]])
        )
        return [np.concatenate(column) for column in zip(*arcs)]

    def _shortest_path(
        self, start: np.ndarray, end: np.ndarray, piece: np.ndarray, n_bytes: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the arc ends and piece ids on the shortest path. Ties go to the longer last piece.

        Every path passes through the positions that no arc spans. The segments between these
        boundaries are relaxed in parallel, left to right, with position 0 as their shared source.
        """
        span_deltas = np.bincount(start + 1, minlength=n_bytes + 1) - np.bincount(
            end, minlength=n_bytes + 1
        )
        is_boundary = np.cumsum(span_deltas) == 0
        positions = np.arange(n_bytes + 1)
        depth = (positions - np.maximum.accumulate(positions * is_boundary))[end - 1]
        order = np.argsort(
            depth.astype(np.min_scalar_type(depth.max(initial=0))), stable=True
        )
        source = np.where(is_boundary[start], 0, start)[order]
        end = end[order]
        piece = piece[order]

        distance = np.where(positions == 0, 0, np.inf)
        best_source = np.zeros_like(positions)
        best_piece = np.zeros_like(positions)
        for layer in arrays.find_runs(depth[order]):
            sources = source[layer]
            ends = end[layer]
            pieces = piece[layer]
            costs = distance[sources] + self.weights[pieces]
            if self.grammar:
                costs[
                    ~self.grammar.allows(best_piece[sources], pieces) & (sources > 0)
                ] = np.inf
            np.minimum.at(distance, ends, costs)
            best = np.flatnonzero(costs == distance[ends])
            best_source[ends[best]], best_piece[ends[best]] = (
                sources[best],
                pieces[best],
            )

        on_path = np.zeros(n_bytes + 1, bool)
        frontier = np.flatnonzero(is_boundary)
        while len(frontier := frontier[frontier > 0]):
            on_path[frontier] = True
            frontier = best_source[frontier]
        return np.flatnonzero(on_path), best_piece[on_path]
