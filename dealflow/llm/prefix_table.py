"""Linear-time byte-pair encoding (BPE) that avoids applying merges to the input text.

A sequence of pieces is the encoding of its text if and only if every adjacent pair is *compatible*: encoding the
pair on its own yields the same two pieces. Each prefix of a text therefore has exactly one possible last piece.
An Aho-Corasick automaton finds the pieces ending at each position, the one compatible with the preceding prefix's
last piece is stored in a table, and the token ids are recovered by backtracking through that table.
"""

import math
from array import array
from functools import cache, lru_cache
from itertools import pairwise

import ahocorasick

from dealflow.llm.piece_model import BYTE, NORMAL, SPACE_MARK, PieceModel

_PAIR_CACHE_SIZE = 2**18
# Sentinel last piece for a prefix that is empty or ends in an out-of-vocabulary character.
_NO_PIECE = ""

# Merge history of a piece. Each state is (first part, last part, cost of the next merge).
_History = list[tuple[str, str, float]]


class PrefixEncoder:
    """BPE encoder for text with unescaped spaces. It holds caches, so each task creates its own instance."""

    def __init__(self, model: PieceModel) -> None:
        entries = list(enumerate(zip(model.pieces, model.kinds, strict=True)))
        self._ids = {
            piece.replace(SPACE_MARK, " "): id_
            for id_, (piece, kind) in entries
            if kind == NORMAL
        }
        self._byte_ids = {
            int(piece[1:-1], 16): id_ for id_, (piece, kind) in entries if kind == BYTE
        }
        self._costs = {piece: -model.scores[id_] for piece, id_ in self._ids.items()}
        self._automaton = ahocorasick.Automaton()
        for piece in self._ids:
            self._automaton.add_word(piece, piece)
        self._automaton.make_automaton()
        self._history = cache(self._merge)
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)

    def encode(self, text: str) -> bytes:
        """Return the token ids as packed 32-bit integers. Out-of-vocabulary characters fall back to UTF-8 bytes."""
        is_compatible = self._compatible
        # Entry i is for the prefix ending at character i; the extra entry at index -1 is for the empty prefix.
        last_pieces = [_NO_PIECE] * (len(text) + 1)
        for end, piece in self._automaton.iter(text):
            if not last_pieces[end] and is_compatible(
                last_pieces[end - len(piece)], piece
            ):
                last_pieces[end] = piece

        ids, end = array("i"), len(text) - 1
        while end >= 0:
            if piece := last_pieces[end]:
                ids.append(self._ids[piece])
                end -= len(piece)
            else:
                ids.extend(
                    self._byte_ids[byte] for byte in reversed(text[end].encode())
                )
                end -= 1
        ids.reverse()
        return ids.tobytes()

    def _merge(self, piece: str) -> _History | None:
        """Return a piece's merge history (lowest cost first, then leftmost), or ``None`` if merges can't produce it."""
        parts, history = list(piece), []
        while len(parts) > 1:
            pairs = enumerate(pairwise(parts))
            cost, index = min(
                (self._costs.get(left + right, math.inf), index)
                for index, (left, right) in pairs
            )
            if cost == math.inf:
                return None
            history.append((parts[0], parts[-1], cost))
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return [*history, (piece, piece, math.inf)]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Replay the merges of two adjacent pieces and check that no merge across their boundary takes priority."""
        right_history = self._history(right)
        if right_history is None or left == _NO_PIECE:
            return right_history is not None
        left_states = iter(self._history(left))
        right_states = iter(right_history)
        (_, left_suffix, left_cost), (right_prefix, _, right_cost) = next(
            left_states
        ), next(right_states)
        while True:
            boundary_cost = self._costs.get(left_suffix + right_prefix, math.inf)
            if boundary_cost < left_cost and boundary_cost <= right_cost:
                return False
            if right_cost < left_cost:
                right_prefix, _, right_cost = next(right_states)
            elif left_cost < math.inf:
                _, left_suffix, left_cost = next(left_states)
            else:
                return True
