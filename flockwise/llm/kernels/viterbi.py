"""Segment batches of words into vocabulary pieces with a vectorized NumPy Viterbi search."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from flockwise.kernels.ragged import concat_ranges, row_sums
from flockwise.llm.kernels.arrays import GOLDEN_GAMMA, mix64

INSIDE = -1

# SentencePiece scores an unknown character this much below its lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0
_FILTER_BITS = 22
# Number of substrings looked up per batch. Bounds memory for both large word counts and long words.
_LATTICE_CELLS = 1 << 19
_PAIR_CACHE_SIZE = 1_048_573


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


class Lattice:
    """Segmentation lattice that finds the best sequence of pieces for each word.

    ``pieces`` maps each id to its text, or to an empty string for ids that match no text. In a unigram model the
    best path maximizes the sum of ``scores``. In a BPE model the scores are merge priorities instead, and two
    pieces may only be adjacent if BPE would not merge across their boundary. Exactly one path satisfies this
    constraint, and it is the BPE segmentation.
    """

    def __init__(
        self,
        pieces: Sequence[str],
        scores: Sequence[float],
        unknown_id: int,
        is_bpe: bool,
    ) -> None:
        self.unknown_id = unknown_id
        self.no_piece = len(pieces)
        self.lengths = np.array([*map(len, pieces), 0])
        self.longest = int(self.lengths.max())
        self.powers = GOLDEN_GAMMA ** np.arange(self.longest + 1, dtype=np.uint64)
        chars = code_points("".join(pieces))
        offsets_from_end = np.repeat(self.lengths, self.lengths) - concat_ranges(
            1, self.lengths
        )
        self.hashes = row_sums(
            mix64(chars) * self.powers[offsets_from_end], self.lengths, np.uint64
        )

        ids = np.flatnonzero(self.lengths)
        self._ids = ids[np.argsort(self.hashes[ids])]
        self._keys = self.hashes[self._ids]
        self._may_be_key = np.zeros(1 << _FILTER_BITS, bool)
        self._may_be_key[self._keys >> (64 - _FILTER_BITS)] = True
        self._may_touch = np.zeros(1 << _FILTER_BITS, bool)
        self._may_touch[_pair_slots(chars)[offsets_from_end[:-1] > 0]] = True

        self.scores = np.where(self.lengths > 0, [*scores, 0.0], -np.inf)
        self._merges = _MergeOrder(pieces, self) if is_bpe else None
        self._path_scores = self.scores.copy()
        self._path_scores[unknown_id] = self.scores[ids].min() - _UNKNOWN_PENALTY

    def can_cut(self, chars: np.ndarray) -> np.ndarray:
        """Return a mask of word starts: characters that never follow the preceding character within a piece."""
        is_word_start = np.ones(len(chars), bool)
        is_word_start[1:] = ~self._may_touch[_pair_slots(chars)]
        return is_word_start

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Look up the piece id for each hash, returning ``no_piece`` where there is no match."""
        flat_hashes = hashes.ravel()
        ids = np.full(hashes.size, self.no_piece)
        candidates = np.flatnonzero(
            self._may_be_key[(flat_hashes >> (64 - _FILTER_BITS)).view(np.int64)]
        )
        positions = np.minimum(
            np.searchsorted(self._keys, flat_hashes[candidates]), len(self._keys) - 1
        )
        ids[candidates] = np.where(
            self._keys[positions] == flat_hashes[candidates],
            self._ids[positions],
            self.no_piece,
        )
        return ids.reshape(hashes.shape)

    def segment(
        self, chars: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Segment the given words and return the id of the piece ending at each character, or ``INSIDE``."""
        end_ids = np.full(len(chars), INSIDE, np.int32)
        for length in np.unique(lengths).tolist():
            group_starts = starts[lengths == length]
            batch_size = max(_LATTICE_CELLS // (length * min(length, self.longest)), 1)
            for offset in range(0, len(group_starts), batch_size):
                positions = (
                    group_starts[offset : offset + batch_size]
                    + np.arange(length)[:, None]
                )
                end_ids[positions] = self._trace(self._advance(chars[positions]))
        return end_ids

    def _advance(self, chars: np.ndarray) -> np.ndarray:
        """Run the Viterbi forward pass over equal-length words, one per column.

        Return the backpointers: the last piece of the best path to each position.
        """
        length, n_words = chars.shape
        window = min(length, self.longest)
        word_indices = np.arange(n_words)
        # The leading rows are padding for positions before the word, where no piece can start.
        best_scores = np.zeros((window + length, n_words))
        backpointers = np.full((window + length, n_words), self.unknown_id)
        block_size = max(_LATTICE_CELLS // (window * n_words), 1)
        for start in range(0, length, block_size):
            for pos, pieces in enumerate(
                self._pieces_ending(chars, start, min(start + block_size, length)),
                start,
            ):
                path_scores = (
                    best_scores[pos : pos + window] + self._path_scores[pieces]
                )
                if self._merges is not None:
                    matches = np.nonzero(pieces != self.no_piece)
                    path_scores[matches] += self._merges.penalties(
                        backpointers[pos : pos + window][matches], pieces[matches]
                    )
                best_idx = path_scores.argmax(axis=0), word_indices
                best_scores[pos + window], backpointers[pos + window] = (
                    path_scores[best_idx],
                    pieces[best_idx],
                )
        return backpointers[window:]

    def _pieces_ending(self, chars: np.ndarray, start: int, stop: int) -> np.ndarray:
        """Return the pieces ending at each position in ``[start, stop)`` of each word, longest first."""
        window = min(len(chars), self.longest)
        pieces = np.full((stop - start, window, chars.shape[1]), self.no_piece)
        hashes = char_hashes = mix64(chars[max(start - window + 1, 0) : stop])
        for size in range(1, min(window, len(char_hashes)) + 1):
            piece_ids = self.find(hashes[-len(pieces) :])
            pieces[-len(piece_ids) :, -size] = piece_ids
            hashes = hashes[:-1] * GOLDEN_GAMMA + char_hashes[size:]
        pieces[:, -1][pieces[:, -1] == self.no_piece] = self.unknown_id
        return pieces

    def _trace(self, backpointers: np.ndarray) -> np.ndarray:
        end_ids = np.full(backpointers.shape, INSIDE, np.int32)
        positions = np.full(backpointers.shape[1], len(backpointers) - 1)
        word_indices = np.arange(backpointers.shape[1])
        while len(word_indices):
            end_ids[positions, word_indices] = pieces = backpointers[
                positions, word_indices
            ]
            positions = positions - np.maximum(self.lengths[pieces], 1)
            positions, word_indices = (
                positions[positions >= 0],
                word_indices[positions >= 0],
            )
        return end_ids


class _MergeOrder:
    """BPE merge history of each piece: the score of every merge, and the first and last symbols before it."""

    def __init__(self, pieces: Sequence[str], lattice: Lattice) -> None:
        shape = len(pieces), lattice.longest
        self._lattice = lattice
        self._steps = np.full(shape, -np.inf)
        self._firsts, self._lasts = np.full((2, *shape), lattice.no_piece, np.int32)
        self._is_built = np.ones(len(pieces), bool)
        self._known = None
        piece_to_id = {
            piece: piece_id for piece_id, piece in enumerate(pieces) if piece
        }
        scores = dict(zip(pieces, lattice.scores.tolist()))
        for piece, piece_id in piece_to_id.items():
            symbols = list(piece)
            for step in range(len(piece)):
                self._firsts[piece_id, step] = piece_to_id.get(
                    symbols[0], lattice.no_piece
                )
                self._lasts[piece_id, step] = piece_to_id.get(
                    symbols[-1], lattice.no_piece
                )
                merge_scores = [
                    scores.get(left + right, -np.inf)
                    for left, right in zip(symbols, symbols[1:])
                ]
                if (best_score := max(merge_scores, default=-np.inf)) == -np.inf:
                    break
                self._steps[piece_id, step], pos = best_score, merge_scores.index(
                    best_score
                )
                symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
            self._is_built[piece_id] = len(symbols) == 1

    def penalties(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return 0 where ``right`` may follow ``left`` and ``-inf`` otherwise. Recent pairs are cached."""
        if self._known is None:
            self._known = np.full(_PAIR_CACHE_SIZE, -1)
        pair_keys = left * len(self._steps) + right
        entries = self._known[pair_keys % _PAIR_CACHE_SIZE]
        is_miss = entries >> 1 != pair_keys
        if is_miss.any():
            new_keys, inverse = np.unique(pair_keys[is_miss], return_inverse=True)
            self._known[new_keys % _PAIR_CACHE_SIZE] = new_entries = (
                2 * new_keys + self._stay_apart(*divmod(new_keys, len(self._steps)))
            )
            entries[is_miss] = new_entries[inverse]
        return np.where(entries & 1, 0.0, -np.inf)

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges and return a mask of the pairs where no cross-boundary merge takes priority."""
        lattice = self._lattice
        is_valid = self._is_built[right]
        active_pairs = np.arange(len(left))
        left_step, right_step = np.zeros((2, len(left)), np.int64)
        while len(active_pairs):
            left_idx = (left[active_pairs], left_step)
            right_idx = (right[active_pairs], right_step)
            left_symbol = self._lasts[left_idx]
            right_symbol = self._firsts[right_idx]
            merged_hashes = (
                lattice.hashes[left_symbol]
                * lattice.powers[lattice.lengths[right_symbol]]
                + lattice.hashes[right_symbol]
            )
            is_unknown = (left_symbol == lattice.no_piece) | (
                right_symbol == lattice.no_piece
            )
            cross_score = np.where(
                is_unknown, -np.inf, lattice.scores[lattice.find(merged_hashes)]
            )
            # Ties are broken in favor of the leftmost merge.
            left_score = self._steps[left_idx]
            right_score = self._steps[right_idx]
            merges_across = (cross_score > left_score) & (cross_score >= right_score)
            is_valid[active_pairs[merges_across]] = False
            is_active = ~merges_across & (np.maximum(left_score, right_score) > -np.inf)
            advance_left = left_score >= right_score
            left_step = (left_step + advance_left)[is_active]
            right_step = (right_step + ~advance_left)[is_active]
            active_pairs = active_pairs[is_active]
        return is_valid


def _pair_slots(chars: np.ndarray) -> np.ndarray:
    multiplier = np.uint32(GOLDEN_GAMMA >> 32)
    return (chars[:-1] * multiplier + chars[1:]) * multiplier >> (32 - _FILTER_BITS)
