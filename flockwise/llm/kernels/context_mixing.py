"""A bitwise context-mixing model, based on Mahoney, "Adaptive weighing of context models", 2005.

Each predictor hashes its context (the last few bytes or the current word prefix) to a slot of 16 cells, one per value
of the next nibble. A slot's counts give the log odds of each of those four bits. A logistic mixer combines the
predictors, and an adaptive map calibrates its output. The mixer is reset to its trained weights for each text, and both
the mixer and the map are updated online while the text is processed.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import pairwise
from operator import iadd
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from flockwise.kernels.ragged import sizes_to_offsets, concat_ranges, row_sums
from flockwise.llm.kernels.arrays import GOLDEN_GAMMA, sliding_uint64_view
from flockwise.llm.kernels.words import SPACE, Words

SLOT_CELLS = 16
N_GATES = 8

_END_BYTE = ord("\n")
_PRIOR_COUNT = 0.4
# Fixed-point scale factor for log odds, which are stored as int8.
_ODDS_STEPS = 16
# A slot's confidence level is the number of these thresholds that its total count reaches.
_CONFIDENCE_THRESHOLDS = 4 ** np.arange(N_GATES - 1)
# Training bits are counted by the nearest of these log odds. Levels are densest where a change matters most.
_QUANTIZATION_LEVELS = np.array(
    [
        -124,
        -103,
        -84,
        -67,
        -52,
        -39,
        -28,
        -19,
        -12,
        -5,
        0,
        5,
        12,
        19,
        28,
        39,
        52,
        67,
        84,
        103,
        124,
    ]
)
_CONVERGENCE_TOLERANCE = 1e-4
_REGULARIZATION_STRENGTH = 20.0
_MAP_BUCKETS = 8
_MAX_STEP = 0.05
# Number of texts processed at once, chosen so that array operations are efficient but still fit in the CPU cache.
_LANES = 64


class ByteStream(NamedTuple):
    """Texts encoded as model input: each word is followed by one space, and each text by an end byte.

    ``stems`` holds, for each byte, a hash of the word prefix that precedes it.
    """

    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    stems: np.ndarray

    @classmethod
    def of(cls, words: Words) -> ByteStream:
        keep_mask = words.data != SPACE
        keep_mask[words.starts + words.lengths] = True
        sizes = row_sums(words.lengths + 1, words.per_text)
        # Separate texts with eight end bytes so that no context overlaps the previous text.
        data = np.insert(
            words.data[keep_mask], np.repeat(sizes_to_offsets(sizes), 8), _END_BYTE
        )
        return cls(
            data, sizes_to_offsets(sizes + 8)[:-1] + 8, sizes + 1, hash_prefixes(data)
        )

    def by_token(
        self, costs: np.ndarray, words: Words
    ) -> tuple[np.ndarray, np.ndarray]:
        """Aggregate per-byte ``costs`` into the cost of each word and of each end-of-text token."""
        cumulative = np.concatenate([[0], costs.cumsum(dtype=np.float64)])
        padding = np.repeat(8 * np.arange(1, len(self.sizes) + 1), words.per_text)
        offsets = sizes_to_offsets(words.lengths + 1)
        end_costs = costs[self.starts + self.sizes - 1].astype(np.float64)
        return (
            cumulative[offsets[1:] + padding] - cumulative[offsets[:-1] + padding],
            end_costs,
        )


def hash_prefixes(data: np.ndarray) -> np.ndarray:
    """Hash the word prefix before each byte by summing the hashes of its (position, byte) pairs."""
    word_starts = np.append(
        0, np.flatnonzero((data[:-1] == SPACE) | (data[:-1] == _END_BYTE)) + 1
    )
    # Processing cache-sized chunks is much faster than processing the whole array.
    chunk_starts = np.array_split(word_starts, len(word_starts) // 4_096 + 1)
    chunks = np.split(data, [starts[0] for starts in chunk_starts[1:]])
    return np.concatenate(
        [
            _hash_word_prefixes(chunk, starts - starts[0])
            for chunk, starts in zip(chunks, chunk_starts, strict=True)
        ]
    )


def _hash_word_prefixes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    lengths = np.diff(starts, append=len(data))
    terms = (
        np.arange(1, len(data) + 1, dtype=np.uint32)
        - starts.astype(np.uint32).repeat(lengths)
    ) << 8 | data
    for _ in range(2):
        terms *= np.uint32(GOLDEN_GAMMA >> 32)
        terms ^= terms >> 15
    prefix_sums = terms.cumsum(dtype=np.uint32) - terms
    return prefix_sums - prefix_sums[starts].repeat(lengths)


@dataclass(frozen=True)
class Contexts:
    """Predictor configuration: each predictor's context length in bytes and the log2 of its hash table's slot count.

    An additional predictor uses the current word prefix as its context and has ``2 ** word_bits`` slots.
    """

    orders: tuple[int, ...] = (2, 3, 5)
    slot_bits: tuple[int, ...] = (14, 16, 18)
    word_bits: int = 19

    def __post_init__(self) -> None:
        if len(self.orders) < 2 or list(self.orders) != sorted(
            set(self.orders) & set(range(1, 8))
        ):
            raise ValueError("give two or more rising orders from 1 to 7")
        if len(self.slot_bits) != len(self.orders) or not all(
            8 <= bits <= 22 for bits in self._all_bits
        ):
            raise ValueError("give each order a table of 8 to 22 bits")

    @property
    def n_predictors(self) -> int:
        return len(self._all_bits)

    @property
    def n_cells(self) -> int:
        # The low nibble uses one of the 16 slots that follow the high nibble's slot.
        return SLOT_CELLS * (sum(1 << bits for bits in self._all_bits) + SLOT_CELLS)

    def cells(self, windows: np.ndarray, prefix_hashes: np.ndarray) -> np.ndarray:
        """Return the cell indices for the last byte of each window, with shape (nibble, predictor, byte).

        A *window* is a uint64 with the current byte in the most significant position, above the seven preceding bytes.
        """
        byte = (windows >> 56).view(np.int64)
        history = windows << 8
        context_shifts, hash_shifts, table_offsets = self._layout
        slots = history >> context_shifts
        slots[-1] = prefix_hashes
        slots *= GOLDEN_GAMMA
        slots >>= hash_shifts
        slots += table_offsets
        cell_offsets = np.left_shift(slots, 4, out=slots).view(np.int64)
        cells = np.empty((2, *slots.shape), np.int64)
        np.add(cell_offsets, byte >> 4, out=cells[0])
        np.add(cell_offsets, byte + SLOT_CELLS, out=cells[1])
        return cells

    @property
    def _all_bits(self) -> tuple[int, ...]:
        return *self.slot_bits, self.word_bits

    @cached_property
    def _layout(self) -> np.ndarray:
        """Each predictor's context shift, hash shift and table offset in slots."""
        orders, bits = np.array([(*self.orders, 1), self._all_bits])
        return np.array(
            [64 - 8 * orders, 64 - bits, sizes_to_offsets(1 << bits)[:-1]], np.uint64
        )[:, :, None]

    def cells_of(self, stream: ByteStream) -> Iterator[np.ndarray]:
        """Yield the cell indices for every byte of ``stream``, in chunks that fit in the CPU cache."""
        windows = sliding_uint64_view(stream.data)
        prefix_hashes = stream.stems[7:]
        is_text = np.ones(len(windows), bool)
        is_text[0] = is_text[
            (stream.starts + stream.sizes)[:, None] - np.arange(1, 8)
        ] = False
        for chunk in (
            slice(start, start + 8_192) for start in range(0, len(windows), 8_192)
        ):
            yield self.cells(
                windows[chunk][is_text[chunk]], prefix_hashes[chunk][is_text[chunk]]
            )

    def count(self, stream: ByteStream, counts: np.ndarray) -> None:
        """Increment the cell ``counts`` in place for every byte of ``stream``."""
        for cells in self.cells_of(stream):
            np.add.at(counts, cells.ravel(), counts.dtype.type(1))


def predict_log_odds(
    counts: np.ndarray, left_out: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log odds of each cell's four bits, packed into a uint32, and each slot's confidence level.

    ``left_out=1`` gives leave-one-out estimates: each training byte is predicted as if it had not been counted.
    """
    slots = counts.reshape(-1, SLOT_CELLS)
    odds = np.empty((len(slots), SLOT_CELLS, 4), np.int8)
    for bit in range(4):
        bit_counts = slots.reshape(len(slots), 1 << bit, 2, 8 >> bit).sum(axis=3)
        ratios = (np.maximum(bit_counts - left_out, 0) + _PRIOR_COUNT) / (
            bit_counts[:, :, ::-1] + _PRIOR_COUNT
        )
        quantized = np.clip(np.rint(_ODDS_STEPS * np.log(ratios)), -127, 127)
        odds[:, :, bit] = np.repeat(
            quantized.reshape(len(slots), 2 << bit), 8 >> bit, axis=1
        )
    confidence = np.searchsorted(
        _CONFIDENCE_THRESHOLDS, slots.sum(axis=1) - left_out, side="right"
    ).astype(np.uint8)
    return odds.view(np.uint32).ravel(), confidence


@dataclass(frozen=True)
class ContextMixer:
    """Trained predictors and a logistic mixer that takes a gradient step after every ``step_bytes`` of a text.

    The mixer has one weight set per bit position and gate. The gate is the confidence level of the current word prefix
    and never depends on the byte being predicted.
    """

    contexts: Contexts
    odds: np.ndarray
    trust: np.ndarray
    first_weights: np.ndarray
    learning_rate: float = 0.003
    step_bytes: int = 128

    def bits(self, stream: ByteStream) -> np.ndarray:
        """Return the code length of each text in ``stream``, in bits."""
        costs = self.costs(stream)[concat_ranges(stream.starts, stream.sizes)]
        return row_sums(costs, stream.sizes, np.float64) / np.log(2)

    def costs(self, stream: ByteStream) -> np.ndarray:
        """Return the code length of each byte in ``stream``, in nats. Padding between texts has zero cost."""
        costs = np.zeros(len(stream.data) + 1, np.float32)
        initial_weights = self.first_weights[:, None]
        weights = initial_weights.repeat(_LANES, axis=1)
        gains = np.ones((_LANES, _MAP_BUCKETS), np.float32)
        data, prefix_hashes = (
            np.pad(values, (0, self.step_bytes))
            for values in (stream.data, stream.stems)
        )
        windows, prefix_hashes = (
            sliding_window_view(values, self.step_bytes)
            for values in (sliding_uint64_view(data), prefix_hashes)
        )
        for starts, ends, reset_lanes in self._steps(stream):
            weights[:, reset_lanes], gains[reset_lanes] = initial_weights, 1
            step_costs = self._mix_and_learn(
                *self._look_up(windows[starts - 7], prefix_hashes[starts]),
                weights,
                gains,
            )
            # A lane may read past the end of its text; those costs are discarded.
            positions = starts[:, None] + np.arange(self.step_bytes)
            costs[np.minimum(positions, ends[:, None], out=positions)] = step_costs
        costs[stream.starts + stream.sizes] = 0
        return costs[:-1]

    def _steps(
        self, stream: ByteStream
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield, per step, the active lanes' read offsets and text end offsets, and the lanes that start a new text.

        Texts are scheduled longest first on the next free lane, so that a long text does not stall the other lanes.
        """
        n_steps = -(-stream.sizes // self.step_bytes)
        loads = [(0, lane) for lane in range(_LANES)]
        start_steps, lanes = np.empty((2, len(n_steps)), np.int64)
        for text_id in np.argsort(-n_steps).tolist():
            start_steps[text_id], lanes[text_id] = load, lane = loads[0]
            heapq.heapreplace(loads, (load + int(n_steps[text_id]), lane))
        # Renumber lanes by descending load so that the active lanes always come first.
        lanes = np.argsort([lane for _, lane in sorted(loads, reverse=True)])[lanes]
        steps = concat_ranges(start_steps, n_steps)
        text_ids = np.repeat(np.arange(len(n_steps)), n_steps)
        order = np.lexsort((lanes[text_ids], steps))
        text_ids = text_ids[order]
        bytes_read = concat_ranges(0, n_steps)[order] * self.step_bytes
        starts = stream.starts[text_ids] + bytes_read
        ends = (stream.starts + stream.sizes)[text_ids]
        for low, high in pairwise(sizes_to_offsets(np.bincount(steps)).tolist()):
            yield starts[low:high], ends[low:high], np.flatnonzero(
                bytes_read[low:high] == 0
            )

    @cached_property
    def _first_buckets(self) -> np.ndarray:
        """Bucket offsets into one map copy per lane and bit, since additions to one accumulator cannot be pipelined."""
        return np.tile(
            _MAP_BUCKETS * np.arange(8 * _LANES, dtype=np.int16).reshape(_LANES, 8),
            self.step_bytes,
        )

    def _look_up(
        self, windows: np.ndarray, prefix_hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the observed bits' stored log odds, with shape (predictor, lane, byte, bit), and each byte's gate."""
        cells = self.contexts.cells(windows.ravel(), prefix_hashes.ravel())
        gates = self.trust.take(cells[0, -1] >> 4).reshape(windows.shape)
        return (
            _unpack_odds(self.odds.take(cells, mode="clip")).reshape(
                -1, *windows.shape, 8
            ),
            gates,
        )

    def _mix_and_learn(
        self,
        inputs: np.ndarray,
        gates: np.ndarray,
        weights: np.ndarray,
        gains: np.ndarray,
    ):
        """Return one step's byte costs in nats, and update the active lanes' ``weights`` and ``gains`` in place."""
        n_lanes = len(gates)
        lane = np.arange(len(gates))[:, None]
        weighted = weights.reshape(len(inputs), -1, 8).take(
            gates + N_GATES * lane, axis=1, mode="clip"
        )
        weighted *= inputs
        logits = reduce(iadd, weighted).reshape(n_lanes, -1)
        logits *= 1 / _ODDS_STEPS
        levels = np.abs(logits).astype(np.int16).clip(0, _MAP_BUCKETS - 1)
        buckets = (levels + self._first_buckets[:n_lanes]).astype(np.intp)
        error_odds = np.tile(-gains, 8).take(buckets, mode="clip")
        error_odds *= logits
        np.exp(error_odds.clip(-20, 20, out=error_odds), out=error_odds)
        inverse_probs = 1 + error_odds

        errors = np.divide(error_odds, inverse_probs, out=error_odds)
        errors *= self.learning_rate
        inputs *= errors.reshape(inputs.shape[1:])
        gate_one_hot = (
            gates[:, None, :] == np.arange(N_GATES, dtype=np.uint8)[:, None]
        ).astype(np.float32)
        weights[:, :n_lanes] += (gate_one_hot @ inputs / _ODDS_STEPS).clip(
            -_MAX_STEP, _MAX_STEP
        )
        gain_updates = np.zeros((n_lanes, 8, _MAP_BUCKETS), np.float32)
        # NumPy's fast path requires both operands to share the same dtype object, which an unpickled array does not.
        np.add.at(
            gain_updates.ravel(),
            buckets.ravel(),
            np.multiply(errors, logits, out=logits).ravel().view(gain_updates.dtype),
        )
        gains[:n_lanes] += (gain_updates.sum(axis=1) / 4).clip(-_MAX_STEP, _MAX_STEP)

        # Multiply a byte's eight terms to take only one logarithm. A product of four still fits in float32.
        pair_products = inverse_probs[:, 0::2] * inverse_probs[:, 1::2]
        nibble_products = (pair_products[:, 0::2] * pair_products[:, 1::2]).astype(
            np.float64
        )
        return np.log(nibble_products[:, 0::2] * nibble_products[:, 1::2])


def quantize_odds(odds: np.ndarray) -> np.ndarray:
    """Map packed ``odds`` to the indices of their nearest quantization levels, keeping the packed layout."""
    nearest = np.abs(
        np.arange(256, dtype=np.uint8).view(np.int8)[:, None] - _QUANTIZATION_LEVELS
    ).argmin(axis=1)
    return nearest.astype(np.uint8).take(odds.view(np.uint8)).view(np.uint32)


@dataclass(frozen=True)
class CaseEncoder:
    """Encodes the mixer's inputs for a bit as an integer *case*, so that a corpus can be reduced to counts per case.

    A case is a mixed-radix number. The first digit is the weight set, given by gate and bit position, and the others
    are the predictors' quantization levels. Cases that share their first two digits form a *section*.
    """

    contexts: Contexts

    @property
    def n_possible(self) -> int:
        return 8 * N_GATES * len(_QUANTIZATION_LEVELS) ** self.contexts.n_predictors

    def of(
        self, stream: ByteStream, levels: np.ndarray, confidence: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the case of every bit of ``stream`` in chunks, given cell ``levels`` and slot ``confidence``."""
        dtype = np.min_scalar_type(-self.n_possible)
        bits = np.arange(8, dtype=np.uint8).view(np.uint32)[:, None]
        for cells in self.contexts.cells_of(stream):
            # Pack the weight set indices of a nibble's four bits into one integer, matching the layout of the levels.
            weight_sets = (
                confidence.take(cells[0, -1] >> 4) * np.uint32(0x08080808) + bits
            )
            cases = weight_sets.view(np.uint8).astype(dtype)
            for digits in levels.take(cells, mode="clip").view(np.uint8).swapaxes(0, 1):
                cases *= len(_QUANTIZATION_LEVELS)
                cases += digits
            yield cases.ravel()

    def sections(self, cases: np.ndarray) -> np.ndarray:
        return cases // len(_QUANTIZATION_LEVELS) ** (self.contexts.n_predictors - 1)

    def measure(
        self, cases: np.ndarray, counts: np.ndarray, weights: np.ndarray
    ) -> tuple[int, np.ndarray]:
        """Return one section's weight set index and a flat array of its loss in nats, negative gradient and Hessian."""
        weight_sets, *digits = np.unravel_index(
            cases,
            (8 * N_GATES, *[len(_QUANTIZATION_LEVELS)] * self.contexts.n_predictors),
        )
        inputs = (_QUANTIZATION_LEVELS / _ODDS_STEPS).take(digits)
        losses = np.logaddexp(0, -weights[weight_sets[0]] @ inputs)
        errors = -np.expm1(-losses)
        neg_gradient = inputs @ (counts * errors)
        hessian = inputs * (counts * errors * (1 - errors)) @ inputs.T
        return int(weight_sets[0]), np.concatenate(
            [[(counts * losses).sum()], neg_gradient, hessian.ravel()]
        )


def fit_initial_weights(
    evaluate: Callable[[np.ndarray], Iterator[tuple]], n_predictors: int
) -> np.ndarray:
    """Fit the weights that minimize the code length of a corpus, with shape (predictor, gate, bit).

    ``evaluate`` yields :meth:`CaseEncoder.measure` for every section. Each weight set is a logistic regression solved
    by Newton's method, with L2 regularization toward uniform weights for sets with little data. A step that does not
    reduce the loss is halved.
    """
    weights = np.full((8 * N_GATES, n_predictors), 1 / n_predictors)
    steps = np.zeros_like(weights)
    best_losses = np.full((len(weights), 1), np.inf)
    while True:
        sums = np.zeros((len(weights), 1 + n_predictors + n_predictors**2))
        for weight_set, terms in evaluate(trial_weights := weights + steps):
            sums[weight_set] += terms
        losses, neg_gradients, hessians = np.split(sums, [1, 1 + n_predictors], axis=1)
        deviations = trial_weights - 1 / n_predictors
        losses += (
            _REGULARIZATION_STRENGTH / 2 * (deviations**2).sum(axis=1, keepdims=True)
        )
        hessians = hessians.reshape(
            -1, n_predictors, n_predictors
        ) + _REGULARIZATION_STRENGTH * np.eye(n_predictors)
        newton_steps = np.linalg.solve(
            hessians, (neg_gradients - _REGULARIZATION_STRENGTH * deviations)[..., None]
        )[..., 0]
        weights, steps = np.where(
            losses < best_losses, [trial_weights, newton_steps], [weights, steps / 2]
        )
        best_losses = np.minimum(losses, best_losses)
        if np.abs(steps).max() < _CONVERGENCE_TOLERANCE:
            return weights.T.reshape(n_predictors, N_GATES, 8).astype(np.float32)


def _unpack_odds(odds: np.ndarray) -> np.ndarray:
    """Unpack log odds of shape (nibble, predictor, byte) into floats ordered by predictor, byte and bit."""
    return np.stack(odds, axis=-1).view(np.int8).astype(np.float32)


@dataclass(frozen=True)
class WordPredictor:
    """Interpolates the mixer with an additional word-prefix predictor that uses exact counts.

    Its weight is ``share`` at the start of a token and is updated by Bayes' rule after every bit. Over a whole token
    this simplifies to ``(1 - share) * mixer + share * count / n_tokens``, so only whole words need to be looked up and
    their counts can stay in a table of any size.
    """

    share: float
    n_tokens: int

    @property
    def per_count(self) -> float:
        """The probability mass that each training occurrence adds to a token."""
        return self.share / max(self.n_tokens, 1)

    def refine(self, costs: np.ndarray, counts: np.ndarray | int) -> np.ndarray:
        """Return the interpolated token costs in nats, given the mixer's ``costs`` and the training ``counts``."""
        unseen_costs = costs - np.log1p(-self.per_count * self.n_tokens)
        with np.errstate(divide="ignore"):
            return -np.logaddexp(-unseen_costs, np.log(self.per_count * counts))
