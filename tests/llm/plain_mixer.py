"""Pure-Python reference implementation of the context-mixing model, processing one bit at a time."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import batched

from tests.llm.brute_force import split_lowercase_words

# Fibonacci hashing multiplier: 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
QUANTIZATION_LEVELS = sorted(
    {
        sign * steps / 16
        for steps in (0, 5, 12, 19, 28, 39, 52, 67, 84, 103, 124)
        for sign in (-1, 1)
    }
)


class ReferenceMixer:
    def __init__(
        self,
        train_texts: list[str],
        orders: tuple[int, ...],
        table_bits: tuple[int, ...],
    ) -> None:
        self.orders = orders
        self.table_bits = table_bits
        self.counts = defaultdict(lambda: [0] * 16)
        for text in train_texts:
            for byte, slots in self.read(text):
                for slot in slots:
                    self.counts[slot][byte // 16] += 1
                    self.counts[slot + 1 + byte // 16][byte % 16] += 1

    def read(self, text: str) -> Iterator[tuple[int, list[int]]]:
        """Yield each byte with the hash table slot of each predictor."""
        history, word_hash, word_length = b"\n" * 8, 0, 0
        for byte in " ".join([*split_lowercase_words(text), "\n"]).encode():
            contexts = [
                *(int.from_bytes(history[-order:], "little") for order in self.orders),
                word_hash,
            ]
            offsets = (
                sum(2**bits for bits in self.table_bits[:i])
                for i in range(len(contexts))
            )
            hashes = (
                context * GOLDEN_RATIO_64 % 2**64 >> 64 - bits
                for context, bits in zip(contexts, self.table_bits)
            )
            yield byte, [offset + hashed for offset, hashed in zip(offsets, hashes)]
            history, term = history[1:] + bytes([byte]), 256 * (word_length + 1) + byte
            for _ in range(2):
                term = term * (GOLDEN_RATIO_64 >> 32) % 2**32
                term ^= term >> 15
            word_hash, word_length = (
                (0, 0)
                if byte in b" \n"
                else ((word_hash + term) % 2**32, word_length + 1)
            )

    def odds(self, slot: int, byte: int, bit: int, left_out: int = 0) -> float:
        """Return the log odds of the observed bit, quantized to multiples of 1/16."""
        counts, nibble = (
            (self.counts[slot], byte // 16)
            if bit < 4
            else (self.counts[slot + 1 + byte // 16], byte % 16)
        )
        shift = 3 - bit % 4
        n_same, n_flipped = (
            sum(counts[i] for i in range(16) if (i ^ nibble) >> shift == flip)
            for flip in (0, 1)
        )
        return (
            max(
                -127,
                min(
                    127,
                    round(16 * math.log((n_same - left_out + 0.4) / (n_flipped + 0.4))),
                ),
            )
            / 16
        )

    def cases(self, train_texts: list[str]) -> dict[tuple[int, int], Counter]:
        """Count each combination of the predictors' quantized leave-one-out log odds, grouped by (gate, bit)."""

        @cache
        def quantize_log_odds(slot: int, byte: int, bit: int) -> float:
            log_odds = self.odds(slot, byte, bit, left_out=1)
            return min(QUANTIZATION_LEVELS, key=lambda level: abs(level - log_odds))

        histograms = defaultdict(Counter)
        for text in train_texts:
            for byte, slots in self.read(text):
                gate = sum(sum(self.counts[slots[-1]]) > 4**power for power in range(7))
                for bit in range(8):
                    histograms[gate, bit][
                        tuple(quantize_log_odds(slot, byte, bit) for slot in slots)
                    ] += 1
        return histograms

    def score(self, text: str, initial_weights) -> float:
        """Return the log10 probability of the text."""
        weight_deltas, log_prob = Counter(), 0.0
        for batch in batched(self.read(text), 128):
            updates = Counter()
            for byte, slots in batch:
                gate = sum(
                    sum(self.counts[slots[-1]]) >= 4**power for power in range(7)
                )
                for bit in range(8):
                    inputs = {
                        (i, gate, bit): self.odds(slot, byte, bit)
                        for i, slot in enumerate(slots)
                    }
                    logit = sum(
                        (float(initial_weights[key]) + weight_deltas[key]) * log_odds
                        for key, log_odds in inputs.items()
                    )
                    bucket = min(int(abs(logit)), 7)
                    prob = 1 / (1 + math.exp(-(1 + weight_deltas[bucket]) * logit))
                    log_prob += math.log10(prob)
                    for key, log_odds in [*inputs.items(), (bucket, logit / 4)]:
                        updates[key] += 0.003 * (1 - prob) * log_odds
            weight_deltas.update(
                {key: max(-0.05, min(0.05, update)) for key, update in updates.items()}
            )
        return log_prob
