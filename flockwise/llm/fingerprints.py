"""Compact fingerprints for estimating document similarity without the original texts."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flockwise.llm.frames import annotate
from flockwise.llm.kernels.arrays import matrix_as_lists, text_blocks
from flockwise.llm.kernels.one_permutation import Fingerprinter


def add_fingerprints(
    docs: DataFrame,
    fingerprinter: Fingerprinter = Fingerprinter(),
    *,
    text: str = "text",
    into: str = "fingerprint",
) -> DataFrame:
    """Add the column ``into``: a one-permutation MinHash of ``text``, packed into an array of 64-bit words.

    Fingerprints are 128 bytes by default. Each shingle is hashed once regardless of the bin count, and no shuffle is
    needed. Texts with the same shingle set get the same fingerprint, ignoring whitespace and ASCII case.

    A text shorter than a shingle counts as a single shingle. Null, empty and blank texts share one fingerprint. Long
    texts are not truncated. Rows are processed independently, so duplicates are kept and empty input gives empty
    output. Other columns are preserved, except that an existing ``into`` column is overwritten.
    """

    def fingerprint(batches: Iterator[pa.Array]) -> Iterator[list]:
        return (
            [matrix_as_lists(fingerprinter.fingerprints(block))]
            for block in text_blocks(batches)
        )

    return annotate(docs, text, f"`{into}` array<bigint>", fingerprint)


def likeness(
    left: Column | str,
    right: Column | str,
    fingerprinter: Fingerprinter = Fingerprinter(),
) -> Column:
    """Estimate Jaccard similarity (0 to 1) from two fingerprints, or return null if either is null.

    The estimate corrects for random collisions between bins with few bits, so it is unbiased apart from being clamped
    at 0. With the default sizes, the standard error is at most about 0.035 for texts of a few hundred words.
    """
    bits = fingerprinter.bits
    collision_prob = 0.5**fingerprinter.bits
    bin_lsb_mask = int.from_bytes(
        sum(1 << shift for shift in range(0, 64, bits)).to_bytes(8), signed=True
    )

    def count_mismatched_bins(left_word: Column, right_word: Column) -> Column:
        shifted = (
            F.shiftrightunsigned(left_word.bitwiseXOR(right_word), shift)
            for shift in range(bits)
        )
        return F.bit_count(reduce(Column.bitwiseOR, shifted).bitwiseAND(bin_lsb_mask))

    n_mismatches = F.aggregate(
        F.zip_with(left, right, count_mismatched_bins),
        F.lit(0),
        lambda total, count: total + count,
    )
    estimate = 1 - n_mismatches / (fingerprinter.n_bins * (1 - collision_prob))
    return F.when(estimate < 0, 0.0).otherwise(estimate)


def fingerprint_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a lowercase hex string."""
    return F.lower(
        F.array_join(
            F.transform(fingerprint, lambda word: F.lpad(F.hex(word), 16, "0")), ""
        )
    )
