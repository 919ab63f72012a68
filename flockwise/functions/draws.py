"""Deterministic pseudorandom values derived from a seed and a row key.

``rand(seed)`` depends on partitioning, and a retried task may read its rows in a different order.
Hashing the key gives each row the same value on every run.
"""

from __future__ import annotations

import zlib

from flockwise.functions.numeric import literal

DEFAULT_SEED = 42


def uniform(seed: int, salt: str, *key_cols: str) -> str:
    """Return a uniform value in [0, 1). Different seeds, salts or keys give independent values."""
    hash_expr = (
        f"xxhash64({int(seed)}L, {zlib.crc32(salt.encode())}L, {', '.join(key_cols)})"
    )
    return f"(shiftrightunsigned({hash_expr}, 11) * {literal(2.0**-53)})"


def random_label(k: int, seed: int, *key_cols: str) -> str:
    """Return a label sampled uniformly from 1 to ``k``."""
    return f"(int(floor({uniform(seed, 'label', *key_cols)} * {int(k)})) + 1)"
