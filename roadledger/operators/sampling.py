"""Deterministic sampling that is independent of partitioning and task retries."""

from collections.abc import Sequence

import numpy as np

from roadledger.functions.sql import commas


def uniform_hash_expr(key_cols: Sequence[str], seed: int) -> str:
    """Return a SQL expression that hashes ``key_cols`` and ``seed`` to a uniform value in (0, 1].

    Tables that share a key can be sampled independently and still retain the same keys.
    """
    return f"((shiftrightunsigned(xxhash64({seed}L, {commas(key_cols)}), 11) + 1) / {2**53}D)"


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers, for pseudorandom draws within a task."""
    values = values.astype(np.uint64)
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return (values ^ (values >> 31)).view(np.int64)
