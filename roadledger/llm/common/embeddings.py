"""SQL expressions for embedding vectors."""

from roadledger.functions.sql import commas


def is_finite(vector: str) -> str:
    """Build a predicate that ``vector`` is non-null and has no null, infinite or NaN element. Never yields null."""
    non_finite_literals = commas(
        f"double('{name}')" for name in ("NaN", "Infinity", "-Infinity")
    )
    return f"coalesce(NOT arrays_overlap(CAST({vector} AS ARRAY<DOUBLE>), array({non_finite_literals})), false)"


def is_finite_nonzero(vector: str) -> str:
    """Build a predicate that ``vector`` is finite and nonzero, as cosine similarity requires. Never yields null."""
    return f"({is_finite(vector)} AND coalesce(array_min({vector}) < 0 OR array_max({vector}) > 0, false))"


def to_fixed_point(vector: str, scale: int) -> str:
    """Multiply each element of a finite ``vector`` by ``scale``, rounding down and clamping to the range of a long."""
    return f"transform({vector}, component -> floor({scale} * double(component)))"
