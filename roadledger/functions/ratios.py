"""Exact arithmetic on ratios of counts.

A support of exactly 5% must pass a 5% threshold, and two equal lifts must tie. Doubles guarantee neither, so these
expressions use 38-digit integers.
"""

from fractions import Fraction

# Long division in five steps of twelve digits distinguishes any two ratios whose denominators are below 10**26.
_DIVISION_STEPS = 5
_DIVISION_BASE = 10**12


def as_fraction(value: float | Fraction) -> Fraction:
    """Convert a threshold to an exact fraction: 0.05 becomes 1/20, not the nearest double."""
    return Fraction(str(value))


def exact_product(*factors: str | int) -> str:
    """Multiply integers as decimal(38,0), so the product can exceed the bigint range."""
    return f"({' * '.join(f'CAST({factor} AS DECIMAL(38,0))' for factor in factors)})"


def ratio_at_least(
    numerator: str, denominator: str, threshold: float | Fraction
) -> str:
    """Check whether ``numerator / denominator >= threshold``. The denominator must be positive."""
    bound = as_fraction(threshold)
    return f"({exact_product(numerator, bound.denominator)} >= {exact_product(denominator, bound.numerator)})"


def round_ratio(numerator: str, denominator: str, scale: int) -> str:
    """Round the ratio half away from zero to ``scale`` decimal places; return null if the denominator is 0."""
    dividend = f"abs({numerator})"
    divisor = f"nullif(abs({denominator}), 0)"
    unscaled_value = f"(({exact_product(dividend, 2 * 10**scale)} + {divisor}) DIV {exact_product(divisor, 2)})"
    sign = f"IF(({numerator} < 0) = ({denominator} < 0), 1, -1)"
    return f"({sign} * {unscaled_value} * {10**-scale:.{scale}f}BD)"


def ratio_sort_key(numerator: str, denominator: str) -> str:
    """Build a sort key of digit groups on which only equal ratios tie. The denominator must be positive."""
    divisor = exact_product(denominator)
    dividend = exact_product(numerator)
    digit_groups = []
    for _ in range(_DIVISION_STEPS + 1):
        digit_groups.append(f"{dividend} DIV {divisor}")
        dividend = exact_product(f"{dividend} % {divisor}", _DIVISION_BASE)
    return f"array({', '.join(digit_groups)})"
