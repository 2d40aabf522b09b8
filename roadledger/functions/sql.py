"""Helpers for building Spark SQL expression strings.

The tables here are wide, and building a ``Column`` tree costs several Py4J calls per node. A SQL string is
parsed in one call and produces the same plan.
"""

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# The dollar sign is escaped because Spark substitutes ${...} in SQL text before parsing it.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def literal(value: str | int | date | None) -> str:
    """Format a Python value as a safely escaped SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    return format(value, "d")


def is_in(expression: str, values: Iterable[str | int]) -> str:
    """Build an ``IN`` predicate, or ``false`` if ``values`` is empty."""
    in_list = commas(map(literal, values))
    return f"({expression} IN ({in_list}))" if in_list else "false"


def map_values(
    expression: str, mapping: Mapping[str, str | int], otherwise: str = "NULL"
) -> str:
    """Build a ``CASE`` that looks up ``expression`` in ``mapping``, falling back to the expression ``otherwise``."""
    branches = " ".join(
        f"WHEN {literal(key)} THEN {literal(value)}" for key, value in mapping.items()
    )
    return (
        f"CASE {expression} {branches} ELSE {otherwise} END" if branches else otherwise
    )


def all_not_null(columns: Iterable[str]) -> str:
    """Build a predicate that is true when all ``columns`` are non-null."""
    return f"({' AND '.join(f'{column} IS NOT NULL' for column in columns)})"


def commas(expressions: Iterable[str]) -> str:
    """Join expressions into a comma-separated list."""
    return ", ".join(expressions)


def alias_columns(**expressions: str) -> list[Column]:
    """Build columns for ``select`` or ``agg``, each aliased to its keyword name."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def sum_columns(columns: Iterable[str]) -> list[Column]:
    """Sum each column, keeping its original name."""
    return alias_columns(**{column: f"sum({column})" for column in columns})
