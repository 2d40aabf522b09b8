"""Dictionary encoding of repetitive string columns, to reduce shuffle and broadcast size.

Parquet stores such a column in a few bits per row, but shuffles, sorts and broadcasts carry each row's full string.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import DataFrame

from roadledger.functions.sql import commas, literal
from roadledger.operators.frames import stack
from roadledger.operators.joins import (
    is_broadcastable,
    lookup_join,
    estimate_input_bytes,
)

CODE_BITS = 7
MAX_DICTIONARY_SIZE = 2**CODE_BITS - 1
COLUMNS_PER_LONG = 63 // CODE_BITS
MAX_VALUE_LENGTH = 200

# Approximate on-disk size of the sample used to find the most frequent values.
SAMPLE_BYTES = 2**18

_SEPARATOR = "\x1f"


@dataclass(frozen=True)
class Codebook:
    """Integer codes for the ``common`` values of string ``columns``. Encoding is a no-op if ``common`` is empty.

    All other values are kept as strings alongside the codes, so the choice of common values affects row size but never
    results. Encoded columns are never null, and are equal if and only if all the original columns are null-safe equal.
    """

    columns: tuple[str, ...]
    common: Mapping[str, Sequence[str]]

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> "Codebook":
        """Build a codebook from the most frequent values in a sample of ``df``, which should be cheap to scan.

        The codebook is empty if ``df`` is small enough to broadcast.
        """
        common = {}
        if not is_broadcastable(df):
            sample = df.select(*columns).sample(
                SAMPLE_BYTES / max(estimate_input_bytes(df), SAMPLE_BYTES), seed=0
            )
            unpivoted = stack(
                sample,
                (),
                ("name", "value"),
                ((literal(column), column) for column in columns),
            )
            encodable = unpivoted.filter(
                f"length(value) <= {MAX_VALUE_LENGTH} AND NOT contains(value, {literal(_SEPARATOR)})"
            )
            rank_expr = "row_number() OVER (PARTITION BY name ORDER BY count DESC, value) AS rank"
            ranked = (
                encodable.groupBy("name", "value")
                .count()
                .selectExpr("name", rank_expr, "value")
            )
            for name, _, value in sorted(
                ranked.filter(f"rank <= {MAX_DICTIONARY_SIZE}").collect()
            ):
                common.setdefault(name, []).append(value)
        return cls(tuple(columns), common)

    @property
    def coded_columns(self) -> list[str]:
        """The names of the columns that replace the string columns after encoding."""
        if not self.common:
            return list(self.columns)
        groups = batched(self.columns, COLUMNS_PER_LONG)
        return [
            f"_{part}_{group_no}"
            for group_no, _ in enumerate(groups)
            for part in ("codes", "texts")
        ]

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace the string columns with ``coded_columns``."""
        if not self.common:
            return df
        code_exprs = (
            f"coalesce(array_position({self._values(name)}, {name}), 0) AS _{name}_code"
            for name in self.columns
        )
        encoded_exprs = []
        for group_no, group in enumerate(batched(self.columns, COLUMNS_PER_LONG)):
            packed_codes = " | ".join(
                f"shiftleft(_{name}_code, {CODE_BITS * slot})"
                for slot, name in enumerate(group)
            )
            fallback_values = commas(
                f"IF(_{name}_code = 0, {name}, NULL)" for name in group
            )
            encoded_exprs.append(f"{packed_codes} AS _codes_{group_no}")
            encoded_exprs.append(
                f"IF(coalesce({fallback_values}) IS NULL, array(), array({fallback_values})) AS _texts_{group_no}"
            )
        passthrough_columns = (
            f"`{name}`" for name in df.columns if name not in self.columns
        )
        return df.selectExpr("*", *code_exprs).selectExpr(
            *passthrough_columns, *encoded_exprs
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Restore the original string columns, placing them last."""
        if not self.common:
            return df
        decoded_exprs = (f"{self.text(name)} AS {name}" for name in self.columns)
        return df.selectExpr(f"* EXCEPT ({commas(self.coded_columns)})", *decoded_exprs)

    def text(self, column: str, prefix: str = "") -> str:
        """Return a SQL expression that decodes ``column``, qualifying column references with ``prefix``."""
        if not self.common or column not in self.columns:
            return f"{prefix}{column}"
        group_no, slot = divmod(self.columns.index(column), COLUMNS_PER_LONG)
        code_expr = f"int(shiftright({prefix}_codes_{group_no}, {CODE_BITS * slot}) & {MAX_DICTIONARY_SIZE})"
        return f"coalesce(get({self._values(column)}, {code_expr} - 1), get({prefix}_texts_{group_no}, {slot}))"

    def _values(self, column: str) -> str:
        """Return a SQL array of the column's common values, built from a single literal to keep query plans small."""
        return f"split({literal(_SEPARATOR.join(self.common.get(column, ())))}, {literal(_SEPARATOR)})"


def dictionary_encoded_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str,
    string_columns: Sequence[str],
    *,
    spread_by: str,
) -> DataFrame:
    """Run a left ``lookup_join``, dictionary-encoding the ``string_columns`` of ``df`` if a shuffle is needed."""
    if is_broadcastable(lookup_df):
        return lookup_join(df, lookup_df, on, spread_by=spread_by)
    codebook = Codebook.of(df, string_columns)
    return codebook.decode(
        lookup_join(
            codebook.encode(df), lookup_df, on, spread_by=spread_by, keys_from=df
        )
    )
