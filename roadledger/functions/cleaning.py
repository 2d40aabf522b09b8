"""Expressions that parse raw string fields into typed values.

Every function takes and returns SQL expression strings. Missing or malformed values yield null rather than an
error, whether or not the session runs in ANSI mode.

Some expressions deliberately repeat a subexpression. Spark's subexpression elimination then evaluates it once in a
separate method, which keeps the generated code for a whole row small enough for the JVM to compile.
"""

from roadledger.domain import NOT_INFORMED
from roadledger.functions.sql import literal

# The characters with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Sentinel for unknown values in the source files.
NULL_MARKER = "(null)"

# Date formats used over the years, as (regex, replacement) pairs that normalise to yyyy-mm-dd.
DATE_PATTERNS = {
    "iso": (r"(?!0000)(\d{4})-(\d\d)-(\d\d)", "$1-$2-$3"),
    "long": (r"(\d\d)/(\d\d)/(?!0000)(\d{4})", "$3-$2-$1"),
    "short": (r"(\d\d)/(\d\d)/(\d\d)", "20$3-$2-$1"),
}
TIME_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
INTEGER_PATTERN = r"[+-]?\d+"
DECIMAL_PATTERN = r"[+-]?\d+([.,]\d+)?"
FILE_YEAR_PATTERN = r"(\d{4})\.csv\z"


def _build_padded_pattern(pattern: str) -> str:
    return literal(rf"\A\p{{IsWhite_Space}}*+{pattern}\p{{IsWhite_Space}}*+\z")


def matches_pattern(text: str, pattern: str) -> str:
    """Check whether the text fully matches the regex ``pattern``, ignoring surrounding whitespace."""
    return f"({text} RLIKE {_build_padded_pattern(pattern)})"


def trim_whitespace(text: str) -> str:
    """Trim leading and trailing Unicode whitespace."""
    return f"btrim({text}, {literal(WHITESPACE)})"


def to_text(text: str) -> str:
    """Trim the text, returning null if the result is empty or the null marker."""
    # Fast path: nearly all values start and end with visible ASCII and can skip the expensive trim.
    last_byte = f"substring(binary({text}), -1)"
    value = f"IF({text} > '!' AND {text} < '~' AND {last_byte} > X'21' AND {last_byte} < X'7E', {text}, {trim_whitespace(text)})"
    return f"IF({value} = '' OR {value} = {literal(NULL_MARKER)}, NULL, {value})"


def trim_if_matches(text: str, pattern: str) -> str:
    """Return the trimmed text if it matches ``pattern``, otherwise null."""
    return f"IF({matches_pattern(text, pattern)}, {trim_whitespace(text)}, NULL)"


def to_integer(text: str) -> str:
    """Parse a signed integer in the smallint range, typed as int so that adding a few cannot overflow."""
    # Fast path: nearly all counts are a single digit, which the cast alone can validate.
    value = f"try_cast(IF(octet_length({text}) = 1, {text}, {trim_if_matches(text, INTEGER_PATTERN)}) AS INT)"
    return f"IF({value} >= -32768 AND {value} <= 32767, {value}, NULL)"


def to_km(text: str) -> str:
    """A number with a decimal point or comma, rounded half away from zero to decimal(6,1)."""
    return f"try_cast(replace({trim_if_matches(text, DECIMAL_PATTERN)}, ',', '.') AS DECIMAL(6,1))"


def to_date(text: str) -> str:
    """Parse a valid calendar date that matches any of ``DATE_PATTERNS``."""
    branches = " ".join(
        f"WHEN {matches_pattern(text, pattern)} THEN regexp_replace({text}, {_build_padded_pattern(pattern)}, {literal(replacement)})"
        for pattern, replacement in DATE_PATTERNS.values()
    )
    return f"try_cast(CASE {branches} END AS DATE)"


def to_time(text: str) -> str:
    """Parse an ``HH:mm:ss`` time of day. It stays a string because Spark cannot write its time type to Parquet."""
    return trim_if_matches(text, TIME_PATTERN)


def to_pieces(text: str) -> str:
    """Split on ``;`` into distinct, trimmed, non-empty items, preserving order. Missing input yields an empty array."""
    split_items = f"array_distinct(transform(split({text}, ';'), piece -> {trim_whitespace('piece')}))"
    items = f"IF(contains({text}, ';'), {split_items}, array(coalesce({to_text(text)}, '')))"
    return f"array_remove({items}, '')"


def file_year(file_name: str) -> str:
    """Extract the four-digit year before the ``.csv`` extension, or null if there is none."""
    return f"CAST(nullif(regexp_extract(right({file_name}, 8), {literal(FILE_YEAR_PATTERN)}), '') AS INT)"


def or_not_informed(label: str) -> str:
    """Replace a null or empty label with the ``NOT_INFORMED`` placeholder."""
    return f"IF({label} <> '', {label}, {literal(NOT_INFORMED)})"
