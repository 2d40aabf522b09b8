"""Field parsing for semicolon-delimited lines.

``from_csv`` is unsuitable for files with different column counts: it expects a fixed number of fields and treats any
other line as malformed.
"""

from roadledger.functions.sql import literal

# Matches a quoted field, or else anything up to the next delimiter. The quantifiers are possessive so that a
# field of any length is matched without recursion.
_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^;]*+);'

_FIELD_VALUE_SQL = """CASE
    WHEN field = '' OR field = '""' THEN NULL
    WHEN startswith(field, '"') AND endswith(field, '"') THEN replace(substring(field, 2, length(field) - 2), '""', '"')
    ELSE field
END"""


def split_fields(line: str) -> str:
    """Split a line on every ``;`` outside double quotes, returning an array in which empty fields are null.

    Enclosing quotes are stripped and doubled quotes inside them are unescaped. Backslash is not an escape character.
    """
    fields = f"""IF(contains({line}, '"'), regexp_extract_all({line} || ';', {literal(_FIELD_PATTERN)}), split({line}, ';'))"""
    return f"transform({fields}, field -> {_FIELD_VALUE_SQL})"
