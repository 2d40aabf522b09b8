"""PII span detection: fixed rules for definite matches and high-recall patterns for candidates."""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple


class Span(NamedTuple):
    """A text range in code point offsets, with an exclusive end."""

    kind: str
    start: int
    end: int


class SpanFinder(NamedTuple):
    """Finds the spans of one ``kind`` in time linear in the length of the text.

    Attributes:
        trigger: An RE2 prefilter used to skip most texts. It must match every text that contains such a span.
        pattern: The regex whose leftmost, non-overlapping matches are checked. The span is the ``value`` group if the
            pattern defines one, otherwise the whole match.
        accepts: The validator for each match. A rejected match is dropped, and no part of it is rescanned.
    """

    kind: str
    trigger: str
    pattern: str
    accepts: Callable[[str], bool] = bool

    def find(self, text: str) -> Iterator[Span]:
        """Yield the accepted spans in order of position."""
        for match in re.finditer(self.pattern, text):
            start, end = match.span("value" if "value" in match.re.groupindex else 0)
            if start >= 0 and self.accepts(text[start:end]):
                yield Span(self.kind, start, end)


def extract_digits(value: str) -> str:
    """Return the ASCII digits of ``value``."""
    return re.sub("[^0-9]", "", value)


def passes_luhn(digits: str) -> bool:
    """Return whether ``digits`` passes the Luhn checksum used by payment cards."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_ip(value: str) -> bool:
    return all(
        len(digits := octet.lstrip("0")) <= 3 and int(digits or "0") <= 255
        for octet in value.split(".")
    )


def _is_card(value: str) -> bool:
    return 16 <= len(digits := extract_digits(value)) <= 19 and passes_luhn(digits)


def _make_digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[str], bool]:
    return lambda value: min_digits <= len(extract_digits(value)) <= max_digits


# These spans are always treated as PII. The email pattern's second branch consumes runs that do not start an address,
# which the regex engine would otherwise retry from every character.
BASE_FINDERS = (
    SpanFinder(
        "email",
        "@",
        r"(?P<value>[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)|[A-Za-z0-9._%+-]++",
    ),
    SpanFinder(
        "ip",
        r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ip,
    ),
    SpanFinder("card", "[0-9]([ -]?[0-9]){15}", "[0-9](?:[ -]?[0-9])++", _is_card),
    SpanFinder(
        "phone",
        r"\+[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _make_digit_count_validator(8, 15),
    ),
)

_AT_PATTERN = r"(?: ?[\[({](?:at|AT|@)[\])}] ?| (?:at|AT|@) )"
_DOT_PATTERN = r"(?: ?[\[({](?:dot|DOT|\.)[\])}] ?| (?:dot|DOT) |\.)"
_NON_WORD_PATTERN = "[A-Za-z][0-9]|[0-9][A-Za-z]|[A-Z]{16}"
_SECRET_NAME_PATTERN = (
    "(?i:pass(?:word|wd|phrase)?|pwd|secret|token|key)[\"']? ?[:=] ?[\"']?"
)

# These only generate candidates. They overlap and match many false positives, such as dates and order numbers.
CANDIDATE_FINDERS = (
    SpanFinder(
        "spelled_email",
        rf"{_AT_PATTERN}[A-Za-z0-9-]+{_DOT_PATTERN}[A-Za-z0-9]",
        rf"(?<![\w.%+-])(?:[\w%+-]{{1,40}}+{_DOT_PATTERN}){{0,2}}[\w%+-]{{1,40}}+{_AT_PATTERN}"
        rf"[A-Za-z0-9-]{{1,63}}+(?:{_DOT_PATTERN}[A-Za-z0-9-]{{1,63}}+){{1,4}}",
    ),
    SpanFinder(
        "ipv6",
        ":[0-9A-Fa-f]{0,4}:",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
    ),
    SpanFinder("other_card", "[0-9]([ -]?[0-9]){12}", r"(?<!\w)[0-9]{13,19}(?!\w)"),
    SpanFinder(
        "other_card",
        "[0-9]([ .-]?[0-9]){12}",
        r"(?<!\w)[0-9]{4}([ .-])(?:[0-9]{6}|[0-9]{4}\1[0-9]{4})\1[0-9]{4,5}\b",
    ),
    SpanFinder(
        "local_phone",
        "[0-9]([ ()./-]{0,2}[0-9]){6}",
        r"(?<!\w)(?:\([0-9]{2,5}\) ?)?[0-9]{2,12}+(?:[ ./-][0-9]{2,8}+){0,4}(?!\w)",
        _make_digit_count_validator(7, 12),
    ),
    SpanFinder(
        "national_id",
        "[0-9]([ .-]?[0-9]){8}",
        r"(?<!\w)(?:[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}|[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2})(?!\w)",
    ),
    SpanFinder(
        "iban",
        "[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b",
    ),
    SpanFinder(
        "secret",
        _NON_WORD_PATTERN,
        r"(?<![\w+/-])[A-Za-z0-9_+/-]{16,200}+={0,2}(?![\w+/-])",
        lambda value: re.search(_NON_WORD_PATTERN, value) is not None,
    ),
    SpanFinder(
        "secret",
        _SECRET_NAME_PATTERN,
        rf"{_SECRET_NAME_PATTERN}(?P<value>[^\s\"',;]{{6,200}})",
    ),
)

BASE_KINDS = tuple(finder.kind for finder in BASE_FINDERS)
CANDIDATE_KINDS = tuple(dict.fromkeys(finder.kind for finder in CANDIDATE_FINDERS))
