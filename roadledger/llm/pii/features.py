"""Format and context features used by the tree model to classify PII candidates."""

import ipaddress
import math
import re
from collections import Counter
from itertools import pairwise

from roadledger.llm.pii.spans import CANDIDATE_KINDS, Span, extract_digits, passes_luhn

CONTEXT_CHARACTERS = 40

# Context keywords for each kind of PII, in English, German, French and Spanish.
CONTEXT_PATTERNS = {
    "spelled_email": "e-?mail|write|contact|reach|schreib|kontakt|écri|courriel|correo|escrib",
    "ipv6": r"\bip|address|client|host|login|adresse|dirección",
    "other_card": "card|visa|amex|paid|payment|karte|carte|tarjeta",
    "local_phone": r"phone|\btel|\btél|call|mobil|\bcell|\bfax|\bdial|\bruf|handy|appel|llam|móvil",
    "national_id": r"\bssn|social security|tax id|taxpayer|\bcpf|national id",
    "iban": "iban|account|transfer|konto|compte|virement|cuenta",
    "secret": "pass|pwd|secret|token|key|bearer|credential|auth",
}

# Context keywords suggesting that a number or code is not PII.
NON_PII_CONTEXT_PATTERN = (
    r"order|invoice|isbn|\bsku|serial|tracking|part n|\bref|ticket|version|build|commit|\bsha|md5|checksum|hash|uuid|"
    r"total|price|population|timestamp|\bdate|pages|bestell|rechnung|commande|factur|pedido|[$€£]"
)

# Formats that indicate or rule out a kind of PII. Each pattern is matched at the start of the value.
FORMAT_PATTERNS = (
    r"(19|20)\d\d[./-]\d\d[./-]\d\d|\d\d[./-]\d\d[./-](19|20)\d\d\b",  # date
    r"((1[5-9]|20)\d\d[ /-]?)+$",  # years
    r"[1-9]\d{0,2}([ .]\d{3})+$|\d+\.\d+$",  # amount
    r"\(\d+\)",  # area code
    r"[2-9]\d\d([ .-])\d{3}\1\d{4}$",  # North American phone number
    r"0[1-9]",  # trunk prefix
    r"\d{3}-\d\d-\d{4}$|\d{3}\.\d{3}\.\d{3}-\d\d$",  # US SSN or Brazilian CPF
    r"3[04678]|4|5[1-5]|6011",  # payment card prefixes
    r"AKIA|ASIA|gh[pousr]_|sk[-_]|xox[abp]-|AIza|eyJ",  # well-known access key prefixes
    r"[0-9a-f]+$",  # hexadecimal
    r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-",  # UUID
    r".*[\[({](at|AT|@)",  # bracketed "at"
    r".*\b(dot|DOT)\b",  # spelled-out "dot"
    r".*\b(com|org|net|edu|gov|io|de|fr|es|uk|br)$",  # common top-level domain
)


def extract_features(text: str, span: Span) -> list[float]:
    """Return the feature vector for a candidate span."""
    value = text[span.start : span.end]
    before = text[max(span.start - CONTEXT_CHARACTERS, 0) : span.start].lower()
    after = text[span.end : span.end + CONTEXT_CHARACTERS].lower()
    return [
        *(span.kind == kind for kind in CANDIDATE_KINDS),
        *_extract_format_features(value),
        *_extract_context_features(span.kind, before, after),
    ]


def iban_remainder(value: str) -> int:
    """Return the IBAN mod-97 checksum, which is 1 for a valid IBAN."""
    characters = re.sub("[^0-9A-Z]", "", value)
    return (
        int(
            "".join(
                str(int(character, 36)) for character in characters[4:] + characters[:4]
            )
            or "0"
        )
        % 97
    )


def _extract_format_features(value: str) -> list[float]:
    digits = extract_digits(value)
    groups = re.findall(r"[^\W_]+", value) or [""]
    char_freqs = [count / len(value) for count in Counter(value).values()]
    return [
        len(value),
        len(digits),
        len(digits) / len(value),
        sum(map(str.isupper, value)) / len(value),
        sum(map(str.islower, value)) / len(value),
        len(groups),
        len(groups[0]),
        len(groups[-1]),
        -sum(freq * math.log2(freq) for freq in char_freqs),
        sum(left.isdigit() != right.isdigit() for left, right in pairwise(value))
        / len(value),
        len(digits) >= 13 and passes_luhn(digits),
        value[:2].isupper() and iban_remainder(value) == 1,
        _is_ipv6(value),
        *(re.match(pattern, value) is not None for pattern in FORMAT_PATTERNS),
    ]


def _extract_context_features(kind: str, before: str, after: str) -> list[float]:
    def get_distance_before(pattern: str) -> int:
        return min(
            (len(before) - match.end() for match in re.finditer(pattern, before)),
            default=CONTEXT_CHARACTERS,
        )

    def get_distance_after(pattern: str) -> int:
        return (
            match.start()
            if (match := re.search(pattern, after))
            else CONTEXT_CHARACTERS
        )

    return [
        get_distance_before(CONTEXT_PATTERNS[kind]),
        get_distance_after(CONTEXT_PATTERNS[kind]),
        get_distance_before(NON_PII_CONTEXT_PATTERN),
        get_distance_after(NON_PII_CONTEXT_PATTERN),
        before.rstrip(" \"'").endswith(("=", ":")),
        before.endswith(("/", "#", ".", "-")),
        before.rstrip(" .,-/")[-1:].isdigit(),
        after.lstrip(" .,-/:")[:1].isdigit(),
    ]


def _is_ipv6(value: str) -> bool:
    try:
        return ":" in value and not ipaddress.IPv6Address(value).is_loopback
    except ValueError:
        return False
