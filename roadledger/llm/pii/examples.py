"""Synthetic training sentences with PII and hard negatives, for users without annotated data.

Every value is randomly generated from a template; none is taken from a real person.
"""

import random
import re
import string
from collections.abc import Iterator
from typing import NamedTuple

from roadledger.llm.pii.features import iban_remainder
from roadledger.llm.pii.spans import Span, extract_digits, passes_luhn

# Character sets for template placeholders: {d4} expands to four random digits and {x8-12} to 8 to 12 hex digits.
ALPHABETS = {
    "d": string.digits,
    "n": "23456789",
    "x": "0123456789abcdef",
    "l": "eeettaaooiinnsshhrrdlcumwfgypb",
    "L": "EEETTAAOOIINNSSHHRRDLCUMWFGYPB",
    "U": string.ascii_uppercase + "234567",
    "a": string.ascii_letters + string.digits,
}


class ExampleTemplate(NamedTuple):
    """A template for one of ``lead_ins`` followed by one of ``values``, labelled ``kind`` (None for non-PII)."""

    kind: str | None
    lead_ins: str
    values: str


_USERNAME_TEMPLATES = "{l3-8}|{l3-6}.{l4-8}|{l4-7}{d2}"
_PHONE_TEMPLATES = "({n1}{d2}) {n1}{d2}-{d4}|{n1}{d2}-{d3}-{d4}|{n1}{d2}.{d3}.{d4}|0{n1} {d2} {d2} {d2} {d2}|(0{n1}{d1-2}) {d6-7}"
_BARE_NUMBER_TEMPLATES = "{d7-12}|0{n1}{d1-2} {d6-8}|0{n1}{d2}/{d7}|{n1}{d2} {d3} {d3}|{n1}{d2}-{d4}|{d9}|{d3} {d2} {d4}"
_CARD_TEMPLATES = "37{d13}|34{d2} {d6} {d5}|37{d2}-{d6}-{d5}|4{d12}|36{d12}|4{d3}.{d4}.{d4}.{d4}|4{d15}|5{n1}{d2} {d4} {d4} {d4}"
_IBAN_TEMPLATES = "DE{d20}|DE{d2} {d4} {d4} {d4} {d4} {d2}|FR{d25}|ES{d2} {d4} {d4} {d4} {d4} {d4}|GB{d2}{L4}{d14}"
_TOKEN_TEMPLATES = "{x16-24}|{x32}|{x40}|{x64}|{a20-48}"

# Alternatives are pipe-delimited. An empty lead-in produces a value with no context keyword.
EXAMPLE_TEMPLATES = (
    ExampleTemplate(
        "spelled_email",
        "||email: |write to |contact |Kontakt: |courriel : |correo ",
        "|".join(
            f"{username}{domain}"
            for username in _USERNAME_TEMPLATES.split("|")
            for domain in (
                " [at] {l5} [dot] com",
                "(at){l6}.org",
                " at {l5} dot net",
                " AT {l7} DOT de",
                " @ {l5}.fr",
            )
        ),
    ),
    ExampleTemplate(
        "spelled_email",
        "email: |e-mail |my email is ",
        "{l3-6}.{l4-8} at {l5-9}.com|{l4-7}{d2} at {l5-9}.org",
    ),
    ExampleTemplate(
        None,
        "||see the |it is ",
        "{l3-9} at {l5-9}.com|{l3-9} at www.{l5-9}.org|{l2-9} at {l2-9}.{l2-8}|{l5} at {d2}.{d2}",
    ),
    ExampleTemplate(
        "ipv6",
        "||client |login from |IP: |address ",
        "2001:{x3-4}:{x4}:{x1-4}:{x4}:{x4}:{x3}:{x4}|2{x3}:{x3-4}::{x1-4}",
    ),
    ExampleTemplate(
        None,
        "||at |time |client |ratio ",
        "{d2}:{d2}:{d2}|{d1}:{d2}:{d2}|{d1-2}:{d1}:{d1}|{d2}:{d2}:{d2}:{d3}|::1",
    ),
    ExampleTemplate(
        "other_card",
        "||card |card number: |paid with |Karte |carte |tarjeta ",
        _CARD_TEMPLATES,
    ),
    ExampleTemplate(None, "|||card |order |tracking ", _CARD_TEMPLATES),
    ExampleTemplate(
        None,
        "||ISBN |timestamp |serial |order #",
        "978{d10}|1{d12}|{d13-19}|19{d2} 19{d2} 20{d2} 20{d2}",
    ),
    ExampleTemplate(
        "local_phone", "||call |phone: |Tel. |fax |tél. : |llame al ", _PHONE_TEMPLATES
    ),
    ExampleTemplate(
        "local_phone",
        "call me on |phone: |Tel. |mobile |Telefon |appelez le |teléfono ",
        _BARE_NUMBER_TEMPLATES,
    ),
    ExampleTemplate(
        None,
        "||||order |invoice no. |SKU |ticket #|total: |Rechnung |commande |pedido |$",
        _BARE_NUMBER_TEMPLATES,
    ),
    ExampleTemplate(
        None, "part number |order |serial |ref ", "{n1}{d2}-{d3}-{d4}|{d3}-{d2}-{d4}"
    ),
    ExampleTemplate(
        None,
        "|||on |date: |from |pages |population ",
        "20{d2}-0{n1}-1{d1}|2{d1}.0{n1}.19{d2}|0{n1}/1{d1}/20{d2}|19{d2}-20{d2}|{n1}{d1}.{d3}.{d3}|{d2-4}.{d5-7}"
        "|{d2} {d2} {d3} {d2}|{d2-3}.{d2-3}.{d2-3}.{d2-3}|{d4}-{d4}|20{d2}-0{n1}-1{d1} {d2}:{d2}",
    ),
    ExampleTemplate(
        "national_id",
        "|SSN |SSN: |social security number |CPF ",
        "{d3}-{d2}-{d4}|{d3}.{d3}.{d3}-{d2}",
    ),
    ExampleTemplate(
        "national_id", "SSN |ssn: |social security no. |tax id ", "{d9}|{d3} {d2} {d4}"
    ),
    ExampleTemplate(
        "iban", "||IBAN |IBAN: |account |transfer to |Konto |cuenta ", _IBAN_TEMPLATES
    ),
    ExampleTemplate(
        None, "|||serial |tracking |account ", _IBAN_TEMPLATES + "|{L2}{d10-16}"
    ),
    ExampleTemplate(
        "secret",
        "|||key |token: ",
        "AKIA{U16}|ghp_{a36}|sk-{a32-48}|xoxb-{d11}-{a24}|AIza{a35}",
    ),
    ExampleTemplate(
        "secret",
        'password=|api_key = "|secret: |token=|API_KEY=|Authorization: Bearer |"client_secret": "',
        _TOKEN_TEMPLATES,
    ),
    ExampleTemplate(
        "secret",
        'password=|password: |pwd=|passphrase = "',
        "{L1}{l4-8}{d2-4}|{a8-14}{d1}|{l4-7}{d1-3}!{l2}",
    ),
    ExampleTemplate(
        None,
        "password: |key: |token = |secret: ",
        "{l6-10}|{L1}{l5-9}|********|<{l6-9}>|${L6-9}|{l4}.{l6}()",
    ),
    ExampleTemplate(
        None,
        "|||commit |sha256: |md5 |checksum = |build |/{l5}/|id=",
        _TOKEN_TEMPLATES + "|{x8}-{x4}-{x4}-{x4}-{x12}",
    ),
    ExampleTemplate(
        None,
        "||see |the key ",
        "{L16-30}|{l5}-{l7}-{l4}{d1}|{l6}_{l8}_v{d1}|{l4}/{l7}{d1}/{l6}|{L1}{l7}{L1}{l8}{d1-2}",
    ),
)


def generate_synthetic_examples(
    count: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield ``count`` synthetic sentences, each with its ground-truth PII spans."""
    rng = random.Random(seed)

    def render_template(pattern: str) -> str:
        def expand_placeholder(match: re.Match) -> str:
            size = rng.randint(int(match[2]), int(match[3] or match[2]))
            return "".join(rng.choices(ALPHABETS[match[1]], k=size))

        return re.sub(
            r"\{(\w)(\d+)(?:-(\d+))?\}",
            expand_placeholder,
            rng.choice(pattern.split("|")),
        )

    def generate_filler() -> str:
        return "".join(
            render_template("{l2-9} |{l2-9} |{l2-5} |{l2-9}, |{l2-9}. ")
            for _ in range(rng.randint(0, 8))
        )

    for i in range(count):
        template = EXAMPLE_TEMPLATES[i % len(EXAMPLE_TEMPLATES)]
        prefix = generate_filler() + render_template(template.lead_ins)
        value = render_template(template.values)
        while not _checksum_matches_label(template, value):
            value = render_template(template.values)
        text = (
            prefix
            + value
            + ('" ' if prefix.endswith('"') else render_template(" | | |. |, |\n"))
            + generate_filler()
        )
        yield text, (
            [Span(template.kind, len(prefix), len(prefix) + len(value))]
            if template.kind
            else []
        )


def _checksum_matches_label(template: ExampleTemplate, value: str) -> bool:
    """Check that card and IBAN checksums are valid for positive examples and invalid for negative ones."""
    if template.values.startswith(_CARD_TEMPLATES):
        return passes_luhn(extract_digits(value)) == bool(template.kind)
    if template.values.startswith(_IBAN_TEMPLATES):
        return (iban_remainder(value) == 1) == bool(template.kind)
    return True
