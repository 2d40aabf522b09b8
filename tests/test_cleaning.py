"""Tests for parsing and cleaning raw file fields. The malformed values are synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from roadledger.functions import cleaning
from roadledger.functions.folding import folded
from roadledger.functions.sql import literal
from roadledger.plans.ingest.screening import (
    accepted_rows,
    clean_rows,
    normalize_labels,
    write_accepted_and_rejected,
)
from roadledger.plans.ingest.tables import ACCEPTED_ROWS, REJECTED_ROWS
from roadledger.sources.inputs import LABEL_FIXES, RAW_ACCIDENTS
from roadledger.sources.table import Table
from tests.compare import assert_tables_equal
from tests.made_up import make_file_row

TEXTS = Table("texts", {"text": "string"})

CASES = {
    cleaning.to_text: {
        "Sol": "Sol",
        "\t\xa0São José\N{IDEOGRAPHIC SPACE} ": "São José",
        "voilà": "voilà",
        "\N{ZERO WIDTH SPACE}a\x1f": "\N{ZERO WIDTH SPACE}a\x1f",
        "(NULL)": "(NULL)",
        **dict.fromkeys([None, "", cleaning.WHITESPACE, "(null)", " (null)\xa0"]),
    },
    cleaning.to_integer: {
        **{"7": 7, " +007\xa0": 7, "-32768": -32768, "32767": 32767, "0" * 30 + "1": 1},
        **dict.fromkeys(
            [
                None,
                "",
                " ",
                "-",
                "32768",
                "9" * 30,
                "2.0",
                "2,0",
                "1e1",
                "٢",
                "1\x00",
                "1 1",
            ]
        ),
    },
    cleaning.to_km: {
        **dict.fromkeys(["7", "7.0", "7,0", "+7.04999"], Decimal("7.0")),
        **{
            "10,25": Decimal("10.3"),
            "-0.05": Decimal("-0.1"),
            "99999.94": Decimal("99999.9"),
        },
        "0.04" + "9" * 50: Decimal(0),
        **dict.fromkeys(
            [None, "99999.95", "9" * 50, "1.204,5", ".5", "5.", "1e2", "NaN"]
        ),
    },
    cleaning.to_date: {
        **dict.fromkeys(["2024-02-29", " 29/02/2024\t", "29/02/24"], date(2024, 2, 29)),
        **{"01/01/99": date(2099, 1, 1), "0001-01-01": date(1, 1, 1)},
        **dict.fromkeys(
            [
                None,
                "29/02/23",
                "2024-2-9",
                "1/02/2024",
                "01/02/024",
                "20240229",
                "0000-01-01",
                "2024",
            ]
        ),
    },
    cleaning.to_time: {
        **{"00:00:00": "00:00:00", " 23:59:59\n": "23:59:59"},
        **dict.fromkeys(
            [None, "24:00:00", "7:00:00", "12:60:00", "12:00", "12:00:00.5"]
        ),
    },
    cleaning.to_pieces: {
        "Reta ;\xa0Curva;;Reta;reta": ["Reta", "Curva", "reta"],
        "(null);Reta": ["(null)", "Reta"],
        " Reta ": ["Reta"],
        **dict.fromkeys([None, "", " (null) ", " ; "], []),
    },
    cleaning.file_year: {
        **{"a2007.csv": 2007, "2007.csv_2011.csv": 2011, "12007.csv": 2007},
        **dict.fromkeys(
            ["007.csv", "2007.CSV", "2007.csv.gz", "2007.csv\n", "2007xcsv"]
        ),
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("parser", CASES)
def test_parser_accepts_only_valid_formats(spark, parser, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    df = TEXTS.of(session, ({"text": text} for text in CASES[parser])).repartition(1)
    assert dict(df.selectExpr("text", parser("text")).collect()) == CASES[parser]


def test_sql_literals_preserve_special_characters(spark):
    texts = ("it's", "back\\slash\\", "${spark.master}", "50%_\n", "\\u0041")
    assert tuple(spark.range(1).selectExpr(*map(literal, texts)).first()) == texts


def test_folding_normalizes_only_case_and_accents(spark):
    expected = {
        "São  JOÃO-d'Água": "sao  joao-d'agua",
        "A\N{COMBINING ACUTE ACCENT}": "a",
        "Øß": "øß",
        None: None,
    }
    df = TEXTS.of(spark, ({"text": text} for text in expected))
    assert dict(df.select("text", folded("text")).collect()) == expected


def test_duplicates_are_dropped_even_when_first_row_is_invalid(spark):
    rows = [
        make_file_row("a.csv", 1, "7", vehicles="many"),
        make_file_row("a.csv", 2, "7"),
        make_file_row("a.csv", 3, " 7"),
        make_file_row("a.csv", 4, None),
        make_file_row("a.csv", 5, ""),
        make_file_row("b.csv", 6, "7"),
    ]
    assert sorted(
        row.line_no for row in accepted_rows(RAW_ACCIDENTS.of(spark, rows)).collect()
    ) == [3, 4, 6]


def test_joined_label_fixes_match_inlined_fixes(awkward):
    cleaned_df = clean_rows(awkward.read(RAW_ACCIDENTS))
    fixes_df = awkward.read(LABEL_FIXES)
    assert_tables_equal(
        normalize_labels(cleaned_df, fixes_df, max_inline=1),
        normalize_labels(cleaned_df, fixes_df),
    )


def test_every_row_is_written_unchanged_to_exactly_one_output(awkward, store):
    raw_df = awkward.read(RAW_ACCIDENTS)
    write_accepted_and_rejected(raw_df, store)
    assert_tables_equal(
        store.read(ACCEPTED_ROWS).union(
            store.read(REJECTED_ROWS).select(*raw_df.columns)
        ),
        raw_df,
    )
