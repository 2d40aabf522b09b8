"""Test dashboard cards with non-default filters and against the stored star schema."""

from datetime import date

import pytest

from roadledger.plans.dashboard import cards, segment_cards
from roadledger.plans.dashboard.cards import Filters
from roadledger.plans.mining.baskets import build_accident_baskets
from roadledger.plans.mining.profiles import city_profiles
from roadledger.plans.warehouse.queries import build_temp_warehouse
from roadledger.plans.warehouse.star import Period, SourceStar, StoredStar
from roadledger.session import run_in_parallel
from tests.compare import assert_tables_equal

FILTERS = {
    "none": Filters(),
    "one day": Filters(date(2025, 6, 30), date(2025, 6, 30)),
    "until, one state": Filters(end=date(2024, 3, 1), state="TZ"),
    "unknown state": Filters(start=date(1900, 1, 1), state="x' OR ''='"),
}


@pytest.fixture(scope="module")
def stored(unbroadcast, folders):
    """Return a stored star schema that is loaded and read with broadcast joins disabled."""
    return StoredStar(build_temp_warehouse(unbroadcast, folders["awkward"]))


@pytest.mark.parametrize("name", FILTERS)
def test_stored_star_refresh_matches_individual_cards_from_source(
    stored, awkward, name
):
    star, filters = SourceStar(awkward), FILTERS[name]
    kpis = (
        cards.compute_kpis(star, {name: filters}).drop("filter_name").first().asDict()
    )
    expected = {("kpi", metric): amount for metric, amount in kpis.items()}
    for row in cards.state_summary(star, filters).collect():
        expected |= {
            ("state_summary", f"{row.state}:{metric}"): row[metric] for metric in kpis
        }
    card_results = run_in_parallel(
        star.spark,
        *(
            cards.build_breakdown_card(star, card, filters).collect
            for card in cards.BREAKDOWNS
        ),
    )
    for card, rows in zip(cards.BREAKDOWNS, card_results, strict=True):
        expected |= {(card, str(row[0])): row[-1] for row in rows}
    assert {
        (card, label): amount
        for card, label, amount in cards.refresh(stored, filters).collect()
    } == expected
    assert (kpis["accidents"] == 0 and kpis["deaths"] is None) == (
        name == "unknown state"
    )


def test_mining_inputs_match_for_stored_and_source_stars(stored, awkward):
    stars = (stored, SourceStar(awkward))
    assert_tables_equal(*(city_profiles(star, 2024) for star in stars))
    assert_tables_equal(
        *(
            build_accident_baskets(star, Period()).selectExpr(
                "accident_id", "city", "sort_array(basket)"
            )
            for star in stars
        )
    )


def test_period_filter_prunes_year_partitions(stored, capsys):
    stored.facts(Period.of_year(2024)).explain("formatted")
    [partition_filters] = [
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("PartitionFilters")
    ]
    assert ">= 2024" in partition_filters and "<= 2024" in partition_filters


@pytest.mark.parametrize(
    "labels",
    [
        ["Único grupo"],
        ["Maior Letalidade", "Menor Letalidade"],
        [
            "Letalidade Mais Alta",
            *["Letalidade Intermediária"] * 2,
            "Letalidade Mais Baixa",
        ],
    ],
)
def test_segments_are_labelled_by_rank(spark, labels):
    metric_exprs = (
        f"CAST(1 / (id + 2) AS DECIMAL(8,4)) AS {metric}"
        for metric in segment_cards.RISK_METRICS
    )
    cities_df = spark.range(len(labels)).selectExpr("id AS segment", *metric_exprs)
    assert [
        row.label
        for row in sorted(segment_cards.compute_segment_sizes(cities_df).collect())
    ] == labels


def test_cards_sort_by_calendar_order_or_descending_amount(spark):
    expected = [
        ("month", "2", 1.0),
        ("month", "10", 9.0),
        ("top_roads", "30", 5.0),
        ("top_roads", "7", 1.0),
    ]
    expected += [
        ("top_roads", "10", 1.0),
        ("weather", "Sol", 2.0),
        ("weather", "Chuva", 1.0),
    ]
    df = spark.createDataFrame(
        sorted(expected), "card string, label string, amount double"
    )
    assert cards.sort_for_display(df).collect() == expected
