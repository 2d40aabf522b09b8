"""Test physical plan properties that affect performance on large tables."""

import re

import pytest

from roadledger.plans.dashboard import queries as dashboard
from roadledger.plans.dictionary import queries as dictionary
from roadledger.plans.ingest import queries as ingest
from roadledger.plans.mining import queries as mining
from roadledger.plans.quality import queries as quality
from roadledger.plans.warehouse.extract import extract_incremental


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_card_query_prunes_columns_and_pushes_down_date_filter(spark, folders, plan_of):
    plan = plan_of(dashboard.top_causes(spark, folders["given"]))
    assert re.findall(r"ReadSchema: (.*)", plan) == [
        "struct<accident_date:date,cause:string>"
    ]
    assert "GreaterThanOrEqual(accident_date,2024-01-01)" in plan


def test_watermark_filter_is_pushed_down_to_child_table_scans(awkward, plan_of):
    extract = extract_incremental(awkward, 500)
    for df in (extract.accidents, extract.victims, extract.layouts):
        assert "GreaterThan(accident_id,500)" in plan_of(df)


@pytest.mark.parametrize(
    "query",
    [
        ingest.clean_raw_rows,
        ingest.scan_csv_by_header,
        quality.check_foreign_keys,
        dashboard.kpi_totals,
        dashboard.state_summary,
        mining.city_risk_profile,
        mining.build_baskets,
        dictionary.lineage_listing,
    ],
)
def test_plan_has_no_large_broadcasts_cross_joins_or_python_udfs(
    unbroadcast, folders, plan_of, query
):
    plan_tree = plan_of(query(unbroadcast, folders["given"])).partition("\n\n")[0]
    assert not re.search("Cartesian|NestedLoop|Python", plan_tree)
    # Only a join's bounded list of hot keys is broadcast. It is not file-backed, so it appears as an ExistingRDD.
    assert all(
        "ExistingRDD" in child_node
        for child_node in re.findall(
            r"BroadcastExchange.*\n(?:.*Filter.*\n)?(.*)", plan_tree
        )
    )
