"""Publish city segments and their association rules as tables and CSV exports."""

from functools import partial

from pyspark.sql import DataFrame

from roadledger.functions.ratios import round_ratio
from roadledger.functions.sql import commas
from roadledger.operators.numbering import add_row_numbers
from roadledger.operators.rules import METRIC_FRACTIONS
from roadledger.plans.mining import tables
from roadledger.plans.mining.clusters import build_heatmap_table
from roadledger.session import run_in_parallel
from roadledger.sources.exports import write_export
from roadledger.sources.store import LOCK_WAIT_TIMEOUT, Store


def format_city_segments(cities: DataFrame) -> DataFrame:
    """Conform segmented profiles to the dashboard table's schema, rounding half up."""
    return tables.CITY_SEGMENTS.conform(cities)


def stored_rules(rules: DataFrame) -> DataFrame:
    """Format rules for storage, rounding each metric's exact fraction half up to four decimal places."""
    metric_exprs = (
        f"{round_ratio(*fraction, 4)} AS {metric}"
        for metric, fraction in METRIC_FRACTIONS.items()
    )
    return rules.selectExpr(
        f"* EXCEPT (rank_no, {commas(METRIC_FRACTIONS)})", *metric_exprs
    )


def publish(
    store: Store,
    cities: DataFrame,
    rules: DataFrame,
    scores: DataFrame | None = None,
    write_tables: bool = True,
) -> None:
    """Overwrite the previous results: both tables in a single commit, then the CSV files at their fixed paths.

    Args:
        cities: Profiles with a ``segment``. They are read three times, so they should already be materialized.
        rules: Ranked rules. Ids are assigned from 1, ordered by segment and rank.
        scores: The silhouette score for each k, if k was selected automatically.
        write_tables: If False, write only the CSV exports and leave the dashboard tables unchanged.
    """
    with store.run(LOCK_WAIT_TIMEOUT):
        rules_with_ids = add_row_numbers(rules, ["segment", "rank_no"], "rule_id")
        if write_tables:
            run_in_parallel(
                store.spark,
                lambda: store.replace(
                    tables.CITY_SEGMENTS, format_city_segments(cities)
                ),
                lambda: store.replace(
                    tables.SEGMENT_RULES, stored_rules(rules_with_ids)
                ),
            )
        # Commit even without table writes: this stops a run that lost its lock from overwriting the exports.
        store.commit()
        exports = {
            tables.CITY_EXPORT: cities,
            tables.RULE_EXPORT: rules_with_ids,
            tables.SEGMENT_PROFILES: build_heatmap_table(cities),
            tables.SILHOUETTES: (
                tables.SILHOUETTES.empty(store.spark) if scores is None else scores
            ),
        }
        run_in_parallel(
            store.spark,
            *(partial(write_export, store, table, df) for table, df in exports.items()),
        )
