"""Streaming version of the incremental warehouse load."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from roadledger.domain import LABEL_COLUMNS
from roadledger.functions.sql import literal
from roadledger.operators.coding import Codebook
from roadledger.operators.joins import lookup_join, build_range_predicate
from roadledger.plans.warehouse import corporate, loads
from roadledger.plans.warehouse.extract import extract_incremental
from roadledger.plans.warehouse.lineage import record_lineage
from roadledger.plans.warehouse.mart import load_star_increment
from roadledger.plans.warehouse.tables import CORPORATE, OCCURRENCES, QUARANTINE, STAR
from roadledger.session import run_in_parallel
from roadledger.sources.scratch import materialize
from roadledger.sources.store import Store
from roadledger.sources.table import TableSource
from roadledger.streaming import batches


def start_warehouse_load(
    accidents: DataFrame,
    source: TableSource,
    store: Store,
    system: str = loads.DEFAULT_SYSTEM,
    interval: str | None = None,
) -> StreamingQuery:
    """Start streaming accidents into the corporate layer and star schema, reading related tables from ``source``.

    Accidents are deduplicated by ID rather than filtered by a watermark, so IDs may arrive out of order and
    redelivered accidents are ignored.
    """

    def process_batch(warehouse: Store, batch_df: DataFrame) -> None:
        loads.finish_increment(warehouse)
        extract = extract_incremental(
            batches.batch_to_source(
                _filter_new_accidents(warehouse, batch_df, system), source
            )
        )
        run_in_parallel(
            warehouse.spark,
            lambda: corporate.integrate(
                warehouse, extract, system, loads.allocate_load_run(warehouse)
            ),
            lambda: record_lineage(warehouse, system),
        )
        load_star_increment(warehouse)

    output_tables = dict.fromkeys([*CORPORATE, QUARANTINE, *STAR])
    return batches.start(
        f"warehouse_load_{system}",
        accidents,
        store,
        process_batch,
        output_tables,
        interval,
    )


def _filter_new_accidents(store: Store, batch_df: DataFrame, system: str) -> DataFrame:
    predicate = f"source_system = {literal(system)} AND source_id {build_range_predicate(batch_df, 'accident_id')}"
    existing_df = (
        store.read(OCCURRENCES).filter(predicate).selectExpr("source_id AS accident_id")
    )
    codebook = Codebook.of(batch_df, LABEL_COLUMNS)
    deduplicated_df = codebook.encode(batch_df).dropDuplicates(["accident_id"])
    return materialize(
        codebook.decode(
            lookup_join(
                deduplicated_df, existing_df, "accident_id", "left_anti", spread_by=None
            )
        )
    )
