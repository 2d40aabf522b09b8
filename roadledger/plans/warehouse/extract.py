"""Extract accidents from a source, either directly or through the staging tables."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from roadledger.domain import LABEL_COLUMNS, NAMED_LOCATION_COLUMNS
from roadledger.operators.coding import dictionary_encoded_lookup
from roadledger.operators.joins import sort_merge_join
from roadledger.plans.transactional import SomeAccidents, named_geography
from roadledger.plans.warehouse.mappings import project
from roadledger.plans.warehouse.tables import (
    STAGED_ACCIDENTS,
    STAGED_CATALOGS,
    STAGED_LAYOUTS,
    STAGED_VICTIMS,
)
from roadledger.session import run_in_parallel
from roadledger.sources.inputs import (
    ACCIDENT_LAYOUTS,
    ACCIDENT_VICTIMS,
    ACCIDENTS,
    CATALOG_ENTRIES,
)
from roadledger.sources.store import Store
from roadledger.sources.table import TableSource


@dataclass(frozen=True)
class Extract:
    """A batch of accidents to load. The other DataFrames contain at least the rows related to those accidents."""

    accidents: DataFrame
    victims: DataFrame
    layouts: DataFrame
    places: DataFrame
    catalog_entries: DataFrame


def extract_incremental(source: TableSource, watermark: int | None = None) -> Extract:
    """Extract accidents with an id above ``watermark``, or all accidents if it is None."""
    if watermark is not None:
        source = SomeAccidents.after(source, watermark)
    return Extract(
        accidents=source.read(ACCIDENTS),
        victims=source.read(ACCIDENT_VICTIMS),
        layouts=source.read(ACCIDENT_LAYOUTS),
        places=named_geography(source),
        catalog_entries=source.read(CATALOG_ENTRIES),
    )


def stage(store: Store, extract: Extract) -> None:
    """Overwrite the staging tables with the extract, denormalizing geography and dropping unmatched child rows."""
    accident_ids_df = extract.accidents.select("accident_id")
    staged_dfs = {
        STAGED_ACCIDENTS: dictionary_encoded_lookup(
            extract.accidents,
            extract.places,
            "place_id",
            LABEL_COLUMNS,
            spread_by="accident_id",
        ),
        STAGED_VICTIMS: sort_merge_join(
            extract.victims, accident_ids_df, "accident_id", "left_semi"
        ),
        STAGED_LAYOUTS: sort_merge_join(
            extract.layouts, accident_ids_df, "accident_id", "left_semi"
        ),
        STAGED_CATALOGS: extract.catalog_entries,
    }
    run_in_parallel(
        store.spark,
        *(
            partial(store.replace, table, project(table, df))
            for table, df in staged_dfs.items()
        )
    )


def read_staged_extract(store: Store) -> Extract:
    """Read the extract from the staging tables without accessing the source."""
    accidents_df = store.read(STAGED_ACCIDENTS)
    return Extract(
        accidents=accidents_df.select(*ACCIDENTS.columns),
        victims=store.read(STAGED_VICTIMS),
        layouts=store.read(STAGED_LAYOUTS),
        places=accidents_df.filter("state IS NOT NULL")
        .select("place_id", *NAMED_LOCATION_COLUMNS)
        .distinct(),
        catalog_entries=store.read(STAGED_CATALOGS),
    )
