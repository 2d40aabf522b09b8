"""Read and denormalize the transactional source tables."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from roadledger.domain import (
    COUNT_COLUMNS,
    LABEL_COLUMNS,
    NAMED_LOCATION_COLUMNS,
    LOCATION_COLUMNS,
    DERIVED_TOTALS,
)
from roadledger.functions.sql import literal, alias_columns
from roadledger.operators.constraints import ForeignKey, declared_foreign_keys
from roadledger.operators.id_blocks import id_to_bit, id_to_block
from roadledger.operators.joins import (
    is_broadcastable,
    sort_merge_join,
    lookup_join,
    chain_lookup_joins,
    prefilter_by_keys,
)
from roadledger.sources.inputs import (
    ACCIDENT_LAYOUTS,
    ACCIDENT_VICTIMS,
    ACCIDENTS,
    CATALOG_ENTRIES,
    CITIES,
    PLACES,
    ROAD_POINTS,
)
from roadledger.sources.scratch import materialize
from roadledger.sources.table import Table, TableSource

SOURCE_TABLES = (
    ACCIDENTS,
    ACCIDENT_VICTIMS,
    ACCIDENT_LAYOUTS,
    PLACES,
    CITIES,
    ROAD_POINTS,
    CATALOG_ENTRIES,
)

# Columns whose values must be valid codes in the catalog of the same name.
CATALOGUED_COLUMNS = {
    ACCIDENTS: LABEL_COLUMNS,
    ACCIDENT_VICTIMS: ("category",),
    ACCIDENT_LAYOUTS: ("layout",),
    CITIES: ("state",),
}


@dataclass(frozen=True)
class SomeAccidents(TableSource):
    """A source filtered to a subset of accidents, so the cost of an incremental load or batch scales with its size.

    Attributes:
        ids: A predicate on ``accident_id`` that all selected accidents satisfy, used for file skipping in child tables.
        watermark: An exclusive lower bound on the selected IDs, if known, used to partition database reads.
    """

    source: TableSource
    accidents: DataFrame
    ids: str = "true"
    watermark: int | None = None

    @classmethod
    def after(cls, source: TableSource, watermark: int) -> "SomeAccidents":
        """Create a source limited to accidents with an ID greater than ``watermark``."""
        return cls(source, source.read_above(ACCIDENTS, watermark), watermark=watermark)

    @property
    def spark(self) -> SparkSession:
        """The underlying source's Spark session."""
        return self.source.spark

    def read(self, table: Table) -> DataFrame:
        """Read the selected accidents or, for any other table, a superset of the rows related to them."""
        if table is ACCIDENTS:
            return self.accidents
        if table in (ACCIDENT_VICTIMS, ACCIDENT_LAYOUTS):
            df = (
                self.source.read(table)
                if self.watermark is None
                else self.source.read_above(table, self.watermark)
            )
            return self._own_children(df.filter(self.ids))
        df = self.source.read(table)
        if table is PLACES and not is_broadcastable(df):
            return materialize(
                df.join(
                    self.accidents.select("place_id").distinct(),
                    "place_id",
                    "left_semi",
                )
            )
        return df

    def _own_children(self, child_df: DataFrame) -> DataFrame:
        """Filter out unrelated child rows before any shuffle, if the accident IDs or their bitmaps are broadcastable."""
        if (
            self.watermark is not None
            or is_broadcastable(child_df)
            or is_broadcastable(self.accidents)
            or not is_broadcastable(self._id_blocks)
        ):
            return prefilter_by_keys(child_df, self.accidents, ["accident_id"])
        with_block_key = child_df.selectExpr(
            "*", f"{id_to_block('accident_id')} AS _block"
        )
        with_bitmap = lookup_join(
            with_block_key, self._id_blocks, "_block", "inner", spread_by=None
        )
        return with_bitmap.filter(f"(_bits & {id_to_bit('accident_id')}) <> 0").select(
            *child_df.columns
        )

    @cached_property
    def _id_blocks(self) -> DataFrame:
        blocks = self.accidents.groupBy(
            *alias_columns(_block=id_to_block("accident_id"))
        )
        return materialize(
            blocks.agg(*alias_columns(_bits=f"bit_or({id_to_bit('accident_id')})"))
        )


def geography(source: TableSource) -> DataFrame:
    """Return ``place_id``, state, city, road and km for each place with a matching city and road point."""
    return _denormalize_places(source, source.read(CITIES)).select(
        "place_id", *LOCATION_COLUMNS
    )


def named_geography(source: TableSource) -> DataFrame:
    """Return the result of ``geography`` with an additional ``state_name`` column."""
    cities = with_state_name(
        source.read(CITIES),
        state_names(source.read(CATALOG_ENTRIES)),
        spread_by="city_id",
    )
    return _denormalize_places(source, cities).select(
        "place_id", *NAMED_LOCATION_COLUMNS
    )


def state_names(catalog_entries: DataFrame) -> DataFrame:
    """Build a ``state`` to ``state_name`` lookup table from the catalog."""
    return catalog_entries.filter("catalog_name = 'state'").selectExpr(
        "code AS state", "description AS state_name"
    )


def with_state_name(
    df: DataFrame, state_lookup: DataFrame, spread_by: str
) -> DataFrame:
    """Add ``state_name``, falling back to the state code when the name is missing."""
    joined = lookup_join(df, state_lookup, "state", spread_by=spread_by)
    return joined.selectExpr(
        "* EXCEPT (state_name)", "coalesce(state_name, state) AS state_name"
    )


def with_victim_measures(
    accidents: DataFrame, victims: DataFrame, join_key: str
) -> DataFrame:
    """Add the five victim category counts and their totals, defaulting to 0. Other categories are ignored."""
    pivot_exprs = alias_columns(
        **{
            category: f"sum(IF(category = {literal(category)}, quantity, 0))"
            for category in COUNT_COLUMNS
        }
    )
    measure_components = {
        **{category: (category,) for category in COUNT_COLUMNS},
        **DERIVED_TOTALS,
    }
    measure_exprs = (
        f"CAST(coalesce({' + '.join(components)}, 0) AS INT) AS {name}"
        for name, components in measure_components.items()
    )
    joined = sort_merge_join(
        accidents, victims.groupBy(join_key).agg(*pivot_exprs), join_key, "left"
    )
    return joined.selectExpr(*accidents.columns, *measure_exprs)


def with_layout_list(
    accidents: DataFrame,
    layouts: DataFrame,
    join_key: str = "accident_id",
    distinct: bool = False,
) -> DataFrame:
    """Add ``layouts`` as a ``;``-delimited list in code point order, deduplicated if ``distinct`` and null if absent."""
    collect_expr = "collect_set(layout)" if distinct else "collect_list(layout)"
    layout_lists = layouts.groupBy(join_key).agg(
        *alias_columns(layouts=f"array_join(sort_array({collect_expr}), ';')")
    )
    return sort_merge_join(accidents, layout_lists, join_key, "left")


def with_child_totals(
    parent_df: DataFrame, child_df: DataFrame, join_key: str, **agg_exprs: str
) -> DataFrame:
    """Add aggregates over each parent's child rows, defaulting to 0 for parents with no children."""
    return sort_merge_join(
        parent_df,
        child_df.groupBy(join_key).agg(*alias_columns(**agg_exprs)),
        join_key,
        "left",
    ).fillna(0, list(agg_exprs))


def get_source_foreign_keys(date_table: Table) -> list[ForeignKey]:
    """Return all foreign keys from the source tables to each other, to the catalogs and to ``date_table``."""
    catalog_fks = (
        ForeignKey(
            table,
            column,
            CATALOG_ENTRIES,
            f"IF(catalog_name = {literal(column)}, code, NULL)",
        )
        for table, columns in CATALOGUED_COLUMNS.items()
        for column in columns
    )
    date_fk = ForeignKey(ACCIDENTS, "accident_date", date_table, *date_table.key)
    return [*declared_foreign_keys(SOURCE_TABLES), date_fk, *catalog_fks]


def _denormalize_places(source: TableSource, cities: DataFrame) -> DataFrame:
    road_points = source.read(ROAD_POINTS).selectExpr(
        "point_id", "CAST(road AS INT) AS road", "km"
    )
    lookups = ((cities, "city_id", "inner"), (road_points, "point_id", "inner"))
    return chain_lookup_joins(source.read(PLACES), *lookups, spread_by="place_id")
