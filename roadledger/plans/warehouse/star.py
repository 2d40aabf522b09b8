"""Star schema read interface for the dashboard and mining jobs, backed by warehouse or source tables."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame

from roadledger.domain import (
    CALENDAR_START_DATE,
    LABEL_COLUMNS,
    CALENDAR_END_DATE,
    MEASURES,
    LOCATION_COLUMNS,
)
from roadledger.functions.sql import literal
from roadledger.operators.joins import (
    is_broadcastable,
    lookup_join,
    build_range_predicate,
)
from roadledger.plans import transactional
from roadledger.plans.warehouse import tables
from roadledger.plans.warehouse.days import date_key, date_from_key
from roadledger.plans.warehouse.mart import fill_missing_labels
from roadledger.sources.inputs import (
    ACCIDENT_LAYOUTS,
    ACCIDENT_VICTIMS,
    ACCIDENTS,
    CATALOG_ENTRIES,
)
from roadledger.sources.store import Store
from roadledger.sources.table import TableSource


@dataclass(frozen=True)
class Period:
    """An inclusive date range. Omitted bounds default to the calendar's start and end dates."""

    start: date | None = None
    end: date | None = None

    @classmethod
    def of_year(cls, year: int | None) -> "Period":
        """Return the period covering ``year``, or the full calendar if it is None."""
        return cls() if year is None else cls(date(year, 1, 1), date(year, 12, 31))

    @property
    def bounds(self) -> tuple[date, date]:
        """The start and end dates, clamped to the calendar range."""
        return max(self.start or CALENDAR_START_DATE, CALENDAR_START_DATE), min(
            self.end or CALENDAR_END_DATE, CALENDAR_END_DATE
        )


class Star(ABC):
    """Interface for reading accident facts and their places, labels and layouts."""

    def __init__(self, source: TableSource):
        self._source = source
        self.spark = source.spark

    @abstractmethod
    def facts(
        self, period: Period, labels: bool = False, measures: bool = False
    ) -> DataFrame:
        """Return ``fact_key``, ``accident_id``, ``accident_date``, ``accident_year``, ``place_key`` and ``vehicles``.

        The eight labels (never null or empty) and the victim measures are opt-in because each can require a join.
        """

    @property
    @abstractmethod
    def places(self) -> DataFrame:
        """The place dimension: ``place_key``, state, city, road and km. Facts with an unmatched key have no place."""

    @property
    @abstractmethod
    def state_names(self) -> DataFrame:
        """A lookup from ``state`` to ``state_name``."""

    @abstractmethod
    def layouts(self, period: Period) -> DataFrame:
        """Return ``fact_key`` and ``layout`` for the facts in ``period``. May include rows for other facts."""

    def placed_facts(
        self,
        period: Period,
        how: str,
        places: DataFrame | None = None,
        labels: bool = False,
        measures: bool = False,
    ) -> DataFrame:
        """Join ``facts`` to ``places`` (default: all places), handling skew on the place key."""
        facts = self.facts(period, labels, measures)
        places = self.places if places is None else places
        return lookup_join(
            facts,
            places,
            "place_key",
            how,
            spread_by="fact_key",
            keys_from=self.facts(period),
        )

    def _children(self, child_df: DataFrame, key: str, period: Period) -> DataFrame:
        """Prune child rows by the period's key range. They have no date, but keys increase over time, so this skips most files."""
        if period.bounds == Period().bounds or is_broadcastable(child_df):
            return child_df
        return child_df.filter(
            f"{key} {build_range_predicate(self.facts(period), 'fact_key')}"
        )


class StoredStar(Star):
    """A snapshot of the persisted star schema at the store's current version. Later loads are not visible."""

    def __init__(self, store: Store):
        super().__init__(store.snapshot())

    def facts(
        self, period: Period, labels: bool = False, measures: bool = False
    ) -> DataFrame:
        start, end = period.bounds
        year_filter = f"accident_year BETWEEN {start.year} AND {end.year}"
        date_filter = (
            f"date_key BETWEEN {date_key(literal(start))} AND {date_key(literal(end))}"
        )
        facts = self._source.read(tables.FACTS).filter(
            f"{year_filter} AND {date_filter}"
        )
        if labels:
            facts = lookup_join(
                facts,
                self._source.read(tables.DIM_CLASS),
                "class_key",
                "inner",
                spread_by="fact_key",
            )
        return facts.selectExpr(
            "fact_key",
            "source_id AS accident_id",
            f"{date_from_key('date_key')} AS accident_date",
            "accident_year",
            "place_key",
            *_get_requested_columns(labels, measures),
        )

    @property
    def places(self) -> DataFrame:
        return self._source.read(tables.DIM_PLACE).select(
            "place_key", *LOCATION_COLUMNS
        )

    @property
    def state_names(self) -> DataFrame:
        return (
            self._source.read(tables.DIM_PLACE).select("state", "state_name").distinct()
        )

    def layouts(self, period: Period) -> DataFrame:
        return self._children(
            self._source.read(tables.LAYOUT_BRIDGE), "fact_key", period
        )


class SourceStar(Star):
    """The star schema computed on the fly from the source tables, for queries that cannot wait for a load."""

    def facts(
        self, period: Period, labels: bool = False, measures: bool = False
    ) -> DataFrame:
        start, end = map(literal, period.bounds)
        accidents = self._source.read(ACCIDENTS).filter(
            f"accident_date BETWEEN {start} AND {end}"
        )
        if labels:
            accidents = fill_missing_labels(accidents)
        if measures:
            victims = self._children(
                self._source.read(ACCIDENT_VICTIMS), "accident_id", period
            )
            accidents = transactional.with_victim_measures(
                accidents, victims, "accident_id"
            )
        return accidents.selectExpr(
            "accident_id AS fact_key",
            "accident_id",
            "accident_date",
            "year(accident_date) AS accident_year",
            "place_id AS place_key",
            *_get_requested_columns(labels, measures),
        )

    @cached_property
    def places(self) -> DataFrame:
        return transactional.geography(self._source).withColumnRenamed(
            "place_id", "place_key"
        )

    @cached_property
    def state_names(self) -> DataFrame:
        return transactional.state_names(self._source.read(CATALOG_ENTRIES))

    def layouts(self, period: Period) -> DataFrame:
        layouts = self._children(
            self._source.read(ACCIDENT_LAYOUTS), "accident_id", period
        )
        return layouts.withColumnRenamed("accident_id", "fact_key")


def _get_requested_columns(labels: bool, measures: bool) -> tuple[str, ...]:
    return (
        "vehicles",
        *(LABEL_COLUMNS if labels else ()),
        *(MEASURES if measures else ()),
    )
