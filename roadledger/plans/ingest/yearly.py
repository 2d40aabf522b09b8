"""Incremental ingestion by file year: an interrupted run loses only the current year, and years reload independently.

Rows are validated once and staged in one partition per file year, and the catalog entries and places they reference
are committed. Each year is then written from its staged partition and committed separately. The output is a set of
source tables like those produced by ``normalise``, from which the warehouse can be loaded.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from roadledger.domain import LABEL_COLUMNS, LOCATION_COLUMNS
from roadledger.functions.cleaning import file_year
from roadledger.functions.sql import literal, alias_columns, is_in
from roadledger.operators.coding import Codebook
from roadledger.operators.frames import union_all
from roadledger.operators.joins import lookup_join
from roadledger.operators.merging import insert_if_absent
from roadledger.plans.ingest import normalise, tables
from roadledger.plans.ingest.geography import merge_places
from roadledger.plans.ingest.screening import split_and_number
from roadledger.session import run_in_parallel
from roadledger.sources.csv_files import list_files, parse_lines, read_lines
from roadledger.sources.inputs import (
    CATALOG_ENTRIES,
    FILE_ORDER,
    LABEL_FIXES,
    RAW_FIELDS,
)
from roadledger.sources.scratch import materialize, scratch_scope
from roadledger.sources.store import Store
from roadledger.sources.table import TableSource

_LOADED_YEARS_KEY = "loaded_file_years"
_VALIDATED_YEARS_KEY = "screened_file_years"
_LAST_ID_KEY = "last_accident_id"

# None represents files with no year in their name.
FileYear = int | None


def list_file_years(files: DataFrame) -> list[FileYear]:
    """Return the sorted distinct years in ``file_name``. Years have four digits, which bounds the result size."""
    file_names = files.select("file_name").distinct()
    years = [
        year
        for (year,) in file_names.selectExpr(file_year("file_name"))
        .distinct()
        .collect()
    ]
    return sorted(years, key=lambda year: -1 if year is None else year)


def load_folder(
    folder: str,
    reference_data: TableSource,
    store: Store,
    years: Sequence[FileYear] | None = None,
    reload: bool = False,
    pattern: str = "*.csv",
    headers: Mapping[str, str] | None = None,
    stop_after: int | None = None,
) -> list[FileYear]:
    """Load a folder of CSV files as ``load_years`` does, without opening files for already validated years."""
    with store.run():
        years = (
            list_file_years(list_files(store.spark, folder, pattern))
            if years is None
            else years
        )
        if not years:
            raise FileNotFoundError(f"There is no input file to read in {folder}.")
        if pending_years := _get_years_to_validate(store, years, reload):
            lines = read_lines(
                store.spark,
                folder,
                pattern,
                only=_year_filter_expr(file_year("file_name"), pending_years),
            )
            _validate_and_stage(
                materialize(parse_lines(lines, RAW_FIELDS, headers)),
                reference_data,
                store,
                pending_years,
            )
        return _commit_validated_years(store, stop_after)


def load_years(
    raw_df: DataFrame,
    reference_data: TableSource,
    store: Store,
    years: Sequence[FileYear] | None = None,
    reload: bool = False,
    stop_after: int | None = None,
) -> list[FileYear]:
    """Load uncommitted file years, including any staged by a previous run, and return the years loaded.

    Each year's accident, victim and layout rows are committed atomically. Accidents validated in the same batch get
    consecutive ids in file order, above all existing ids; a reloaded line keeps its id.

    Args:
        reference_data: Source of the label fixes and the catalog entries for states and victim categories.
        years: The years to consider. Defaults to all years in the input.
        reload: Also load already committed years, overwriting their rows without affecting other years.
        stop_after: Maximum number of years to commit. The rest are left for the next run.
    """
    with store.run():
        if pending_years := _get_years_to_validate(
            store, list_file_years(raw_df) if years is None else years, reload
        ):
            _validate_and_stage(
                raw_df.filter(_year_filter_expr(file_year("file_name"), pending_years)),
                reference_data,
                store,
                pending_years,
            )
        return _commit_validated_years(store, stop_after)


def build_load_report(raw_df: DataFrame, store: Store) -> DataFrame:
    """Return input and stored row counts per file year for reconciliation."""
    metric_dfs = {
        "rows_read": raw_df.selectExpr(f"{file_year('file_name')} AS file_year"),
        "repeats": store.read(tables.YEARLY_REJECTS).filter("reason = 'repeat'"),
        "rejected": store.read(tables.YEARLY_REJECTS).filter("reason <> 'repeat'"),
        "accidents": store.read(tables.ACCIDENTS),
        "victim_rows": store.read(tables.ACCIDENT_VICTIMS),
        "layout_rows": store.read(tables.ACCIDENT_LAYOUTS),
        "other_year": store.read(tables.ACCIDENTS).filter(
            "year(accident_date) <> file_year"
        ),
    }
    tagged_df = union_all(
        df.selectExpr("file_year", f"{literal(name)} AS figure")
        for name, df in metric_dfs.items()
    )
    return tagged_df.groupBy("file_year").agg(
        *alias_columns(
            **{name: f"count_if(figure = {literal(name)})" for name in metric_dfs}
        )
    )


def _get_years_to_validate(
    store: Store, years: Sequence[FileYear], reload: bool
) -> list[FileYear]:
    processed_years = [
        *store.notes.get(_LOADED_YEARS_KEY, []),
        *store.notes.get(_VALIDATED_YEARS_KEY, []),
    ]
    return [year for year in years if reload or year not in processed_years]


def _validate_and_stage(
    raw_df: DataFrame, reference_data: TableSource, store: Store, years: list[FileYear]
) -> None:
    """Validate rows and assign ids. Commit places first, then catalogs and the valid and rejected rows by file year."""
    with scratch_scope(store.spark):
        valid_df, rejected_df = split_and_number(
            raw_df, reference_data.read(LABEL_FIXES), "position"
        )
        places = merge_places(valid_df, store).select(*LOCATION_COLUMNS, "place_id")
        last_id = max(store.notes.get(_LAST_ID_KEY, 0), store.highest(tables.ACCIDENTS))
        existing_ids = (
            store.read(tables.ACCIDENTS)
            .filter(_year_filter_expr("file_year", years))
            .select(*FILE_ORDER, "accident_id")
        )
        codebook = Codebook.of(valid_df, LABEL_COLUMNS)
        with_place_ids = lookup_join(
            codebook.encode(valid_df),
            places,
            LOCATION_COLUMNS,
            spread_by="position",
            keys_from=valid_df,
        )
        id_expr = f"coalesce(accident_id, {last_id} + position) AS accident_id"
        staged_df = lookup_join(
            with_place_ids, existing_ids, FILE_ORDER, spread_by=None
        ).selectExpr("* EXCEPT (accident_id)", id_expr)
        rejected_df = rejected_df.selectExpr(
            "*", f"{file_year('file_name')} AS file_year"
        )
        outputs = {
            tables.VALIDATED_ROWS: codebook.decode(
                staged_df.hint("rebalance", "file_year")
            ),
            tables.YEARLY_REJECTS: rejected_df.hint("rebalance", "file_year"),
        }
        run_in_parallel(
            store.spark,
            lambda: insert_if_absent(
                store,
                CATALOG_ENTRIES,
                normalise.catalog_entries(valid_df, reference_data),
            ),
            lambda: insert_if_absent(
                store, tables.DATES, normalise.source_calendar(valid_df)
            ),
            *(
                partial(store.replace_partitions, table, df, years)
                for table, df in outputs.items()
            ),
        )
    store.notes[_LAST_ID_KEY] = max(last_id, store.highest(tables.VALIDATED_ROWS))
    store.notes[_VALIDATED_YEARS_KEY] = list(
        dict.fromkeys([*store.notes.get(_VALIDATED_YEARS_KEY, []), *years])
    )
    store.commit()


def _commit_validated_years(store: Store, stop_after: int | None) -> list[FileYear]:
    years = store.notes.get(_VALIDATED_YEARS_KEY, [])[:stop_after]
    parent_keys = ("accident_id", "file_year")
    for year in years:
        staged_df = store.take_partition(tables.VALIDATED_ROWS, year)
        outputs = {
            tables.ACCIDENTS: staged_df,
            tables.ACCIDENT_VICTIMS: normalise.victim_rows(staged_df, parent_keys),
            tables.ACCIDENT_LAYOUTS: normalise.layout_rows(staged_df, parent_keys),
        }
        write_tasks = (
            partial(store.replace_partitions, table, df, [year])
            for table, df in outputs.items()
        )
        run_in_parallel(store.spark, *write_tasks)
        store.notes[_VALIDATED_YEARS_KEY].remove(year)
        store.notes[_LOADED_YEARS_KEY] = list(
            dict.fromkeys([*store.notes.get(_LOADED_YEARS_KEY, []), year])
        )
        store.commit()
    return years


def _year_filter_expr(year_expr: str, years: Sequence[FileYear]) -> str:
    predicate = is_in(year_expr, (year for year in years if year is not None))
    return f"{predicate} OR {year_expr} IS NULL" if None in years else predicate
