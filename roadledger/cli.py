"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict
from datetime import date, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from roadledger.operators.constraints import IntegrityError
from roadledger.operators.rules import Thresholds
from roadledger.plans.bootstrap import (
    FILE_SOURCE_SYSTEM,
    bootstrap,
    load_files_to_warehouse,
)
from roadledger.plans.dashboard import cards, segment_cards
from roadledger.plans.dashboard import queries as dashboard_queries
from roadledger.plans.dictionary import catalog
from roadledger.plans.dictionary import queries as dictionary_queries
from roadledger.plans.ingest import normalise, yearly
from roadledger.plans.ingest import queries as ingest_queries
from roadledger.plans.mining import queries as mining_queries
from roadledger.plans.mining.baskets import RuleSettings
from roadledger.plans.mining.clusters import ClusterSettings
from roadledger.plans.mining.job import MiningSettings, run_mining
from roadledger.plans.mining.profiles import ProfileSettings
from roadledger.plans.mining.tables import CITY_SEGMENTS, SEGMENT_RULES
from roadledger.plans.quality import queries as quality_queries
from roadledger.plans.warehouse import audit, drift, loads
from roadledger.plans.warehouse import queries as warehouse_queries
from roadledger.plans.warehouse.star import StoredStar
from roadledger.session import build_session
from roadledger.sources import brazil
from roadledger.sources.database import Database
from roadledger.sources.inputs import (
    ACCIDENT_VICTIMS,
    ACCIDENTS,
    RAW_ACCIDENTS,
    ParquetFolder,
)
from roadledger.sources.lock import DEFAULT_LEASE, StoreBusyError
from roadledger.sources.naming import Naming, RenamedSource
from roadledger.sources.scratch import scratch_scope
from roadledger.sources.store import Store
from roadledger.sources.table import TableSource
from roadledger.streaming import totals
from roadledger.streaming.batches import read_parquet_stream
from roadledger.streaming.ingest import start_ingest
from roadledger.streaming.warehouse import start_warehouse_load

_log = logging.getLogger("roadledger")

# Session configs with this prefix are passed to the JDBC reader, which keeps passwords off the command line.
JDBC_CONF_PREFIX = "spark.roadledger.jdbc."

MAX_DISPLAY_ROWS = 200

_QUERY_MODULES = (
    ingest_queries,
    warehouse_queries,
    quality_queries,
    dashboard_queries,
    mining_queries,
    dictionary_queries,
)

# Maps each single-source streaming job to its start function and input table.
_STREAMS = {
    "ingest": (start_ingest, RAW_ACCIDENTS),
    "warehouse": (start_warehouse_load, ACCIDENTS),
    "daily-totals": (totals.start_daily_totals, ACCIDENTS),
    "city-profiles": (totals.start_city_profiles, ACCIDENTS),
}

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | int | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    _log.setLevel(logging.INFO)
    spark = build_session(options.master)
    try:
        with scratch_scope(spark):
            result = options.command(spark, options)
            if not isinstance(result, DataFrame):
                return result or 0
            if options.output:
                result.write.parquet(options.output)
            else:
                result.show(MAX_DISPLAY_ROWS, truncate=False)
    except (FileNotFoundError, IntegrityError, StoreBusyError) as error:
        _log.error("%s", error)
        return 1
    return 0


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions of the ``queries`` modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load a folder of yearly CSV files into normalised source tables."""
    lookups, headers = _load_lookups_and_headers(spark, options)
    normalise.ingest_folder(
        options.files, lookups, _open_store(spark, options), options.pattern, headers
    )


def _load_years(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load a folder of CSV files into source tables year by year, resuming where the last run stopped."""
    (lookups, headers), store = _load_lookups_and_headers(spark, options), _open_store(
        spark, options
    )
    committed_years = yearly.load_folder(
        options.files,
        lookups,
        store,
        options.years,
        options.reload,
        options.pattern,
        headers,
        options.stop_after,
    )
    print(json.dumps({"committed_years": committed_years}))


def _load_files(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load a folder of CSV files into source tables year by year, then into the warehouse."""
    (lookups, headers), warehouse = _load_lookups_and_headers(
        spark, options
    ), _open_store(spark, options)
    source_store = _open_store(spark, options, options.tables)
    summary = load_files_to_warehouse(
        options.files,
        lookups,
        source_store,
        warehouse,
        options.system,
        options.pattern,
        headers,
    )
    print(json.dumps(asdict(summary)))


def _initial_load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Replace one source system's accidents in the warehouse, and print a load summary."""
    print(
        json.dumps(
            asdict(
                loads.initial_load(
                    _source(spark, options), _open_store(spark, options), options.system
                )
            )
        )
    )


def _incremental_load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Finish any interrupted load, add the source's new accidents to the warehouse, and print a load summary."""
    print(
        json.dumps(
            asdict(
                loads.incremental_load(
                    _source(spark, options), _open_store(spark, options), options.system
                )
            )
        )
    )


def _findings(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """List the quarantined accidents and referential integrity violations recorded during loads."""
    return audit.read_load_findings(_open_store(spark, options))


def _drift(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """List the accidents whose stored facts no longer match the source."""
    return drift.find_drift(
        _source(spark, options), _open_store(spark, options), options.system
    )


def _bootstrap(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load and mine the warehouse if it has no facts; otherwise change nothing."""
    loaded = bootstrap(
        _source(spark, options),
        _open_store(spark, options),
        _build_mining_settings(options),
        options.system,
    )
    print("loaded" if loaded else "skipped")


def _check(spark: SparkSession, options: argparse.Namespace) -> int:
    """Print the warehouse's control totals; fail if its two layers do not reconcile."""
    control_totals = audit.compute_control_totals(_open_store(spark, options)).first()
    print(json.dumps(control_totals.asDict()))
    return int(
        control_totals.unmatched > 0
        or control_totals.facts != control_totals.occurrences
    )


def _mine(spark: SparkSession, options: argparse.Namespace) -> None:
    """Cluster the cities in the stored star schema, mine association rules per cluster and publish both."""
    store = _open_store(spark, options)
    run_mining(
        StoredStar(store),
        store,
        _build_mining_settings(options),
        write_tables=not options.exports_only,
    )


def _dashboard(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Compute the fifteen accident dashboard cards from the stored star schema."""
    filters = cards.Filters(options.start, options.end, options.state)
    return cards.sort_for_display(
        cards.refresh(StoredStar(_open_store(spark, options)), filters)
    )


def _segments(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Compute one segment dashboard card from the published mining tables."""
    store = _open_store(spark, options)
    city_segments_df = store.read(CITY_SEGMENTS)
    if options.card == "rules":
        return segment_cards.get_segment_top_rules(
            city_segments_df, store.read(SEGMENT_RULES)
        ).orderBy("rank_no", "rule_no")
    if options.card == "risks":
        return segment_cards.compute_segment_risks(city_segments_df).orderBy(
            "rank_no", "metric_no"
        )
    return segment_cards.compute_segment_sizes(city_segments_df).orderBy("rank_no")


def _dictionary(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load a data dictionary, such as the warehouse's own, into typed catalog tables."""
    store = _open_store(spark, options)
    catalog.load_dictionary(_source(spark, options), store)
    return catalog.compute_catalog_totals(store)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job that updates stored tables from a folder of incoming Parquet files."""
    start_query, table = _STREAMS[options.job]
    stream_df = read_parquet_stream(spark, options.feed, table, options.files_per_batch)
    start_query(
        stream_df,
        _source(spark, options),
        _open_store(spark, options),
        interval=options.interval,
    ).awaitTermination()


def _stream_victims(spark: SparkSession, options: argparse.Namespace) -> None:
    """Update per-accident measures from separate accident and victim streams."""
    accidents_df = read_parquet_stream(
        spark, options.feed, ACCIDENTS, options.files_per_batch
    )
    victims_df = read_parquet_stream(
        spark, options.victim_feed, ACCIDENT_VICTIMS, options.files_per_batch
    )
    totals.start_victim_measures(
        accidents_df, victims_df, _open_store(spark, options), options.interval
    ).awaitTermination()


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run one named query over a folder of input tables."""
    return get_named_queries()[options.name](spark, options.folder)


def _tables(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print a store's version, current table locations and superseded folders."""
    store = _open_store(spark, options)
    listing = {
        "version": store.version,
        "tables": store.locations(),
        "superseded": store.superseded(),
    }
    print(json.dumps(listing, indent=1))


def _source(spark: SparkSession, options: argparse.Namespace) -> TableSource:
    source = _open_source(spark, options.source)
    if options.naming == "brazil":
        return RenamedSource(source, brazil.DATABASE_NAMING)
    return (
        RenamedSource(source, Naming(**json.loads(Path(options.naming).read_text())))
        if options.naming
        else source
    )


def _open_source(spark: SparkSession, location: str) -> TableSource:
    if location.startswith("jdbc:"):
        configs = spark.conf.getAll.items()
        jdbc_options = {
            key.removeprefix(JDBC_CONF_PREFIX): value
            for key, value in configs
            if key.startswith(JDBC_CONF_PREFIX)
        }
        return Database(spark, location, jdbc_options)
    store = Store(spark, location)
    return store if store.version else ParquetFolder(spark, location)


def _load_lookups_and_headers(
    spark: SparkSession, options: argparse.Namespace
) -> tuple[TableSource, Mapping[str, str]]:
    if options.brazil:
        return brazil.BrazilianReferenceData(spark), brazil.HEADERS
    return _open_source(spark, options.source), {}


def _open_store(
    spark: SparkSession, options: argparse.Namespace, root: str | None = None
) -> Store:
    return Store(
        spark,
        root or options.store,
        timedelta(0) if options.take_over else DEFAULT_LEASE,
    )


def _build_mining_settings(options: argparse.Namespace) -> MiningSettings:
    thresholds = Thresholds(
        options.min_support, options.min_confidence, options.min_lift
    )
    return MiningSettings(
        year=options.year,
        profiles=ProfileSettings(min_accidents=options.min_accidents),
        clusters=ClusterSettings(k=options.k, seed=options.seed),
        rules=RuleSettings(
            thresholds, max_items=options.max_items, top_n=options.top_rules
        ),
    )


def _build_parser() -> argparse.ArgumentParser:
    source_args, store_args, system_args, output_args, stream_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    source_args.add_argument(
        "--source",
        required=True,
        help="a folder of Parquet tables, a store, or a jdbc: URL",
    )
    source_args.add_argument(
        "--naming",
        help="a JSON file of the source's own names, or 'brazil' for the built-in ones",
    )
    store_args.add_argument(
        "--store", required=True, help="the folder of the tables that the job keeps"
    )
    store_args.add_argument(
        "--take-over",
        action="store_true",
        help="do not wait for a killed run's lock to expire",
    )
    system_args.add_argument(
        "--system", default=loads.DEFAULT_SYSTEM, help="the name of the source system"
    )
    output_args.add_argument(
        "--output",
        help=f"a new folder for the result as Parquet; else {MAX_DISPLAY_ROWS} rows are shown",
    )
    stream_args.add_argument(
        "--feed", required=True, help="the folder in which files arrive"
    )
    stream_args.add_argument(
        "--interval",
        help="how often to look, such as '5 minutes'; else stop once caught up",
    )
    stream_args.add_argument("--files-per-batch", type=int)
    mining_args = _build_mining_options_parser()
    file_args = _build_file_options_parser()

    parser = argparse.ArgumentParser(
        prog="roadledger", description="Road accident warehouse jobs for Apache Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit gives it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("ingest", _ingest, file_args, store_args)
    load_years_parser = add_command("load-years", _load_years, file_args, store_args)
    load_years_parser.add_argument(
        "--years", type=int, nargs="+", help="the file years; by default all"
    )
    load_years_parser.add_argument(
        "--reload", action="store_true", help="load them even if they are committed"
    )
    load_years_parser.add_argument(
        "--stop-after", type=int, help="commit at most so many years in this run"
    )
    load_files_parser = add_command("load-files", _load_files, file_args, store_args)
    load_files_parser.add_argument(
        "--tables",
        required=True,
        help="the folder of the source tables between files and warehouse",
    )
    load_files_parser.add_argument(
        "--system", default=FILE_SOURCE_SYSTEM, help="the name of the source system"
    )
    add_command("initial-load", _initial_load, source_args, store_args, system_args)
    add_command(
        "incremental-load", _incremental_load, source_args, store_args, system_args
    )
    add_command(
        "bootstrap", _bootstrap, source_args, store_args, system_args, mining_args
    )
    add_command("check", _check, store_args)
    add_command("findings", _findings, store_args, output_args)
    add_command("drift", _drift, source_args, store_args, system_args, output_args)
    add_command("mine", _mine, store_args, mining_args).add_argument(
        "--exports-only", action="store_true", help="write only CSV"
    )
    dashboard_parser = add_command("dashboard", _dashboard, store_args, output_args)
    dashboard_parser.add_argument("--start", type=date.fromisoformat)
    dashboard_parser.add_argument("--end", type=date.fromisoformat)
    dashboard_parser.add_argument("--state")
    add_command("segments", _segments, store_args, output_args).add_argument(
        "card", choices=["sizes", "risks", "rules"]
    )
    add_command("dictionary", _dictionary, source_args, store_args, output_args)
    add_command("stream", _stream, stream_args, source_args, store_args).add_argument(
        "job", choices=_STREAMS
    )
    add_command(
        "stream-victims", _stream_victims, stream_args, store_args
    ).add_argument("--victim-feed", required=True)
    query_parser = add_command("query", _query, output_args)
    query_parser.add_argument(
        "name", choices=get_named_queries(), metavar="name", help="one of: %(choices)s"
    )
    query_parser.add_argument("folder", help="the folder of Parquet input tables")
    add_command("tables", _tables, store_args)
    return parser


def _build_file_options_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument("files", help="the folder of CSV files")
    parser.add_argument("--pattern", default="*.csv")
    lookup_group = parser.add_mutually_exclusive_group(required=True)
    lookup_group.add_argument(
        "--source", help="where the label fixes and catalog entries are"
    )
    lookup_group.add_argument(
        "--brazil",
        action="store_true",
        help="use Portuguese headers and the built-in Brazilian lists",
    )
    return parser


def _build_mining_options_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--year", type=int, help="the year to mine; by default the whole history"
    )
    parser.add_argument(
        "--min-accidents", type=int, default=ProfileSettings.min_accidents
    )
    parser.add_argument(
        "--k",
        type=int,
        help="a fixed number of clusters; by default chosen by silhouette",
    )
    parser.add_argument("--seed", type=int, default=ClusterSettings.seed)
    parser.add_argument("--min-support", type=float, default=Thresholds.support)
    parser.add_argument("--min-confidence", type=float, default=Thresholds.confidence)
    parser.add_argument("--min-lift", type=float, default=Thresholds.lift)
    parser.add_argument(
        "--max-items",
        type=int,
        default=RuleSettings.max_items,
        help="the most items in a rule",
    )
    parser.add_argument(
        "--top-rules",
        type=int,
        default=RuleSettings.top_n,
        help="the rules kept per cluster",
    )
    return parser
