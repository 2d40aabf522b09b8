"""Validation of the unique and foreign key constraints that a database would enforce on insert."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from roadledger.functions.sql import commas, literal, alias_columns
from roadledger.operators.frames import stack, union_all
from roadledger.operators.id_blocks import id_to_bit, id_to_block, bitmap_to_ids
from roadledger.operators.joins import lookup_join
from roadledger.session import run_in_parallel
from roadledger.sources.scratch import materialize
from roadledger.sources.table import Table, TableSource

_IS_ORPHAN = "value IS NOT NULL AND parents = 0"


@dataclass(frozen=True)
class ForeignKey:
    """A column whose values must match the ``key`` expression of some row in the ``parent`` table."""

    table: Table
    column: str
    parent: Table
    key: str


class IntegrityError(RuntimeError):
    """Raised when written tables violate their unique or foreign key constraints."""


def declared_foreign_keys(tables: Iterable[Table]) -> list[ForeignKey]:
    """Return the foreign keys declared by ``tables``."""
    return [
        ForeignKey(table, column, parent, *parent.primary_key)
        for table in tables
        for column, parent in table.references.items()
    ]


def count_orphans(
    source: TableSource,
    foreign_keys: Sequence[ForeignKey],
    generated: Mapping[Table, DataFrame] | None = None,
) -> DataFrame:
    """Count the ``null_rows``, ``checked_rows``, ``orphan_rows`` and distinct ``orphan_values`` of each foreign key.

    Args:
        generated: DataFrames for the parent tables that are not in ``source``.
    """
    all_checks = source.spark.range(0, len(foreign_keys), 1, 1).selectExpr(
        "int(id) AS check_no", "0L AS children"
    )
    value_counts = union_all(
        [_count_child_values(source, foreign_keys, generated or {}), all_checks]
    )
    metrics = {
        "null_rows": "sum(IF(value IS NULL, children, 0))",
        "checked_rows": "sum(IF(value IS NULL, 0, children))",
        "orphan_rows": f"sum(IF({_IS_ORPHAN}, children, 0))",
        "orphan_values": f"count_if({_IS_ORPHAN})",
    }
    return (
        value_counts.groupBy("check_no")
        .agg(*alias_columns(**metrics))
        .selectExpr(*_build_check_name_exprs(foreign_keys), *metrics)
    )


def list_orphans(
    source: TableSource,
    foreign_keys: Sequence[ForeignKey],
    generated: Mapping[Table, DataFrame] | None = None,
) -> DataFrame:
    """List foreign key violations by ``bad_value`` and ``row_id`` (first key column), with a ``source_rows`` count.

    Orphan values are found first. They are usually few enough to broadcast, in which case no child rows are shuffled.
    Only the columns that contain orphan values are scanned again.
    """
    orphans = materialize(_find_orphan_values(source, foreign_keys, generated or {}))
    failed_checks = sorted(
        row.check_no for row in orphans.select("check_no").distinct().collect()
    )
    exprs_by_table = defaultdict(list)
    # If all checks pass, use an arbitrary one to give the empty result its schema.
    for check_no in failed_checks or [0]:
        foreign_key = foreign_keys[check_no]
        exprs_by_table[foreign_key.table].append(
            (str(check_no), f"string({foreign_key.column})")
        )
    child_values = union_all(
        stack(
            source.read(table),
            [f"{table.key[0]} AS row_id"],
            ("check_no", "value"),
            exprs,
        )
        for table, exprs in exprs_by_table.items()
    )
    violations = lookup_join(
        child_values, orphans, ["check_no", "value"], "left_semi", spread_by="row_id"
    )
    violation_counts = violations.groupBy("check_no", "row_id", "value").agg(
        *alias_columns(source_rows="count(*)")
    )
    return violation_counts.selectExpr(
        *_build_check_name_exprs(foreign_keys),
        "row_id",
        "value AS bad_value",
        "source_rows",
    )


def count_repeated_keys(source: TableSource, tables: Iterable[Table]) -> DataFrame:
    """Count the duplicated values (``repeated_keys``) of each natural or surrogate ``key`` that is not unique.

    Keys are compared by a 128-bit hash, so they all share one shuffle of narrow rows regardless of their columns.
    """

    def hash_keys(table: Table) -> DataFrame:
        keys = dict.fromkeys(map(commas, [table.key, table.primary_key]))
        hash_exprs = (
            (
                literal(f"{table.name}({key})"),
                f"xxhash64(1, {key})",
                f"xxhash64(2, {key})",
            )
            for key in keys
        )
        return stack(source.read(table), (), ("key", "high", "low"), hash_exprs)

    duplicates = (
        union_all(map(hash_keys, tables))
        .groupBy("key", "high", "low")
        .count()
        .filter("count > 1")
    )
    return duplicates.groupBy("key").agg(*alias_columns(repeated_keys="count(*)"))


def validate_constraints(
    source: TableSource,
    tables: Sequence[Table],
    foreign_keys: Sequence[ForeignKey] = (),
) -> None:
    """Raise ``IntegrityError`` if ``tables`` have duplicate keys or any of the ``foreign_keys`` is violated.

    Every row is checked, with adjacent ids packed into one bitmap row for the shuffle. Per-value counts are computed
    only if that check fails.
    """
    may_have_duplicates, has_orphans = run_in_parallel(
        source.spark,
        lambda: _may_have_duplicate_keys(source, tables),
        lambda: bool(foreign_keys)
        and not _find_orphan_values(source, foreign_keys, {}).isEmpty(),
    )
    duplicates = (
        count_repeated_keys(source, tables).collect() if may_have_duplicates else []
    )
    orphans = (
        count_orphans(source, foreign_keys).filter("orphan_rows > 0").collect()
        if has_orphans
        else []
    )
    errors = [f"{row.key}: {row.repeated_keys} repeated keys" for row in duplicates]
    errors += [
        f"{row.table_name}({row.column_name}): {row.orphan_rows} rows without a parent"
        for row in orphans
    ]
    if errors:
        raise IntegrityError("; ".join(sorted(errors)))


def _may_have_duplicate_keys(source: TableSource, tables: Iterable[Table]) -> bool:
    """Return False only if all keys are unique: a duplicate gives its id block more rows than set bits."""

    def build_bitmap_exprs(table: Table, key: Sequence[str]) -> tuple[str, str]:
        id_expr = next(
            (column for column in key if table.columns[column] == "bigint"), "0"
        )
        hash_inputs = [
            literal(f"{table.name}({commas(key)})"),
            *(column for column in key if column != id_expr),
        ]
        return (
            f"xxhash64({commas(hash_inputs)}, {id_to_block(id_expr)})",
            f"coalesce({id_to_bit(id_expr)}, 1)",
        )

    def read_key_bits(table: Table) -> DataFrame:
        keys = dict.fromkeys(map(tuple, [table.key, table.primary_key]))
        return stack(
            source.read(table),
            (),
            ("block", "bit"),
            (build_bitmap_exprs(table, key) for key in keys),
        )

    collision_counts = (
        union_all(map(read_key_bits, tables))
        .groupBy("block")
        .agg(*alias_columns(surplus="count(*) - bit_count(bit_or(bit))"))
    )
    return not collision_counts.filter("surplus > 0").isEmpty()


def _find_orphan_values(
    source: TableSource,
    foreign_keys: Sequence[ForeignKey],
    generated: Mapping[Table, DataFrame],
) -> DataFrame:
    """Return every child ``value`` with no matching parent key, per ``check_no``."""
    blocks = _aggregate_key_references(
        source,
        foreign_keys,
        generated,
        "bit_or",
        lambda value: (id_to_block(value), id_to_bit(value)),
    )
    orphan_blocks = blocks.filter(
        "(id IS NOT NULL OR text IS NOT NULL) AND (children & ~parents) <> 0"
    )
    orphans = orphan_blocks.selectExpr(
        "check_no",
        "text",
        f"explode({bitmap_to_ids('id', 'children & ~parents')}) AS orphan",
    )
    return orphans.selectExpr("check_no", "coalesce(string(orphan), text) AS value")


def _count_child_values(
    source: TableSource,
    foreign_keys: Sequence[ForeignKey],
    generated: Mapping[Table, DataFrame],
) -> DataFrame:
    """Count the ``children`` and ``parents`` rows for each ``check_no`` and child ``value``."""
    counts = _aggregate_key_references(
        source, foreign_keys, generated, "sum", lambda value: (f"bigint({value})", "1L")
    )
    return counts.selectExpr(
        "coalesce(string(id), text) AS value", "parents", "check_no", "children"
    )


def _aggregate_key_references(
    source: TableSource,
    foreign_keys: Sequence[ForeignKey],
    generated: Mapping[Table, DataFrame],
    total: str,
    build_id_exprs: Callable[[str], tuple[str, str]],
) -> DataFrame:
    """Aggregate ``children`` and ``parents`` per ``check_no`` and ``id`` or ``text``, with the SQL function ``total``.

    A text key is grouped by its value and contributes 1. For an id, ``build_id_exprs`` returns the grouping expression
    and the value to aggregate.

    Child values and parent keys share one aggregation instead of being joined, so each table is scanned once and
    skewed values are partially aggregated before the shuffle. Checks against the same parent share its rows, each
    with its own child column, and ids stay numeric until after the aggregation.
    """
    checks_by_parent = defaultdict(list)
    for number, foreign_key in enumerate(foreign_keys):
        checks_by_parent[foreign_key.parent, foreign_key.key].append(number)
    child_columns = [
        f"children_{slot}" for slot in range(max(map(len, checks_by_parent.values())))
    ]
    agg_columns = ("parents", *child_columns)

    exprs_by_table = defaultdict(list)
    for parent_no, ((parent, key), check_numbers) in enumerate(
        checks_by_parent.items()
    ):
        is_id = parent.columns.get(key) == "bigint"
        key_sources = [
            (parent, key),
            *(
                (foreign_keys[check_no].table, foreign_keys[check_no].column)
                for check_no in check_numbers
            ),
        ]
        for target_column, (table, value) in zip(
            agg_columns, key_sources, strict=False
        ):
            number, agg_input = (
                build_id_exprs(value) if is_id else ("bigint(NULL)", "1L")
            )
            key_exprs = (number, "string(NULL)" if is_id else f"string({value})")
            exprs_by_table[table].append(
                (
                    str(parent_no),
                    *key_exprs,
                    *(
                        agg_input if column == target_column else "0L"
                        for column in agg_columns
                    ),
                )
            )
    dfs = {
        table: generated[table] if table in generated else source.read(table)
        for table in exprs_by_table
    }
    unpivoted_dfs = (
        stack(
            dfs[table],
            (),
            ("parent_no", "id", "text", *agg_columns),
            exprs_by_table[table],
        )
        for table in exprs_by_table
    )
    agg_exprs = alias_columns(
        **{column: f"{total}({column})" for column in agg_columns}
    )
    aggregated = (
        union_all(unpivoted_dfs).groupBy("parent_no", "id", "text").agg(*agg_exprs)
    )

    check_arrays = commas(
        f"array({commas(map(str, check_numbers))})"
        for check_numbers in checks_by_parent.values()
    )
    check_exprs = (
        (f"get(array({check_arrays})[parent_no], {slot})", column)
        for slot, column in enumerate(child_columns)
    )
    return stack(
        aggregated, ("id", "text", "parents"), ("check_no", "children"), check_exprs
    ).filter("children <> 0")


def _build_check_name_exprs(foreign_keys: Sequence[ForeignKey]) -> tuple[str, str]:
    return (
        f"array({commas(literal(foreign_key.table.name) for foreign_key in foreign_keys)})[check_no] AS table_name",
        f"array({commas(literal(foreign_key.column) for foreign_key in foreign_keys)})[check_no] AS column_name",
    )
