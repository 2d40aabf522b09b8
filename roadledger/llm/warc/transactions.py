"""Group WARC records into captures by their WARC-Concurrent-To identifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadledger.functions.sql import alias_columns, is_in
from roadledger.llm.common.tables import stored
from roadledger.operators.joins import lookup_join

# Record types that contain the captured content or refer to an existing copy of it.
REPLY_TYPES = ("response", "revisit", "resource")

RECORDS_PER_ROW = 1000

_IS_REPLY = is_in("record_type", REPLY_TYPES)

# Differs even between duplicates of a record, so it can be used to salt any skewed key.
_RECORD_HASH_EXPR = "xxhash64(file, record_no) AS draw"


def assemble_captures(
    records: DataFrame, records_per_row: int = RECORDS_PER_ROW
) -> DataFrame:
    """Group the ``records`` from ``read_records`` into one nested row per capture, even if a capture spans files.

    Each row has the ``capture_id`` (the reply's record id), ``target_uri``, ``date``, ``request`` and ``response``,
    plus the arrays ``metadata`` and ``others``. The latter holds additional requests and any other record types.

    Links are treated as undirected and transitive, since crawlers differ in which record references which. Each
    record is assigned to the nearest reply, with ties broken by lowest id. If no reply is reachable, it is grouped
    under the lowest id it references, or else its own id, in a row with a null response. Duplicate records are
    retained, with the later copy in ``others``, so no record is dropped. Empty input produces no rows.

    A capture with more than ``records_per_row`` records is split across rows, and only ``part`` 0 has a response.
    This also applies when all of its records are duplicates of one reply.
    """
    records = stored(records)
    nested = records.selectExpr(
        "record_id",
        "record_type",
        "concurrent_to",
        _RECORD_HASH_EXPR,
        "struct(*) AS record",
    )
    non_replies = lookup_join(
        nested.filter(f"NOT {_IS_REPLY}"),
        _resolve_capture_ids(records),
        "record_id",
        spread_by="draw",
    )
    assigned = non_replies.withColumn(
        "capture_id",
        F.coalesce("capture_id", F.array_min("concurrent_to"), "record_id"),
    )
    capture_records = (
        nested.filter(_IS_REPLY)
        .selectExpr("*", "record_id AS capture_id")
        .unionByName(assigned)
    )

    capture_stats = capture_records.groupBy("capture_id").agg(
        *alias_columns(
            parts=f"ceil(count(*) / {records_per_row})",
            reply_draw=f"min(draw) FILTER (WHERE {_IS_REPLY})",
        )
    )
    salted = lookup_join(
        capture_records,
        stored(capture_stats.filter("parts > 1")),
        "capture_id",
        spread_by="draw",
    ).selectExpr(
        "capture_id",
        "IF(parts IS NULL OR draw = reply_draw, 0, pmod(draw, parts)) AS part",
        "record",
    )
    left_key, right_key = (
        f"struct({side}.file, {side}.record_no)" for side in ("one", "other")
    )
    comparator = (
        f"(one, other) -> int({left_key} > {right_key}) - int({left_key} < {right_key})"
    )
    sorted_records_expr = f"array_sort(collect_list(record), {comparator})"
    grouped = salted.groupBy("capture_id", "part").agg(
        *alias_columns(all=sorted_records_expr)
    )
    split_by_type = grouped.selectExpr(
        "*",
        f"filter(all, each -> {is_in('each.record_type', REPLY_TYPES)}) AS replies",
        "filter(all, each -> each.record_type = 'request') AS requests",
    )
    other_types_expr = f"filter(all, each -> NOT {is_in('each.record_type', [*REPLY_TYPES, 'request', 'metadata'])})"
    return split_by_type.selectExpr(
        "capture_id",
        "part",
        "coalesce(get(replies, 0), all[0]).target_uri AS target_uri",
        "coalesce(get(replies, 0), all[0]).date AS date",
        "get(requests, 0) AS request",
        "IF(part = 0, get(replies, 0), NULL) AS response",
        "filter(all, each -> each.record_type = 'metadata') AS metadata",
        f"concat(slice(replies, IF(part = 0, 2, 1), size(all)), slice(requests, 2, size(all)), {other_types_expr}) AS others",
    )


def _resolve_capture_ids(records: DataFrame) -> DataFrame:
    """Map each reachable non-reply ``record_id`` to a ``capture_id`` by breadth-first search from all replies."""
    directed_edges = records.selectExpr(
        "record_id", "explode(concurrent_to) AS neighbour", _RECORD_HASH_EXPR
    )
    edges = directed_edges.union(
        directed_edges.select("neighbour", "record_id", "draw")
    )
    non_reply_ids = records.filter(f"NOT {_IS_REPLY}").select("record_id").distinct()
    remaining_edges = stored(
        lookup_join(edges, non_reply_ids, "record_id", "left_semi", spread_by="draw")
    )
    frontier = (
        records.filter(_IS_REPLY)
        .selectExpr("record_id", "record_id AS capture_id")
        .distinct()
    )
    resolved = frontier.limit(0)
    while not (remaining_edges.isEmpty() or frontier.isEmpty()):
        neighbours = frontier.withColumnRenamed("record_id", "neighbour")
        candidates = lookup_join(
            remaining_edges, neighbours, "neighbour", "inner", spread_by="draw"
        )
        frontier = stored(
            candidates.groupBy("record_id").agg(
                *alias_columns(capture_id="min(capture_id)")
            )
        )
        resolved = resolved.union(frontier)
        remaining_edges = stored(
            lookup_join(
                remaining_edges, frontier, "record_id", "left_anti", spread_by="draw"
            )
        )
    return resolved
