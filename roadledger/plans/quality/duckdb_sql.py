"""DuckDB SQL equivalents of the data quality reports, with exact results in place of estimates."""

from roadledger.plans.duckdb_sql import (
    COUNT_NAMES,
    FACTS,
    FIELD_NAMES,
    FIELDS,
    LABEL_NAMES,
    LABELS,
    REQUIRED_NAMES,
    cleaning_ctes,
    each,
    normalize_labels_sql,
)

_UNION_ALL = " UNION ALL "
_CELLS = (
    f"cells AS (FROM texts UNPIVOT INCLUDE NULLS (value FOR column_name IN ({FIELDS})))"
)

FIRST_ROW_PER_SOURCE_ID = f"""
WITH numbered AS (SELECT * REPLACE (coalesce(source_id, '') AS source_id) FROM raw_accidents),
kept AS (FROM numbered QUALIFY line_no = min(line_no) OVER (PARTITION BY file_name, source_id))
SELECT file_name, source_id, k.line_no, k.accident_date, k.accident_time, k.weather, k.vehicles,
    count(*) - 1 AS dropped,
    count(*) FILTER ({each("k.@ IS DISTINCT FROM r.@", FIELD_NAMES[1:], " OR ")}) AS amended
FROM kept k JOIN numbered r USING (file_name, source_id) GROUP BY ALL"""

CHECK_UNIQUE_KEYS = """
SELECT source_id, sum(n)::BIGINT AS row_count, count(*) AS file_count, max(n) AS most_in_one_file,
    min(file_name) AS first_file, max(file_name) AS last_file,
    CASE WHEN count(*) = 1 THEN 'within' WHEN max(n) = 1 THEN 'across' ELSE 'both' END AS breach
FROM (SELECT coalesce(source_id, '') AS source_id, file_name, count(*) AS n FROM raw_accidents GROUP BY 1, 2)
GROUP BY source_id HAVING sum(n) > 1"""


def _orphan_check_sql(
    table: str, column: str, valid_predicate: str | None = None
) -> str:
    valid_predicate = (
        valid_predicate
        or f"IN (SELECT code FROM catalog_entries WHERE catalog_name = '{column}')"
    )
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) - count(value) AS null_rows,
        count(value) AS checked_rows, count(value) FILTER (NOT found) AS orphan_rows,
        count(DISTINCT value) FILTER (NOT found) AS orphan_values
    FROM (SELECT {column} AS value, {column} {valid_predicate} AS found FROM {table})"""


CHECK_FOREIGN_KEYS = _UNION_ALL.join(
    [
        _orphan_check_sql("accidents", "place_id", "IN (SELECT place_id FROM places)"),
        _orphan_check_sql(
            "accidents", "accident_date", "BETWEEN '2000-01-01' AND '2035-12-31'"
        ),
        *(_orphan_check_sql("accidents", label) for label in LABEL_NAMES),
        _orphan_check_sql(
            "accident_victims", "accident_id", "IN (SELECT accident_id FROM accidents)"
        ),
        _orphan_check_sql("accident_victims", "category"),
        _orphan_check_sql(
            "accident_layouts", "accident_id", "IN (SELECT accident_id FROM accidents)"
        ),
        _orphan_check_sql("accident_layouts", "layout"),
        _orphan_check_sql("places", "city_id", "IN (SELECT city_id FROM cities)"),
        _orphan_check_sql(
            "places", "point_id", "IN (SELECT point_id FROM road_points)"
        ),
        _orphan_check_sql("cities", "state"),
    ]
)


def _rule_check_sql(rule_name: str, violation_predicate: str, columns) -> str:
    count_template = f"SELECT '{rule_name}' AS rule_name, '@' AS column_name, count(*) AS violations FROM both_forms WHERE {violation_predicate}"
    return each(count_template, columns, _UNION_ALL)


CHECK_COLUMN_RULES = f"""
WITH {cleaning_ctes()}, both_forms AS MATERIALIZED (
    SELECT t, c FROM texts t JOIN {normalize_labels_sql("clean")} c USING (file_name, line_no)
)
""" + _UNION_ALL.join(
    [
        _rule_check_sql("required", "t.@ IS NULL", REQUIRED_NAMES),
        _rule_check_sql(
            "type",
            "t.@ IS NOT NULL AND c.@ IS NULL",
            ("accident_date", "accident_time", "road", "km", "vehicles", *COUNT_NAMES),
        ),
        _rule_check_sql("sign", "c.@ < 0", COUNT_NAMES),
        _rule_check_sql("width", "length(c.@) > 2", ["state"]),
        _rule_check_sql("width", "length(c.@) > 100", ["cause"]),
        _rule_check_sql("width", "length(c.@) > 60", ["city", "crash_type"]),
        _rule_check_sql("width", "length(c.@) > 30", ["severity", "weather"]),
        _rule_check_sql(
            "width",
            "length(c.@) > 20",
            ["day_phase", "direction", "lane_type", "land_use"],
        ),
        _rule_check_sql(
            "width", "list_max([length(p) FOR p IN c.pieces]) > 30", ["layout"]
        ),
        _rule_check_sql(
            "listed",
            "c.@ IS NOT NULL AND c.@ NOT IN (SELECT code FROM catalog_entries WHERE catalog_name = '@')",
            ("state", *LABEL_NAMES),
        ),
    ]
)

CHECK_STORED_TOTALS = f"""
WITH {cleaning_ctes()}, totals AS (
    SELECT file_name, line_no, 'people' AS total_name, people AS stored_total,
        {each("@", COUNT_NAMES, " + ")} AS computed_total
    FROM clean
    UNION ALL SELECT file_name, line_no, 'injured', injured, light_injured + severe_injured FROM clean
)
SELECT *, stored_total - computed_total AS difference FROM totals WHERE stored_total <> computed_total"""

PROFILE_RAW_COLUMNS = f"""
WITH {cleaning_ctes()}, {_CELLS}, counted AS (SELECT column_name, value, count(*) AS n FROM cells GROUP BY ALL)
SELECT column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS missing_count, count(value) AS distinct_count,
    min(length(value))::INTEGER AS min_length, max(length(value))::INTEGER AS max_length,
    first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
    max(n) FILTER (value IS NOT NULL) AS top_count
FROM (VALUES {each("('@')", FIELD_NAMES)}) names(column_name) LEFT JOIN counted USING (column_name)
GROUP BY column_name"""


def _dependency_check_sql(determinant: str, dependent: str) -> str:
    return f"""
    SELECT '{determinant}->{dependent}' AS dependency, count(*) AS key_count, count(*) FILTER (sides > 1) AS violating_keys,
        avg((sides > 1)::INTEGER) AS violating_share, coalesce(sum(strays), 0)::BIGINT AS rows_to_fix,
        coalesce(max(sides), 1) = 1 AS holds
    FROM (
        SELECT count(*) AS sides, sum(n) - max(n) AS strays
        FROM (
            SELECT {determinant}, {dependent}, count(*) AS n FROM clean
            WHERE {each("@ IS NOT NULL", [*determinant.split(","), dependent], " AND ")} GROUP BY ALL
        ) GROUP BY {determinant}
    )"""


CHECK_FUNCTIONAL_DEPENDENCIES = f"""
WITH {cleaning_ctes()}
{_dependency_check_sql("city", "state")} UNION ALL {_dependency_check_sql("road,km", "city")} UNION ALL {_dependency_check_sql("road,km", "state")}
UNION ALL {_dependency_check_sql("accident_date", "weekday_name")}"""


def _key_reuse_sql(key_name: str, columns: list[str]) -> str:
    return f"""
    SELECT '{key_name}' AS key_name, coalesce(sum(n), 0)::BIGINT AS row_count, count(*) AS key_count,
        count(*) FILTER (n > 1) AS reused_keys, coalesce(max(n), 0) AS largest_key_rows, avg(n) AS rows_per_key
    FROM (
        SELECT count(*) AS n FROM fixed WHERE {each("@ IS NOT NULL", columns, " AND ")} GROUP BY {each("@", columns)}
    )"""


KEY_REUSE_RATIOS = f"""
WITH {cleaning_ctes()}, fixed AS {normalize_labels_sql("firsts")}
{_key_reuse_sql("city", ["state", "city"])} UNION ALL {_key_reuse_sql("point", ["road", "km"])}
UNION ALL {_key_reuse_sql("place", ["state", "city", "road", "km"])}
UNION ALL {_key_reuse_sql("labels", [f"coalesce({label}, 'Não informado')" for label in LABEL_NAMES])}"""

MULTI_LAYOUT_SHARE_BY_YEAR = f"""
WITH {cleaning_ctes()}
SELECT file_year, count(*) AS accidents, count(*) FILTER (n = 0) AS without_layout,
    count(*) FILTER (n > 1) AS multi_layout, avg((n > 1)::INTEGER) AS multi_share, max(n)::INTEGER AS most_layouts
FROM (SELECT file_year, len(list_distinct(pieces)) AS n FROM firsts) GROUP BY file_year"""

FIND_LABEL_VARIANTS = f"""
WITH {cleaning_ctes()}, {_CELLS}, spellings AS (
    SELECT column_name, value AS spelling, lower(strip_accents(value)) AS folded, count(*) AS row_count
    FROM cells WHERE value IS NOT NULL AND column_name IN ('city', {each("'@'", LABEL_NAMES)}) GROUP BY ALL
)
SELECT *, first(spelling) OVER (PARTITION BY column_name, folded ORDER BY row_count DESC, spelling) AS suggested,
    (column_name, spelling) IN (SELECT (column_name, spelling) FROM label_fixes) AS already_listed
FROM spellings QUALIFY count(*) OVER (PARTITION BY column_name, folded) > 1"""

AUDIT_FILE_FORMATS = f"""
WITH {cleaning_ctes()}, audited AS (
    SELECT file_name, t.file_year, t.km, c.accident_date AS day,
        if(c.accident_date IS NULL, NULL, t.accident_date) AS written,
        CASE WHEN regexp_full_match(t.source_id, '[0-9]{{1,18}}') THEN try_cast(t.source_id AS BIGINT) END AS id
    FROM texts t JOIN clean c USING (file_name, line_no)
)
SELECT file_name, count(*) AS row_count, count(*) FILTER (written LIKE '____-__-__') AS iso_dates,
    count(*) FILTER (written LIKE '__/__/____') AS long_dates, count(*) FILTER (written LIKE '__/__/__') AS short_dates,
    count(*) - count(day) AS bad_dates, count(*) FILTER (year(day) < file_year) AS late_rows,
    count(*) FILTER (km LIKE '%,%') AS comma_km, count(*) - count(id) AS odd_ids, min(id) AS min_id, max(id) AS max_id
FROM audited GROUP BY file_name"""

TRUE_COLUMN_CARDINALITY = f"""
WITH {cleaning_ctes()}, {_CELLS}
SELECT file_year, column_name, count(*) - count(value) AS missing_count, count(DISTINCT value) AS distinct_estimate
FROM cells GROUP BY ALL"""

TRUE_DIMENSION_GROWTH = f"""
WITH {FACTS}
SELECT y.accident_year, count(*) AS accidents, count(DISTINCT place_id) AS places_estimate,
    count(DISTINCT ({LABELS})) AS combinations_estimate
FROM (SELECT DISTINCT accident_year FROM facts) y JOIN facts f ON f.accident_year <= y.accident_year GROUP BY ALL"""
