"""DuckDB SQL equivalents of the warehouse queries. Columns with implementation-defined values are omitted."""

from roadledger.plans.duckdb_sql import (
    COUNT_NAMES,
    COUNTS,
    FACTS,
    LABEL_NAMES,
    LABELS,
    LETHALITY_PCT,
    STATE_NAME,
    cleaning_ctes,
    each,
)

_HEADER_COLUMNS = f"accident_date, accident_time, state, state_name, city, road, km, vehicles, {LABELS}"
_PLACE = "if(state IS NULL OR city IS NULL OR road IS NULL OR km IS NULL, NULL, (state, city, road, km))"

FACT_COLUMNS = f"""accident_date, state, state_name, city, road, km, {LABELS}, vehicles, {COUNTS}, injured, people,
    len(layouts)::INTEGER AS layout_count"""

CALENDAR_DIMENSION = """
SELECT d::DATE AS calendar_date, row_number() OVER (ORDER BY d)::INTEGER AS date_key, day(d)::INTEGER AS day_no,
    month(d)::INTEGER AS month_no, monthname(d) AS month_name, quarter(d)::INTEGER AS quarter_no,
    year(d)::INTEGER AS year_no, dayname(d) AS weekday_name, isodow(d) > 5 AS is_weekend,
    count(accident_id) AS accidents
FROM generate_series(DATE '2000-01-01', DATE '2035-12-31', INTERVAL 1 DAY) days(d)
LEFT JOIN accidents ON accident_date = d::DATE GROUP BY d"""

STAGE_NEW_ACCIDENTS = f"""
WITH {FACTS} SELECT accident_id, {_HEADER_COLUMNS}, victim_rows, len(layouts) AS layout_rows FROM flat WHERE in_last_fifth"""

LOAD_CORPORATE_LAYER = f"""
WITH {FACTS}
SELECT accident_id::VARCHAR AS source_id, {_HEADER_COLUMNS}, victim_rows, len(layouts) AS layout_rows, quantity
FROM flat WHERE accident_year BETWEEN 2000 AND 2035"""

_IN_CATALOG = "IN (SELECT code FROM catalog_entries WHERE catalog_name = '{}')".format
_REFERENCES = [
    ("accidents", "accident_id", "place_id", "IN (SELECT place_id FROM places)"),
    (
        "accidents",
        "accident_id",
        "accident_date",
        "BETWEEN '2000-01-01' AND '2035-12-31'",
    ),
    *(("accidents", "accident_id", label, _IN_CATALOG(label)) for label in LABEL_NAMES),
    (
        "accident_victims",
        "accident_id",
        "accident_id",
        "IN (SELECT accident_id FROM accidents)",
    ),
    ("accident_victims", "accident_id", "category", _IN_CATALOG("category")),
    (
        "accident_layouts",
        "accident_id",
        "accident_id",
        "IN (SELECT accident_id FROM accidents)",
    ),
    ("accident_layouts", "accident_id", "layout", _IN_CATALOG("layout")),
    ("places", "place_id", "city_id", "IN (SELECT city_id FROM cities)"),
    ("places", "place_id", "point_id", "IN (SELECT point_id FROM road_points)"),
    ("cities", "city_id", "state", _IN_CATALOG("state")),
]

CORPORATE_LOAD_FINDINGS = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, {id_column} AS row_id, '{column}' AS column_name, {column}::VARCHAR AS bad_value,
    '{"quarantined" if column == "accident_date" else "broken_reference"}' AS finding, count(*) AS source_rows
FROM {table} WHERE {column} IS NOT NULL AND {column} NOT {has_parent} GROUP BY ALL"""
    for table, id_column, column, has_parent in _REFERENCES
)

INITIAL_WAREHOUSE_LOAD = f"WITH {FACTS} SELECT accident_id, {FACT_COLUMNS} FROM facts"

CHECK_WAREHOUSE_LOAD = f"""
WITH {FACTS}
SELECT count(*) AS occurrences, count(*) AS facts, sum(deaths)::BIGINT AS deaths, sum(people)::BIGINT AS people,
    count(DISTINCT {_PLACE}) AS place_rows, count(DISTINCT ({LABELS})) AS class_rows,
    count(DISTINCT accident_year) AS years_loaded, 0::BIGINT AS unmatched
FROM facts"""

BUILD_LAYOUT_BRIDGE = f"WITH {FACTS} SELECT accident_id, unnest(layouts) AS layout, accident_year FROM facts"

INTEGRATE_TWO_SOURCES = f"""
WITH {FACTS}, {cleaning_ctes()}, stored AS (
    SELECT 'database' AS source_system, accident_id, deaths, {_PLACE} AS place FROM facts
    UNION ALL
    SELECT 'files', accident_id, greatest(deaths, 0), {_PLACE}
    FROM (SELECT *, row_number() OVER (ORDER BY file_name, line_no) AS accident_id FROM accepted)
    WHERE year(accident_date) BETWEEN 2000 AND 2035
), shared AS (
    SELECT place FROM stored WHERE place IS NOT NULL GROUP BY place HAVING count(DISTINCT source_system) = 2
)
SELECT source_system, count(accident_id) AS occurrences, coalesce(sum(deaths), 0)::BIGINT AS deaths,
    coalesce(max(accident_id), 0) AS watermark, count(DISTINCT place) AS places_used,
    (SELECT count(*) FROM shared) AS places_shared
FROM (VALUES ('database'), ('files')) systems(source_system) LEFT JOIN stored USING (source_system)
GROUP BY source_system"""

RAW_ROWS_TO_STATE_SUMMARY = f"""
WITH {cleaning_ctes()}, placed AS (
    SELECT year(accident_date)::INTEGER AS accident_year, state, vehicles, greatest(deaths, 0) AS deaths,
        greatest(light_injured, 0) + greatest(severe_injured, 0) AS injured,
        {each("greatest(accepted.@, 0)", COUNT_NAMES, " + ")} AS people
    FROM accepted WHERE {_PLACE} IS NOT NULL AND year(accident_date) BETWEEN 2000 AND 2035
)
SELECT accident_year, state, {STATE_NAME} AS state_name, count(*) AS accidents,
    {each("sum(@)::BIGINT AS @", ("deaths", "injured", "vehicles"))}, {LETHALITY_PCT} AS lethality_pct
FROM placed GROUP BY accident_year, state"""

BOOTSTRAP_IF_EMPTY = f"""
WITH {FACTS}, clustered AS (
    SELECT state, city FROM facts WHERE accident_year = 2024 AND state IS NOT NULL GROUP BY ALL HAVING count(*) >= 30
)
SELECT call_no, if(call_no = 2 AND EXISTS (FROM facts), 'skipped', 'loaded') AS action,
    (SELECT count(*) FROM facts) AS facts, (SELECT count(*) FROM clustered) AS clustered_cities
FROM (VALUES (1), (2)) calls(call_no)"""
