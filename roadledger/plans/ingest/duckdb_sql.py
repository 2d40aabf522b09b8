"""Expected results of the ingest queries in DuckDB SQL. Columns with implementation-defined values are omitted."""

from roadledger.plans.duckdb_sql import (
    COUNT_NAMES,
    COUNTS,
    FACTS,
    FIELD_NAMES,
    FIELDS,
    FILE_YEAR,
    LABEL_NAMES,
    LABELS,
    REQUIRED_NAMES,
    STATE_NAME,
    cleaning_ctes,
    each,
    normalize_labels_sql,
)

_LAST_HEADER_INDEX = "list_max([n FOR cell, n IN h.cells IF cell = '@'])"

# Split each line on unquoted delimiters, i.e. those preceded by an even number of quotes.
_PARSED_CTES = f"""
decoded AS (
    SELECT file_name, line_no, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
        array_to_string([chr(('0x' || b)::INTEGER) FOR b IN regexp_extract_all(hex(content), '..')], '') AS line
    FROM raw_lines
), cut AS (
    SELECT *, string_split(array_to_string(
        list_transform(string_split(line, '"'), lambda part, n: if(n % 2 = 1, replace(part, ';', '‖'), part)), '"'
    ), '‖') AS quoted
    FROM decoded
), cells AS (
    SELECT *, [if(c LIKE '"%"', replace(c[2:-2], '""', '"'), c) FOR c IN quoted] AS cells FROM cut
), parsed AS (
    SELECT file_name, l.line_no, {each(f"nullif(l.cells[{_LAST_HEADER_INDEX}], '') AS @", FIELD_NAMES)}
    FROM cells l JOIN cells h USING (file_name)
    WHERE h.is_header AND NOT l.is_header AND l.line <> ''
)"""

_HAS_PLACE = (
    "(state IS NOT NULL AND city IS NOT NULL AND road IS NOT NULL AND km IS NOT NULL)"
)

SCAN_CSV_BY_HEADER = f"WITH {_PARSED_CTES} SELECT file_name, line_no, {FILE_YEAR} AS file_year, {FIELDS} FROM parsed"

CLEAN_COLUMNS = f"file_name, line_no, accident_date, accident_time, state, city, road, km, {LABELS}, vehicles, {COUNTS}"

CLEAN_RAW_ROWS = f"WITH {cleaning_ctes()} SELECT {CLEAN_COLUMNS} FROM {normalize_labels_sql('clean')}"

QUARANTINE_RAW_ROWS = f"""
WITH {cleaning_ctes()}
SELECT file_name, line_no, written_id AS source_id, if(line_no > first_line, 'repeat', 'bad_value') AS reason,
    nullif(concat_ws(',', {each("if(@ IS NULL, '@', NULL)", REQUIRED_NAMES)}), '') AS bad_columns,
    nullif(first_line, line_no) AS first_line_no
FROM clean ANTI JOIN accepted USING (file_name, line_no)"""

NUMBER_ACCIDENTS_GLOBALLY = f"""
WITH {cleaning_ctes()}
SELECT row_number() OVER (ORDER BY file_name, line_no) AS accident_id, file_name, line_no, written_id AS source_id,
    file_year
FROM accepted"""

NUMBER_PLACE_CATALOGS = f"""
WITH {cleaning_ctes()}, city_ids AS (
    SELECT city, state, row_number() OVER (ORDER BY city, state) AS city_id
    FROM accepted WHERE city IS NOT NULL AND state IS NOT NULL GROUP BY city, state
), point_ids AS (
    SELECT road, km, row_number() OVER (ORDER BY road, km) AS point_id
    FROM accepted WHERE road IS NOT NULL AND km IS NOT NULL GROUP BY road, km
)
SELECT row_number() OVER (ORDER BY city_id, point_id) AS place_id, city_id, point_id, city, state, road, km,
    count(*) AS accidents
FROM accepted JOIN city_ids USING (city, state) JOIN point_ids USING (road, km)
GROUP BY city_id, point_id, city, state, road, km"""

BUILD_VALUE_CATALOGS = f"""
WITH {cleaning_ctes()}, fixed AS {normalize_labels_sql("accepted")}, used AS (
    {each("SELECT '@' AS catalog_name, @::VARCHAR AS code FROM fixed", ("state", "road", *LABEL_NAMES), " UNION ALL ")}
    UNION ALL SELECT 'layout', unnest(list_distinct(pieces)) FROM fixed
)
SELECT catalog_name, code, if(catalog_name = 'state', coalesce(any_value(description), code), NULL) AS description,
    count(*) AS accidents
FROM used LEFT JOIN catalog_entries USING (catalog_name, code)
WHERE code IS NOT NULL GROUP BY catalog_name, code"""

BUILD_SOURCE_CALENDAR = f"""
WITH {cleaning_ctes()}
SELECT accident_date, last(written_weekday ORDER BY file_name, line_no) AS weekday_name,
    year(accident_date)::INTEGER AS accident_year, count(*) AS accidents
FROM accepted GROUP BY accident_date"""

UNPIVOT_VICTIM_COUNTS = f"""
WITH {cleaning_ctes()}
SELECT file_name, line_no, category, quantity
FROM (UNPIVOT accepted ON {COUNTS} INTO NAME category VALUE quantity) WHERE quantity > 0"""

EXPLODE_ROAD_LAYOUTS = f"""
WITH {cleaning_ctes()}
SELECT file_name, line_no, layout,
    row_number() OVER (PARTITION BY file_name, line_no ORDER BY min(position))::INTEGER AS piece_no
FROM (SELECT file_name, line_no, unnest(pieces) AS layout, generate_subscripts(pieces, 1) AS position FROM accepted)
GROUP BY file_name, line_no, layout"""

FLATTEN_ACCIDENT_CHILDREN = f"""
WITH {FACTS}
SELECT accident_id, {COUNTS}, injured, people, if(len(layouts) > 0, array_to_string(layouts, ';'), NULL) AS layouts
FROM flat"""

# Accepted CSV rows with sequential accident ids. The location columns are either all populated or all null.
INGESTED_CTES = f"""{_PARSED_CTES}, {cleaning_ctes("parsed")}, ingested AS (
    SELECT * REPLACE ({each(f"if({_HAS_PLACE}, @, NULL) AS @", ("state", "city", "road", "km"))}),
        row_number() OVER (ORDER BY file_name, line_no) AS accident_id,
        nullif(array_to_string(list_sort(list_distinct(pieces)), ';'), '') AS layouts
    FROM {normalize_labels_sql("accepted")}
)"""

INGEST_YEARLY_FILES = f"""
WITH {INGESTED_CTES}
SELECT accident_id, file_name, line_no, accident_date, accident_time,
    state, {STATE_NAME} AS state_name, city, road, km, vehicles, {LABELS},
    greatest(deaths, 0)::BIGINT AS deaths, ({each("greatest(@, 0)", COUNT_NAMES, " + ")})::BIGINT AS people, layouts
FROM ingested"""

LOAD_FILE_YEARS_WITH_RESTART = f"""
WITH {cleaning_ctes()}, judged AS (
    SELECT *, (file_name, line_no) IN (SELECT (file_name, line_no) FROM accepted) AS loaded FROM clean
)
SELECT file_year, count(*) AS rows_read, count(*) FILTER (line_no > first_line) AS repeats,
    count(*) FILTER (line_no = first_line AND NOT loaded) AS rejected, count(*) FILTER (loaded) AS accidents,
    {each("count(*) FILTER (loaded AND @ > 0)", COUNT_NAMES, " + ")} AS victim_rows,
    sum(if(loaded, len(list_distinct(pieces)), 0))::BIGINT AS layout_rows,
    count(*) FILTER (loaded AND year(accident_date) <> file_year) AS other_year
FROM judged GROUP BY file_year"""

UPSERT_GEOGRAPHY = f"""
WITH {cleaning_ctes()}, {FACTS}
SELECT DISTINCT state, city, road, km,
    (state, city) NOT IN (SELECT (state, city) FROM cities) AS new_city,
    (road, km) NOT IN (SELECT (road::INTEGER, km) FROM road_points) AS new_point,
    (state, city, road, km) NOT IN (SELECT (state, city, road, km) FROM geography) AS new_place
FROM clean WHERE {_HAS_PLACE}"""
