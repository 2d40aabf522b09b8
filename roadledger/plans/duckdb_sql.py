"""Shared helpers for the ``duckdb_sql`` modules, which provide a DuckDB reference implementation of each query.

The SQL shares no code or constants with the Spark jobs, so the tests can compare two independent implementations.
"""

LABEL_NAMES = (
    "cause",
    "crash_type",
    "severity",
    "day_phase",
    "direction",
    "weather",
    "lane_type",
    "land_use",
)
COUNT_NAMES = ("deaths", "light_injured", "severe_injured", "unharmed", "unidentified")
FIELD_NAMES = (
    *(
        "source_id",
        "accident_date",
        "weekday_name",
        "accident_time",
        "state",
        "road",
        "km",
        "city",
    ),
    *(*LABEL_NAMES, "layout", "people", *COUNT_NAMES, "injured", "vehicles"),
)
REQUIRED_NAMES = (
    "accident_date",
    "accident_time",
    "direction",
    "vehicles",
    *COUNT_NAMES,
)


def each(template: str, names, separator: str = ", ") -> str:
    """Render the template once per name, substituting the name for every ``@``, and join the results."""
    return separator.join(template.replace("@", name) for name in names)


def trim(expr: str) -> str:
    """Build SQL that strips leading and trailing Unicode whitespace."""
    return rf"regexp_replace({expr}, '^[\t-\r\x{{85}}\p{{Z}}]+|[\t-\r\x{{85}}\p{{Z}}]+$', '', 'g')"


def round_half_up_sql(numerator: str, denominator: str, scale: int) -> str:
    """Build SQL for a non-negative ratio multiplied by ``10**scale`` and rounded half up to an integer."""
    return f"((2 * {10**scale} * ({numerator})::HUGEINT + ({denominator})) // nullif(2 * ({denominator})::HUGEINT, 0))"


LABELS = each("@", LABEL_NAMES)
COUNTS = each("@", COUNT_NAMES)
FIELDS = each("@", FIELD_NAMES)
FILE_YEAR = r"try_cast(regexp_extract(file_name, '([0-9]{4})\.csv$', 1) AS INTEGER)"
LETHALITY_PCT = (
    f"({round_half_up_sql('100 * sum(deaths)', 'sum(people)', 2)} / 100)::DOUBLE"
)


def cleaning_ctes(raw_table: str = "raw_accidents") -> str:
    """Build the CTEs ``texts`` (trimmed), ``clean`` (typed), ``firsts`` (deduplicated) and ``accepted`` (valid)."""
    int_cast_template = "CASE WHEN regexp_full_match(@, '[+-]?[0-9]+') THEN try_cast(@ AS SMALLINT)::INTEGER END AS @"
    return f"""
texts AS (
    SELECT file_name, line_no, {FILE_YEAR} AS file_year, source_id AS written_id, weekday_name AS written_weekday,
        min(line_no) OVER (PARTITION BY file_name, coalesce(r.source_id, '')) AS first_line,
        {each(f"nullif(nullif({trim('r.@')}, ''), '(null)') AS @", FIELD_NAMES)}
    FROM {raw_table} r
), clean AS (
    SELECT * REPLACE (
        try_cast(CASE
            WHEN regexp_matches(accident_date, '^0000|/0000$') THEN NULL
            WHEN regexp_full_match(accident_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN accident_date
            WHEN regexp_full_match(accident_date, '[0-9]{{2}}/[0-9]{{2}}/([0-9]{{2}}){{1,2}}')
                THEN right('20' || accident_date[7:], 4) || '-' || accident_date[4:5] || '-' || accident_date[1:2]
        END AS DATE) AS accident_date,
        CASE WHEN regexp_full_match(accident_time, '[0-2][0-9](:[0-5][0-9]){{2}}') AND accident_time < '24'
            THEN accident_time END AS accident_time,
        CASE WHEN regexp_full_match(km, '[+-]?[0-9]+([.,][0-9]+)?')
                AND abs(try_cast(replace(km, ',', '.') AS DOUBLE)) < 99999.95
            THEN try_cast(replace(km, ',', '.') AS DECIMAL(6,1)) END AS km,
        {each(int_cast_template, ("road", "vehicles", "people", "injured", *COUNT_NAMES))}
    ), coalesce([{trim("p")} FOR p IN string_split(layout, ';') IF {trim("p")} <> ''], []) AS pieces
    FROM texts
), firsts AS (
    SELECT * FROM clean WHERE line_no = first_line
), accepted AS (
    SELECT * FROM firsts WHERE {each("@ IS NOT NULL", REQUIRED_NAMES, " AND ")}
)"""


def normalize_labels_sql(relation: str) -> str:
    """Build a subquery that replaces the labels in ``relation`` with their canonical spellings."""
    label_template = "coalesce((SELECT canonical FROM label_fixes WHERE column_name = '@' AND spelling = r.@), r.@) AS @"
    return f"(SELECT * REPLACE ({each(label_template, LABEL_NAMES)}) FROM {relation} r)"


STATE_NAME = "coalesce((SELECT description FROM catalog_entries WHERE catalog_name = 'state' AND code = state), state)"

# ``flat`` denormalises each stored accident with its location and child rows.
# ``facts`` holds the accidents within the calendar's range, as they appear in the star schema.
FACTS = f"""
geography AS (
    SELECT place_id, state, {STATE_NAME} AS state_name, city, road::INTEGER AS road, km
    FROM places JOIN cities USING (city_id) JOIN road_points USING (point_id)
), victims AS (
    SELECT accident_id, count(*) AS victim_rows, sum(quantity) AS quantity,
        {each("sum(quantity) FILTER (category = '@') AS @", COUNT_NAMES)}
    FROM accident_victims GROUP BY accident_id
), shapes AS (
    SELECT accident_id, list(layout ORDER BY layout) AS layouts FROM accident_layouts GROUP BY accident_id
), flat AS (
    SELECT *, light_injured + severe_injured AS injured, {each("@", COUNT_NAMES, " + ")} AS people
    FROM (
        SELECT * REPLACE (
            vehicles::INTEGER AS vehicles, coalesce(layouts, []) AS layouts,
            {each("coalesce(@, 0)::BIGINT AS @", ("victim_rows", "quantity"))},
            {each("coalesce(@, 0)::INTEGER AS @", COUNT_NAMES)}
        ), year(accident_date)::INTEGER AS accident_year,
            5 * accident_id::HUGEINT > 4 * (SELECT max(accident_id)::HUGEINT FROM accidents) AS in_last_fifth
        FROM accidents
        LEFT JOIN geography USING (place_id)
        LEFT JOIN victims USING (accident_id)
        LEFT JOIN shapes USING (accident_id)
    )
), facts AS (
    SELECT * REPLACE ({each("coalesce(nullif(@, ''), 'Não informado') AS @", LABEL_NAMES)})
    FROM flat WHERE accident_year BETWEEN 2000 AND 2035
)"""
