"""DuckDB SQL equivalents of the dashboard card queries, using their default filters."""

from roadledger.plans.duckdb_sql import FACTS, LETHALITY_PCT, each, round_half_up_sql
from roadledger.plans.mining.duckdb_sql import (
    ROUNDED_RULES,
    STORED_RULES,
    pair_rule_ctes,
    profiles,
)

_RECENT_FILTER = "accident_date BETWEEN '2024-01-01' AND '2025-06-30'"
_KPI_AGGREGATES = f"""count(*) AS accidents, {each("sum(@)::BIGINT AS @", ("deaths", "injured", "vehicles"))},
    {LETHALITY_PCT} AS lethality_pct"""
_METRICS = (
    *("lethality", "severe_rate", "weekend_share", "night_share"),
    *("rain_share", "single_lane_share", "top_cause_share"),
)


def _top_ten_sql(column: str, alias: str, agg_expr: str, predicate: str) -> str:
    return f"""
    SELECT {column}, row_number() OVER (ORDER BY {agg_expr} DESC, {column})::INTEGER AS rank_no,
        {agg_expr}::BIGINT AS {alias}
    FROM facts WHERE {column} IS NOT NULL AND {predicate} GROUP BY {column} QUALIFY rank_no <= 10"""


KPI_TOTALS = f"""
WITH {FACTS}
SELECT 'none' AS filter_name, {_KPI_AGGREGATES} FROM facts
UNION ALL SELECT 'from', {_KPI_AGGREGATES} FROM facts WHERE accident_date >= '2024-01-01'
UNION ALL SELECT 'period', {_KPI_AGGREGATES} FROM facts WHERE {_RECENT_FILTER}
UNION ALL SELECT 'state', {_KPI_AGGREGATES} FROM facts WHERE state = 'VL'
UNION ALL SELECT 'both', {_KPI_AGGREGATES} FROM facts WHERE {_RECENT_FILTER} AND state = 'VL'"""

STATE_SUMMARY = f"WITH {FACTS} SELECT state, state_name, {_KPI_AGGREGATES} FROM facts WHERE state IS NOT NULL GROUP BY ALL"

DEATHS_BY_STATE = f"""
WITH {FACTS}
SELECT state, sum(deaths)::BIGINT AS deaths FROM facts WHERE state IS NOT NULL AND {_RECENT_FILTER} GROUP BY ALL"""

TOP_STATES_BY_ACCIDENTS = (
    f"WITH {FACTS} {_top_ten_sql('state', 'accidents', 'count(*)', _RECENT_FILTER)}"
)

TOP_ROADS_BY_DEATHS = (
    f"WITH {FACTS} {_top_ten_sql('road', 'deaths', 'sum(deaths)', 'true')}"
)

_KNOWN_CAUSE_FILTER = f"{_RECENT_FILTER} AND cause <> 'Não informado'"

TOP_CAUSES = f"WITH {FACTS} {_top_ten_sql('cause', 'accidents', 'count(*)', _KNOWN_CAUSE_FILTER)}"

ACCIDENTS_BY_MONTH = f"""
WITH {FACTS}
SELECT month(accident_date)::INTEGER AS month_no,
    ['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro', 'Outubro', 'Novembro',
        'Dezembro'][month(accident_date)] AS month_name,
    count(*) AS accidents
FROM facts WHERE state = 'VL' GROUP BY ALL"""

ACCIDENTS_BY_WEEKDAY = f"""
WITH {FACTS}
SELECT isodow(accident_date)::INTEGER AS weekday_no,
    ['Segunda', 'Terça', 'Quarta', 'Quinta', 'Sexta', 'Sábado', 'Domingo'][isodow(accident_date)] AS weekday_name,
    count(*) AS accidents
FROM facts GROUP BY ALL"""

ACCIDENTS_BY_CONDITION = f"""
WITH {FACTS}
SELECT card, label, count(*) AS accidents
FROM (UNPIVOT facts ON weather, day_phase, lane_type INTO NAME card VALUE label) WHERE {_RECENT_FILTER} GROUP BY ALL"""

REFRESH_DASHBOARD = f"""
WITH {FACTS}, chosen AS (FROM facts WHERE {_RECENT_FILTER} AND state = 'VL'), figures AS (
    FROM (SELECT COLUMNS(*)::DOUBLE FROM (SELECT {_KPI_AGGREGATES} FROM chosen))
    UNPIVOT INCLUDE NULLS (amount FOR label IN (accidents, deaths, injured, vehicles, lethality_pct))
)
SELECT 'kpi' AS card, label, amount FROM figures
UNION ALL SELECT 'state_summary', 'VL:' || label, amount FROM figures WHERE EXISTS (FROM chosen)
UNION ALL SELECT 'month', month(accident_date)::VARCHAR, count(*) FROM chosen GROUP BY 2
UNION ALL SELECT 'weekday', isodow(accident_date)::VARCHAR, count(*) FROM chosen GROUP BY 2
{each("UNION ALL SELECT '@', @, count(*) FROM chosen GROUP BY 2", ("weather", "day_phase", "lane_type"), " ")}
UNION ALL SELECT 'deaths_by_state', state, sum(deaths) FROM facts WHERE state IS NOT NULL AND {_RECENT_FILTER} GROUP BY 2
UNION ALL SELECT 'top_states', state, n FROM ({_top_ten_sql("state", "n", "count(*)", _RECENT_FILTER)})
UNION ALL SELECT 'top_causes', cause, n FROM ({_top_ten_sql("cause", "n", "count(*)", f"{_KNOWN_CAUSE_FILTER} AND state = 'VL'")})
UNION ALL SELECT 'top_roads', road::VARCHAR, n
FROM ({_top_ten_sql("road", "n", "sum(deaths)", f"{_RECENT_FILTER} AND state = 'VL'")})"""

REFRESH_DASHBOARD_AFTER_LOAD = REFRESH_DASHBOARD

_LABELLED = f"""ranked AS (
    SELECT segment, count(*) AS cities, count(*) OVER () AS segments,
        row_number() OVER (ORDER BY sum(lethality) / count(*) DESC, segment)::INTEGER AS rank_no,
        {each("sum(@) AS @", _METRICS)}
    FROM (SELECT segment, {each("floor(@ * 10000 + 0.500000001)::BIGINT AS @", _METRICS)} FROM members) GROUP BY segment
), segments AS (
    SELECT *, CASE segments
        WHEN 1 THEN 'Único grupo'
        WHEN 2 THEN if(rank_no = 1, 'Maior Letalidade', 'Menor Letalidade')
        ELSE 'Letalidade ' || CASE rank_no WHEN 1 THEN 'Mais Alta' WHEN segments THEN 'Mais Baixa'
            ELSE 'Intermediária' END
    END AS label
    FROM ranked
)"""
_SEGMENTS = f"members AS (SELECT state AS segment, * FROM profiles), {_LABELLED}"

SEGMENT_SIZES_CARD = f"WITH {profiles()}, {_SEGMENTS} SELECT segment, rank_no, label, cities FROM segments"

SEGMENT_RISK_CARD = f"""
WITH {profiles()}, {_SEGMENTS}
SELECT segment, metric, list_position([{each("'@'", _METRICS)}], metric) AS metric_no, rank_no, label,
    ({round_half_up_sql("total", "100 * cities", 1)} / 10)::DOUBLE AS pct
FROM (UNPIVOT segments ON {each("@", _METRICS)} INTO NAME metric VALUE total)"""

_TOP_RULES = f"""
SELECT segment,
    row_number() OVER (PARTITION BY segment ORDER BY r.lift DESC, antecedent, consequent)::INTEGER AS rule_no,
    s.rank_no, label, antecedent, consequent,
    {each("((@ + 5) // 10 / 10)::DOUBLE AS @_pct", ("support", "confidence"))},
    ((r.lift + 50) // 100 / 100)::DOUBLE AS lift
FROM stored_rules r JOIN segments s USING (segment) QUALIFY rule_no <= 5"""

SEGMENT_TOP_RULES_CARD = f"WITH {STORED_RULES}, {_SEGMENTS} {_TOP_RULES}"

_IN_2024 = "accident_year = 2024"
_CLUSTERED = "SELECT cluster_id AS segment, own.* FROM {} own JOIN clustered USING (state, city)".format

# Cluster cards for 2024. Requires a ``clustered`` table with each city's ``cluster_id``.
CARDS_OF_GIVEN_CLUSTERS = f"""
WITH {pair_rule_ctes(f"{_CLUSTERED('baskets')} WHERE {_IN_2024}", _IN_2024)}, {ROUNDED_RULES},
    members AS ({_CLUSTERED("profiles")}), {_LABELLED}
SELECT 'city' AS row_kind, segment AS cluster_id, rank_no, label, state, city FROM members JOIN segments USING (segment)
UNION ALL BY NAME SELECT 'size' AS row_kind, segment AS cluster_id, rank_no, label, cities FROM segments
UNION ALL BY NAME SELECT 'rule' AS row_kind, segment AS cluster_id, * EXCLUDE (segment) FROM ({_TOP_RULES})"""
