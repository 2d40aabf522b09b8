"""Brute-force DuckDB reference SQL for the mining queries. For approximate queries, it computes the exact values."""

from roadledger.plans.duckdb_sql import FACTS, LABEL_NAMES, each, round_half_up_sql

FEATURE_NAMES = (
    *("log_accidents", "lethality", "severe_rate", "mean_vehicles", "weekend_share"),
    *("night_share", "rain_share", "single_lane_share", "top_cause_share"),
)


def profiles(predicate: str = "true", group_by: str = "state, city") -> str:
    """Build the ``profiles`` CTE over the facts that match ``predicate``."""
    return f"""{FACTS}, profiles AS (
    SELECT {group_by}, count(*) AS accidents, ln(1 + count(*)) AS log_accidents,
        coalesce(sum(deaths) / nullif(sum(people), 0), 0) AS lethality,
        coalesce(sum(severe_injured) / nullif(sum(people), 0), 0) AS severe_rate,
        sum(vehicles) / count(*) AS mean_vehicles,
        count(*) FILTER (isodow(accident_date) > 5) / count(*) AS weekend_share,
        count(*) FILTER (day_phase IN ('Plena Noite', 'Anoitecer')) / count(*) AS night_share,
        count(*) FILTER (weather = 'Chuva') / count(*) AS rain_share,
        count(*) FILTER (lane_type = 'Simples') / count(*) AS single_lane_share,
        list_max(map_values(histogram(cause))) / count(*) AS top_cause_share
    FROM facts WHERE state IS NOT NULL AND {predicate} GROUP BY {group_by} HAVING count(*) >= 30
)"""


_Z_SCORE = "if(min(@) OVER () = max(@) OVER (), 0, (@ - avg(@) OVER ()) / stddev_pop(@) OVER ()) AS @"
_POINTS = f"{profiles()}, points AS (SELECT state, city, {each(_Z_SCORE, FEATURE_NAMES)} FROM profiles)"
_DISTANCE = f"sqrt({each('(a.@ - b.@) ** 2', FEATURE_NAMES, ' + ')})"

_ITEM = "if(@ IN ('Não informado', '(null)', 'Ignorada', 'Ignorado'), NULL, '@=' || @)"
_BASKETS = f"""baskets AS (
    SELECT accident_id, accident_year, state, city,
        list_sort(list_distinct([{each(_ITEM, LABEL_NAMES)}] || ['layout=' || l FOR l IN layouts])) AS basket
    FROM facts WHERE state IS NOT NULL
)"""
_BASKETS_BY_STATE = (
    "SELECT state AS segment, * FROM baskets SEMI JOIN profiles USING (state, city)"
)
_MEETS_THRESHOLDS = "20 * n >= total AND 10 * n >= 3 * n_a AND 10 * n::HUGEINT * total >= 11 * n_a::HUGEINT * n_c"
_RULE_METRICS = (
    "n / total AS support, n / n_a AS confidence, (n * total) / (n_a * n_c) AS lift"
)


def pair_rule_ctes(
    baskets_sql: str = _BASKETS_BY_STATE, predicate: str = "true"
) -> str:
    """Build CTEs over ``baskets_sql``: all directed ``pairs``, ``rules`` meeting the thresholds, and ``top_rules``."""
    return f"""{profiles(predicate)}, {_BASKETS}, segmented AS ({baskets_sql}), items AS (
    SELECT *, count(*) OVER (PARTITION BY segment, item) AS holders
    FROM (
        SELECT *, unnest(basket) AS item FROM (SELECT *, count(*) OVER (PARTITION BY segment) AS total FROM segmented)
    )
), pairs AS (
    SELECT a.segment, a.item AS antecedent, c.item AS consequent, a.total, a.holders AS n_a, c.holders AS n_c,
        count(*) AS n
    FROM items a JOIN items c USING (segment, accident_id) WHERE a.item <> c.item GROUP BY ALL
), rules AS (
    SELECT *, {_RULE_METRICS} FROM pairs WHERE total >= 50 AND {_MEETS_THRESHOLDS}
), top_rules AS (
    SELECT *, row_number() OVER (PARTITION BY segment ORDER BY lift DESC, antecedent, consequent)::INTEGER AS rank_no
    FROM (
        FROM rules QUALIFY 1 = row_number() OVER (
            PARTITION BY segment, list_sort([antecedent, consequent]) ORDER BY confidence DESC, antecedent
        )
    ) QUALIFY rank_no <= 15
)"""


def _itemset_ctes(max_items: int) -> str:
    """Build CTEs that count every subset of each basket's frequent items, up to size ``max_items``."""
    return f"""{pair_rule_ctes()}, trimmed AS (
    SELECT segment, total, basket, count(*) AS copies
    FROM (
        SELECT segment, total, list(item ORDER BY item) AS basket
        FROM items WHERE total >= 50 AND 20 * holders >= total GROUP BY segment, total, accident_id
    ) GROUP BY ALL
), itemsets AS (
    SELECT segment, total, list_filter(basket, lambda item, i: (subset >> (i - 1)) & 1 = 1) AS members,
        sum(copies)::BIGINT AS n
    FROM (SELECT *, unnest(range(1, 1 << len(basket))) AS subset FROM trimmed)
    WHERE bit_count(subset) <= {max_items} GROUP BY 1, 2, 3 HAVING 20 * n >= total
)"""


MINING_INPUT_REPORT = f"""
WITH {FACTS}
SELECT accident_year, sum(n)::BIGINT AS accidents, sum(laid_out)::BIGINT AS with_layout, count(*) AS cities,
    count(*) FILTER (n >= 30) AS eligible_cities, sum(if(n >= 30, n, 0))::BIGINT AS eligible_accidents
FROM (
    SELECT accident_year, state, city, count(*) AS n, count(*) FILTER (len(layouts) > 0) AS laid_out
    FROM facts WHERE state IS NOT NULL GROUP BY ALL
) GROUP BY accident_year"""

CITY_RISK_PROFILE = f"WITH {profiles()} FROM profiles"

STANDARDIZE_CITY_FEATURES = f"WITH {_POINTS} FROM points"

ASSIGN_NEAREST_CENTRE = f"""
WITH {_POINTS}, centres AS (SELECT state, {each("avg(@) AS @", FEATURE_NAMES)} FROM points GROUP BY state)
SELECT a.state, a.city, b.state AS nearest_state, {_DISTANCE} AS distance
FROM points a, centres b
QUALIFY row_number() OVER (PARTITION BY a.state, a.city ORDER BY round(distance, 10), b.state) = 1"""

SILHOUETTE_EXACT = f"""
WITH {_POINTS}, means AS (
    SELECT a.state, a.city, b.state AS other, avg({_DISTANCE}) AS mean
    FROM points a JOIN points b ON (a.state, a.city) <> (b.state, b.city) GROUP BY ALL
), sides AS (
    SELECT state, city, min(mean) FILTER (other = state) AS a, min(mean) FILTER (other <> state) AS b
    FROM points LEFT JOIN means USING (state, city) GROUP BY ALL
)
SELECT state, city, a AS own_distance, b AS other_distance,
    coalesce((b - a) / nullif(greatest(a, b), 0), 0) AS silhouette
FROM sides"""

TRUE_SEGMENT_SILHOUETTES = f"""
SELECT state AS segment, count(*) AS cities, avg(silhouette) AS silhouette_estimate
FROM ({SILHOUETTE_EXACT}) GROUP BY state"""

SEGMENT_HEAT_TABLE = f"""
WITH {profiles()}
SELECT *, (mean_value - min(mean_value) OVER w) / (max(mean_value) OVER w - min(mean_value) OVER w + 1e-9) AS scaled
FROM (
    SELECT state AS segment, feature, count(*) AS cities, avg(value) AS mean_value
    FROM (UNPIVOT profiles ON {each("@", FEATURE_NAMES[1:])} INTO NAME feature VALUE value) GROUP BY ALL
) WINDOW w AS (PARTITION BY feature)"""

BUILD_BASKETS = f"WITH {profiles()}, {_BASKETS} SELECT accident_id, state, city, basket FROM ({_BASKETS_BY_STATE})"

FREQUENT_ITEMSETS = f"""
WITH {_itemset_ctes(64)}
SELECT segment, array_to_string(members, ', ') AS itemset, len(members)::INTEGER AS item_count, n AS baskets,
    n / total AS support
FROM itemsets"""

ASSOCIATION_RULES_THREE_ITEMS = f"""
WITH {_itemset_ctes(3)}, splits AS (
    SELECT whole.segment, array_to_string(a.members, ', ') AS antecedent,
        array_to_string(c.members, ', ') AS consequent,
        whole.total, whole.n, a.n AS n_a, c.n AS n_c
    FROM (SELECT *, unnest(range(1, (1 << len(members)) - 1)) AS side FROM itemsets) whole
    JOIN itemsets a ON a.segment = whole.segment
        AND a.members = list_filter(whole.members, lambda item, i: (side >> (i - 1)) & 1 = 1)
    JOIN itemsets c ON c.segment = whole.segment
        AND c.members = list_filter(whole.members, lambda item, i: (side >> (i - 1)) & 1 = 0)
)
SELECT segment, antecedent, consequent, {_RULE_METRICS} FROM splits WHERE {_MEETS_THRESHOLDS}"""

TOP_RULES_PER_SEGMENT = f"""
WITH {pair_rule_ctes()}
SELECT segment, antecedent, consequent, rank_no, total AS segment_baskets, support, confidence, lift FROM top_rules"""

# The top rules' metrics, rounded to integer units of 0.0001.
ROUNDED_RULES = f"""stored_rules AS (
    SELECT * REPLACE (
        {round_half_up_sql("n", "total", 4)} AS support, {round_half_up_sql("n", "n_a", 4)} AS confidence,
        {round_half_up_sql("n * total", "n_a * n_c", 4)} AS lift
    ) FROM top_rules
)"""
STORED_RULES = f"{pair_rule_ctes()}, {ROUNDED_RULES}"

PUBLISH_MINING_TABLES = f"""
WITH {STORED_RULES}
SELECT row_number() OVER (ORDER BY segment, rank_no) AS rule_id, segment, total AS segment_baskets, antecedent,
    consequent, {each("(@::BIGINT * 0.0001)::DECIMAL(8,4) AS @", ("support", "confidence"))},
    (lift::BIGINT * 0.0001)::DECIMAL(10,4) AS lift
FROM stored_rules"""

_ROUND_TO_FOUR_DECIMALS = (
    "(floor(@ * 10000 + 0.500000001)::BIGINT * 0.0001)::DECIMAL(8,4) AS @"
)

PUBLISHED_CITY_SEGMENTS = f"""
WITH {profiles()}
SELECT state, city, state AS segment, accidents, {each(_ROUND_TO_FOUR_DECIMALS, FEATURE_NAMES[1:3])},
    (floor(mean_vehicles * 100 + 0.500000001)::BIGINT * 0.01)::DECIMAL(8,2) AS mean_vehicles,
    {each(_ROUND_TO_FOUR_DECIMALS, FEATURE_NAMES[4:])}
FROM profiles"""

EXPORTED_RULES_CSV = f"""
WITH {pair_rule_ctes()}
SELECT row_number() OVER (ORDER BY segment, rank_no) AS rule_id, segment, total AS segment_baskets, antecedent,
    consequent, support, confidence, lift
FROM top_rules"""

RULES_SEGMENT_VERSUS_WHOLE = f"""
WITH {pair_rule_ctes()}, singles AS (SELECT item, count(*) AS holders FROM items GROUP BY item), whole AS (
    SELECT antecedent, consequent, (SELECT count(*) FROM segmented) AS total, a.holders AS n_a, c.holders AS n_c,
        sum(n) AS n
    FROM pairs JOIN singles a ON a.item = antecedent JOIN singles c ON c.item = consequent
    GROUP BY antecedent, consequent, a.holders, c.holders
)
SELECT segment, antecedent, consequent, t.lift, {each("w.@ AS whole_@", ("support", "confidence", "lift"))},
    NOT w.holds AS local_only,
    count(*) OVER (PARTITION BY list_sort([antecedent, consequent]))::INTEGER AS segments_sharing
FROM top_rules t JOIN (SELECT *, {_RULE_METRICS}, {_MEETS_THRESHOLDS} AS holds FROM whole) w USING (antecedent, consequent)"""

RULE_STABILITY_ACROSS_YEARS = f"""
WITH {pair_rule_ctes("SELECT accident_year AS segment, * FROM baskets")}
SELECT antecedent, consequent, count(*)::INTEGER AS years_held, min(segment) AS first_year, max(segment) AS last_year,
    min(lift) AS min_lift, max(lift) AS max_lift
FROM rules GROUP BY ALL"""

TRUE_PAIR_SUPPORTS = f"""
WITH {pair_rule_ctes("SELECT 0 AS segment, * FROM baskets")}
SELECT antecedent AS item_a, consequent AS item_b, n / total AS support FROM pairs WHERE antecedent < consequent"""
