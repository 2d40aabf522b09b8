"""Output schemas for the mining job: fixed-precision dashboard tables and unrounded CSV exports."""

from roadledger.domain import CITY_COLUMNS
from roadledger.plans.mining.profiles import FEATURES, RISK_FEATURES
from roadledger.sources.table import Table, columns_of_type

_CITY_COLUMNS = {
    **columns_of_type("string", [*CITY_COLUMNS, "segment"]),
    "accidents": "bigint",
}
_RULE_COLUMNS = {
    "rule_id": "bigint",
    "segment": "string",
    "segment_baskets": "bigint",
    **columns_of_type("string", ["antecedent", "consequent"]),
}

CITY_SEGMENTS = Table(
    "city_segments",
    {
        **_CITY_COLUMNS,
        **columns_of_type("decimal(8,4)", RISK_FEATURES),
        "mean_vehicles": "decimal(8,2)",
    },
    key=CITY_COLUMNS,
)
SEGMENT_RULES = Table(
    "segment_rules",
    {
        **_RULE_COLUMNS,
        "support": "decimal(8,4)",
        "confidence": "decimal(8,4)",
        "lift": "decimal(10,4)",
    },
    key=("rule_id",),
)

CITY_EXPORT = Table(
    "city_segments",
    {**_CITY_COLUMNS, **columns_of_type("double", FEATURES)},
    key=CITY_COLUMNS,
)
RULE_EXPORT = Table(
    "segment_rules",
    {**_RULE_COLUMNS, **columns_of_type("double", ["support", "confidence", "lift"])},
    key=("rule_id",),
)
SILHOUETTES = Table(
    "silhouette_by_k",
    {"k": "int", "silhouette": "double", "chosen": "boolean"},
    key=("k",),
)
SEGMENT_PROFILES = Table(
    "segment_profiles",
    {
        "segment": "string",
        "feature": "string",
        "cities": "bigint",
        "mean_value": "double",
        "scaled": "double",
    },
    key=("segment", "feature"),
)
