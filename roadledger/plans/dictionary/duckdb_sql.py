"""Expected results of the data dictionary queries, expressed in DuckDB SQL."""

from roadledger.plans.duckdb_sql import each

_KIND_CTES = each(
    "@s AS (FROM dict_entries WHERE kind = '@')",
    (
        "source_table",
        "source_field",
        "subject",
        "dw_table",
        "dw_field",
        "external",
        "external_content",
        "algorithm",
    ),
)


def _lineage_paths_sql(seed_sql: str) -> str:
    """Build CTEs ending in ``paths``: the minimum ``hops`` from each ``root`` to each ``field`` over acyclic paths."""
    return f"""RECURSIVE {_KIND_CTES}, edges AS (
    FROM dict_lineage WHERE target_field_id IN (SELECT entry_id FROM dw_fields)
), walk(root, field, seen) AS (
    SELECT DISTINCT root, target_field_id, [target_field_id] FROM ({seed_sql})
    UNION ALL
    SELECT DISTINCT root, target_field_id, list_append(seen, target_field_id)
    FROM walk JOIN edges ON dw_field_id = field WHERE NOT list_contains(seen, target_field_id)
), paths AS (
    SELECT root, field, min(len(seen))::INTEGER AS hops FROM walk GROUP BY ALL
)"""


LOAD_DATA_DICTIONARY = f"""
WITH {_KIND_CTES}
SELECT {each("(SELECT count(*) FROM @) AS @", ("dw_tables", "dw_fields", "source_tables", "algorithms"))},
    (SELECT count(*) FROM dict_lineage) AS lineage_rows"""

LINEAGE_LISTING = f"""
WITH {_KIND_CTES}
SELECT edge_id, s.name AS subject, t.name AS target_table, f.name AS target_field, f.role,
    CASE
        WHEN source_field_id IS NOT NULL THEN 'Transacional: ' || st.name || '.' || sf.name
        WHEN dw_field_id IS NOT NULL THEN 'DW: ' || wt.name || '.' || wf.name
        WHEN external_content_id IS NOT NULL THEN 'Externo: ' || x.name
        ELSE '-'
    END AS origin,
    coalesce(a.name, '(cópia direta, sem transformação)') AS algorithm
FROM dict_lineage
JOIN dw_fields f ON f.entry_id = target_field_id
JOIN dw_tables t ON t.entry_id = f.parent_id
JOIN subjects s ON s.entry_id = t.parent_id
LEFT JOIN source_fields sf ON sf.entry_id = source_field_id
LEFT JOIN source_tables st ON st.entry_id = sf.parent_id
LEFT JOIN dw_fields wf ON wf.entry_id = dw_field_id
LEFT JOIN dw_tables wt ON wt.entry_id = wf.parent_id
LEFT JOIN external_contents xc ON xc.entry_id = external_content_id
LEFT JOIN externals x ON x.entry_id = xc.parent_id
LEFT JOIN algorithms a ON a.entry_id = algorithm_id"""

DICTIONARY_TABLES = """
SELECT t.entry_id AS table_id, if(t.kind = 'dw_table', 'warehouse', 'source') AS layer, o.name AS owner_name,
    t.name AS table_name, t.role, t.grain, t.cadence, t.description,
    (SELECT count(*) FROM dict_entries f WHERE f.parent_id = t.entry_id AND f.kind = replace(t.kind, 'table', 'field'))
        AS field_count
FROM dict_entries t JOIN dict_entries o ON o.entry_id = t.parent_id
WHERE (t.kind, o.kind) IN (('dw_table', 'subject'), ('source_table', 'system'))"""

DICTIONARY_FIELDS = """
SELECT f.entry_id AS field_id, if(f.kind = 'dw_field', 'warehouse', 'source') AS layer, t.name AS table_name,
    f.name AS field_name, f.role, f.data_type, f.size, f.decimals, f.description,
    if(f.kind = 'dw_field', (SELECT count(*) FROM dict_lineage WHERE target_field_id = f.entry_id), NULL) AS edges_in,
    if(
        f.kind = 'dw_field',
        (SELECT count(*) FROM dict_lineage WHERE dw_field_id = f.entry_id),
        (SELECT count(*) FROM dict_lineage WHERE source_field_id = f.entry_id)
    ) AS edges_out
FROM dict_entries f JOIN dict_entries t ON t.entry_id = f.parent_id
WHERE (f.kind, t.kind) IN (('dw_field', 'dw_table'), ('source_field', 'source_table'))"""

DICTIONARY_ALGORITHMS = """
SELECT entry_id AS algorithm_id, name AS algorithm_name, description, code_ref, count(edge_id) AS edges,
    count(DISTINCT target_field_id) AS target_fields
FROM dict_entries LEFT JOIN dict_lineage l ON l.algorithm_id = entry_id WHERE kind = 'algorithm' GROUP BY ALL"""

CHECK_LINEAGE_RULES = f"""
WITH {_KIND_CTES}, judged AS (
    SELECT edge_id,
        list_count([source_field_id, dw_field_id, external_content_id]) = 0 AS no_origin,
        list_count([source_field_id, dw_field_id, external_content_id]) > 1 AS many_origins,
        (source_field_id IS NOT NULL AND source_field_id NOT IN (SELECT entry_id FROM source_fields))
            OR (dw_field_id IS NOT NULL AND dw_field_id NOT IN (SELECT entry_id FROM dw_fields))
            OR (external_content_id IS NOT NULL AND external_content_id NOT IN (SELECT entry_id FROM external_contents))
            AS bad_origin,
        target_field_id NOT IN (SELECT entry_id FROM dw_fields) AS bad_target,
        algorithm_id IS NOT NULL AND algorithm_id NOT IN (SELECT entry_id FROM algorithms) AS bad_algorithm,
        edge_id > min(edge_id) OVER (
            PARTITION BY target_field_id, source_field_id, dw_field_id, external_content_id, algorithm_id
        ) AS "repeat"
    FROM dict_lineage
)
SELECT edge_id, problem FROM (UNPIVOT judged ON COLUMNS(* EXCLUDE edge_id) INTO NAME problem VALUE found) WHERE found"""

DICTIONARY_LOAD_FINDINGS = f"""
SELECT NULL::BIGINT AS entry_id, edge_id, problem FROM ({CHECK_LINEAGE_RULES})
UNION ALL
SELECT e.entry_id, NULL, 'bad_parent'
FROM dict_entries e
JOIN (
    VALUES ('source_table', 'system'), ('source_field', 'source_table'), ('dw_table', 'subject'),
        ('dw_field', 'dw_table'), ('external_content', 'external')
) owners(kind, owner) USING (kind)
WHERE NOT EXISTS (FROM dict_entries o WHERE o.entry_id = e.parent_id AND o.kind = owner)
UNION ALL
SELECT entry_id, NULL, 'bad_role' FROM dict_entries
WHERE kind = 'dw_table' AND coalesce(role, '') NOT IN ('Dimensão', 'Fato', 'Corporativo')
    OR kind = 'dw_field' AND coalesce(role, '') NOT IN ('PK', 'FK', 'Atributo')"""

_FROM_ROOTS = """
    SELECT entry_id AS root, target_field_id FROM edges JOIN source_fields ON entry_id = source_field_id
    UNION ALL SELECT entry_id, target_field_id FROM edges JOIN external_contents ON entry_id = external_content_id"""

TRACE_FIELD_ORIGINS = f"""
WITH {_lineage_paths_sql(_FROM_ROOTS)}
SELECT field AS field_id, root AS root_id, kind AS root_kind, hops FROM paths JOIN dict_entries ON entry_id = root"""

SOURCE_TABLE_IMPACT = f"""
WITH {_lineage_paths_sql("SELECT parent_id AS root, target_field_id FROM edges JOIN source_fields ON entry_id = source_field_id")}
SELECT s.entry_id AS table_id, s.name AS table_name, count(field) AS fields_reached,
    count(DISTINCT t.entry_id) AS tables_reached, coalesce(max(hops), 0) AS depth
FROM source_tables s
LEFT JOIN paths ON root = s.entry_id
LEFT JOIN dw_fields f ON f.entry_id = field
LEFT JOIN dw_tables t ON t.entry_id = f.parent_id
GROUP BY ALL"""
