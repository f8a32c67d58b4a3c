"""DuckDB SQL equivalents of the queries in `granary.queries.documents`."""

from granary.queries import shared_sql as sql
from granary.queries.shared_sql import (
    AUDITED_FOLDERS,
    DOCUMENTS_CTES,
    PII_FOLDERS,
    RUN_TIME,
)

_BULK_WINNER = (
    f"if(folder IN {AUDITED_FOLDERS}, arg_max(content, fname), arg_min(content, fname))"
)
_NEW_ROW_COLUMNS = f"""
folder, id, {_BULK_WINNER} AS json, {RUN_TIME} AS appended_at, if(folder IN {AUDITED_FOLDERS}, {RUN_TIME}, NULL) AS updated_at,
NULL::VARCHAR AS external_id, NULL::TIMESTAMPTZ AS reconciled_at, if(folder IN {AUDITED_FOLDERS}, false, NULL) AS is_rejected"""


def _listed_files_ctes(prefix: str) -> str:
    return f"""
named AS (
    SELECT folder, fname, m.size, content
    FROM file_manifest m LEFT JOIN lake_objects ON object_key = {prefix} || folder || '/' || fname),
listed AS ({sql.parse_documents_sql("named")})"""


_LISTED_RAW_CTES = _listed_files_ctes("'vendor/export/raw/'")
_LISTED_MASKED_CTES = _listed_files_ctes(
    f"if(folder IN {PII_FOLDERS}, 'vendor/obfuscated_data/', 'vendor/export/raw/')"
)

BULK_DOCUMENT_LOAD = f"WITH {_LISTED_RAW_CTES} SELECT {_NEW_ROW_COLUMNS} FROM listed WHERE id IS NOT NULL GROUP BY folder, id"

BULK_DOCUMENT_LOAD_MASKED = f"""
WITH {_LISTED_MASKED_CTES} SELECT {_NEW_ROW_COLUMNS} FROM listed WHERE id IS NOT NULL GROUP BY folder, id"""

BULK_DOCUMENT_LOAD_FIRST_WINS = f"""
WITH {_LISTED_RAW_CTES}
SELECT folder, id, arg_min(content, fname) AS json, {RUN_TIME} AS appended_at
FROM listed WHERE id IS NOT NULL GROUP BY folder, id"""

FOLDER_COMPACTION = f"""
WITH RECURSIVE {DOCUMENTS_CTES}, {sql.greedy_chunks_cte("parsed", 1_500_000_000)}
SELECT folder, chunk, count(*) AS n_files, sum(size)::BIGINT AS total_bytes,
       count(*) FILTER (json_type(document) = 'OBJECT') AS n_lines, count(DISTINCT id) AS n_ids
FROM chunked GROUP BY ALL"""

DOCUMENT_QUARANTINE = f"""
WITH {DOCUMENTS_CTES}
SELECT folder, fname,
       CASE WHEN content IS NULL THEN 'unreadable' WHEN content = '""' THEN 'empty'
            WHEN document IS NULL THEN 'malformed'
            WHEN json_type(entity) = 'OBJECT' THEN 'no_id' ELSE 'no_envelope' END AS reason,
       content
FROM parsed WHERE id IS NULL"""

MERGE_DOCUMENTS_AUDIT_RESET = f"""
WITH {DOCUMENTS_CTES}, offered AS (SELECT {_NEW_ROW_COLUMNS} FROM valid GROUP BY folder, id)
SELECT * FROM (
    SELECT offered.*, if(s.id IS NULL, 'inserted', 'updated') AS action
    FROM offered LEFT JOIN stored_documents s USING (folder, id)
    UNION ALL SELECT *, 'kept' FROM stored_documents ANTI JOIN offered USING (folder, id))
WHERE folder IN {AUDITED_FOLDERS}"""

MERGE_DOCUMENTS_INSERT_IGNORE = f"""
WITH {DOCUMENTS_CTES}, offered AS (SELECT {_NEW_ROW_COLUMNS} FROM valid GROUP BY folder, id)
SELECT folder, id, if(s.id IS NULL, o.json, s.json) AS json,
       if(s.id IS NULL, o.appended_at, s.appended_at) AS appended_at,
       CASE WHEN s.id IS NULL THEN 'inserted' WHEN o.id IS NULL THEN 'kept' ELSE 'ignored' END AS action
FROM offered o FULL JOIN stored_documents s USING (folder, id) WHERE folder NOT IN {AUDITED_FOLDERS}"""

INCREMENTAL_DOCUMENT_LOAD = f"""
WITH {DOCUMENTS_CTES},
newest_due AS (
    SELECT v.* FROM valid v ANTI JOIN file_manifest m
        ON v.folder = m.folder AND v.fname = m.fname AND v.size = m.size
            AND m.date >= date_trunc('second', last_modified)
    QUALIFY row_number() OVER (PARTITION BY folder, id ORDER BY last_modified DESC, fname DESC) = 1)
SELECT folder, id, if(action = 'kept', json, content) AS json,
       if(action = 'kept', appended_at, {RUN_TIME}) AS appended_at,
       action
FROM (
    SELECT *, CASE WHEN s.id IS NULL THEN 'inserted' WHEN d.id IS NULL OR appended_at > last_modified THEN 'kept'
                   ELSE 'updated' END AS action
    FROM newest_due d FULL JOIN stored_documents s USING (folder, id))"""

DECLARED_SCHEMA_DRIFT = rf"""
WITH RECURSIVE {DOCUMENTS_CTES},
flattened AS (
    SELECT folder, regexp_extract(statement, '(?s)STRUCT<(.*)', 1) AS body FROM table_statements
    UNION SELECT folder, regexp_replace(body, '<[^<>]*>|\([^()]*\)', '') FROM flattened),
declared AS (
    SELECT DISTINCT folder, unnest(regexp_extract_all(split_part(body, '>', 1), '(\w+)`?\s*:', 1)) AS member
    FROM flattened WHERE regexp_matches(body, '^[^<]*>')),
present AS (
    SELECT folder, member, count(*) AS n_files, min(last_modified) AS first_seen
    FROM (SELECT folder, last_modified, unnest(list_distinct(json_keys(entity))) AS member FROM parsed)
    WHERE folder IN (SELECT folder FROM declared) GROUP BY ALL)
SELECT folder, member,
       CASE WHEN d.member IS NULL THEN 'undeclared' WHEN n_files IS NULL THEN 'unused' ELSE 'ok' END AS status,
       coalesce(n_files, 0) AS n_files, first_seen
FROM declared d FULL JOIN present USING (folder, member)"""

_VERSIONS_CTE = (
    f"versions AS (SELECT *, {sql.canonical_json('document')} AS version FROM valid)"
)

DUPLICATE_DOCUMENT_IDS = f"""
WITH {DOCUMENTS_CTES}, {_VERSIONS_CTE}
SELECT folder, id, count(*) AS n_files, count(DISTINCT owner_id) AS n_owners, count(DISTINCT version) AS n_versions,
       min(fname) AS first_fname, max(fname) AS last_fname,
       arg_min(version, fname) <> arg_max(version, fname) AS policy_matters
FROM versions GROUP BY folder, id HAVING count(*) > 1"""

DOCUMENT_TABLE_RECONCILE = f"""
WITH {DOCUMENTS_CTES}, {_VERSIONS_CTE},
stored AS (SELECT *, {sql.canonical_json(sql.strict_json("json"))} AS version FROM stored_documents)
SELECT folder, id,
       CASE WHEN count(s.id) = 0 THEN 'not_loaded' WHEN count(v.id) = 0 THEN 'orphaned' ELSE 'stale' END AS problem,
       count(v.id) AS n_files, max(last_modified) AS newest_file_at, max(appended_at) AS appended_at
FROM versions v FULL JOIN stored s USING (folder, id)
GROUP BY 1, 2 HAVING count(*) FILTER (v.version = s.version) = 0"""

ORPHAN_DOCUMENTS = f"""
WITH {DOCUMENTS_CTES},
parents(folder, parent_folder) AS (
    VALUES ('grower', 'organization'), ('farm', 'grower'), ('field', 'farm'), ('field_event', 'field')),
children AS (
    SELECT folder, fname, id, parent_folder, {sql.identifier("parent")} AS parent_id
    FROM (SELECT *, {sql.last_member("entity", "parent_folder || '_id'")} AS parent
        FROM valid JOIN parents USING (folder)))
SELECT * FROM children c ANTI JOIN valid v ON v.folder = c.parent_folder AND v.id = c.parent_id
WHERE parent_id IS NOT NULL"""

GROWER_ACREAGE_ROLLUP = f"""
WITH {DOCUMENTS_CTES},
latest AS (SELECT folder, id, arg_max(entity, fname) AS entity FROM valid GROUP BY ALL),
farms AS (SELECT id AS farm_id, {sql.extract_text_columns("entity", "grower_id")} FROM latest WHERE folder = 'farm'),
fields AS (
    SELECT id AS field_id, {sql.extract_text_columns("entity", "farm_id")}, {sql.extract_quantity("entity", "$.acres")} AS acres
    FROM latest WHERE folder = 'field')
SELECT grower_id, count(DISTINCT farm_id) AS n_farms, count(field_id) AS n_fields,
       coalesce(sum(acres), 0) AS total_acres
FROM (SELECT id AS grower_id FROM latest WHERE folder = 'grower')
LEFT JOIN farms USING (grower_id) LEFT JOIN fields USING (farm_id) GROUP BY ALL"""

RECONCILIATION_BACKLOG = f"""
SELECT folder, count(*) FILTER (state = 'pending') AS n_pending, count(*) FILTER (state = 'matched') AS n_matched,
       count(*) FILTER (state = 'rejected') AS n_rejected,
       min(appended_at) FILTER (state = 'pending') AS oldest_pending,
       avg((epoch_us(reconciled_at) - epoch_us(appended_at)) / 3.6e9) AS mean_wait_hours
FROM (
    SELECT *, CASE WHEN is_rejected THEN 'rejected'
                   WHEN reconciled_at IS NOT NULL AND external_id IS NOT NULL THEN 'matched'
                   ELSE 'pending' END AS state
    FROM stored_documents WHERE folder IN {AUDITED_FOLDERS})
GROUP BY folder"""
