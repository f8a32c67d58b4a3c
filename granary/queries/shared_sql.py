"""DuckDB SQL fragments shared by the `_sql` modules.

DuckDB reformats JSON numbers, and its JSON paths resolve duplicate keys to the first occurrence. The SQL compensates
only in document envelopes, so it assumes conventionally formatted numbers. Edge cases are checked against plain Python.
"""

RUN_TIME = "TIMESTAMPTZ '2024-03-01 00:00:00+00'"
AUDITED_FOLDERS = (
    "('grower', 'farm', 'field', 'country', 'county', 'state', 'organization')"
)
PII_FOLDERS = "('farm', 'field', 'grower', 'organization')"


def strict_json(content: str) -> str:
    """Build SQL that parses JSON, or yields null if invalid. DuckDB alone accepts trailing commas, NaN and Infinity."""
    without_strings = rf"""regexp_replace({content}, '"(\\.|[^"\\])*"', '0', 'g')"""
    is_nonstandard = rf"regexp_matches({without_strings}, '(?i),\s*[\]}}]|nan|inf')"
    return f"CASE WHEN json_valid({content}) AND NOT {is_nonstandard} THEN {content}::JSON END"


def last_member(json_expr: str, key_expr: str) -> str:
    pairs = f"list_zip(json_keys({json_expr}), json_extract({json_expr}, '$.*'))"
    return f"list_filter({pairs}, lambda pair: pair[1] = {key_expr})[-1][2]"


def _extract_typed(json_expr: str, path: str, types: str) -> str:
    return f"CASE WHEN json_type({json_expr}, '{path}') IN ({types}) THEN json_extract_string({json_expr}, '{path}') END"


def string(json_expr: str, path: str = "$") -> str:
    return _extract_typed(json_expr, path, "'VARCHAR'")


def extract_integer(json_expr: str, path: str = "$") -> str:
    digits = _extract_typed(json_expr, path, "'BIGINT', 'UBIGINT'")
    return f"TRY_CAST({digits} AS BIGINT)"


def number(json_expr: str, path: str = "$") -> str:
    return _extract_typed(json_expr, path, "'BIGINT', 'UBIGINT', 'DOUBLE'")


def identifier(json_expr: str, path: str = "$") -> str:
    return _extract_typed(json_expr, path, "'VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE'")


def text(json_expr: str, path: str = "$") -> str:
    return _extract_typed(
        json_expr, path, "'VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN'"
    )


def extract_text_columns(json_expr: str, members: str, prefix: str = "") -> str:
    """Build a select list with one text column for each space-separated name in `members`."""
    return ", ".join(
        f'{text(json_expr, "$." + member)} AS "{prefix}{member.lower()}"'
        for member in members.split()
    )


def extract_quantity(json_expr: str, path: str) -> str:
    digits = rf"regexp_extract({string(json_expr, path)}, '^\d+(\.\d+)?$')"
    return f"TRY_CAST(coalesce({number(json_expr, path)}, {digits}) AS DOUBLE)"


def kind(json_expr: str) -> str:
    return (
        f"CASE json_type({json_expr}) WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string' "
        "WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END"
    )


def canonical_json(json_expr: str) -> str:
    return f"json_normalize({json_expr})"


def document_files(source: str, prefix: str = "vendor/export/raw/") -> str:
    rel_key = f"object_key[{len(prefix) + 1}:]"
    return f"""
    SELECT *, split_part({rel_key}, '/', 1) AS folder, {rel_key}[strpos({rel_key}, '/') + 1:] AS fname FROM {source}
    WHERE starts_with(object_key, '{prefix}') AND object_key LIKE '%json'
        AND len(string_split({rel_key}, '/')) IN (2, 3)"""


def parse_documents_sql(source: str) -> str:
    return f"""
    SELECT *, {identifier("id_value")} AS id FROM (
        SELECT *, {last_member("entity", "'id'")} AS id_value FROM (
            SELECT *, {last_member("document", "folder")} AS entity FROM (
                SELECT *, {strict_json("content")} AS document FROM {source})))"""


def greedy_chunks_cte(source: str, limit_bytes: int) -> str:
    """Build the `chunked` CTE, which assigns each row of `source` to a chunk. Requires WITH RECURSIVE."""
    return f"""
placed AS (
    SELECT * REPLACE (coalesce(size, 0) AS size),
           (sum(coalesce(size, 0)) OVER in_order - coalesce(size, 0))::BIGINT AS start_offset
    FROM {source} WINDOW in_order AS (PARTITION BY folder ORDER BY fname)),
borders AS (
    SELECT DISTINCT folder, 0::BIGINT AS chunk, 0::BIGINT AS border FROM placed
    UNION ALL
    SELECT folder, chunk + 1, min(start_offset) FROM borders JOIN placed USING (folder)
    WHERE start_offset > border + {limit_bytes} GROUP BY ALL),
chunked AS (
    SELECT placed.*, chunk
    FROM placed ASOF JOIN borders ON placed.folder = borders.folder AND start_offset >= border)"""


FILES_CTE = f"files AS ({document_files('lake_objects')})"

DOCUMENTS_CTES = f"""{FILES_CTE},
parsed AS ({parse_documents_sql("files")}),
valid AS (SELECT * FROM parsed WHERE id IS NOT NULL)"""


def deliveries_cte(table: str) -> str:
    return rf"""
deliveries AS (
    SELECT *, {string("notice", "$.Records[0].s3.object.key")} AS object_key,
           {extract_integer("notice", "$.Records[0].s3.object.size")} AS announced_size,
           CASE WHEN regexp_full_match(first_receive_ms, '\d{{1,13}}') THEN first_receive_ms::BIGINT END AS received_ms
    FROM (SELECT *, {strict_json("body")} AS notice FROM {table}))"""


DELIVERIES_CTE = deliveries_cte("lake_messages")

RECORDS_CTES = rf"""
arrays AS (
    SELECT *, split_part(object_key, '/', 1) AS folder, split_part(object_key, '/', -1) AS file_name,
           left(object_key, length(object_key) - length(file_name)) AS directory, {strict_json("content")} AS document,
           coalesce(json_type(document) = 'ARRAY', false) AS is_array
    FROM record_files),
dated AS (
    SELECT *, split_part(file_name, '_', 1) AS kind, list_position(['FULL', 'DELTA', 'UPDATE'], kind) AS kind_rank,
           regexp_extract(file_name, '^(FULL|DELTA|UPDATE)_(\d\d-\d\d-\d{{4}})\.json$', 2) AS date_text,
           try_strptime(date_text, '%m-%d-%Y')::DATE AS file_date
    FROM arrays WHERE file_date IS NOT NULL),
fulls AS (
    SELECT *, row_number() OVER (PARTITION BY directory ORDER BY file_date DESC) AS age FROM dated WHERE kind = 'FULL'),
chosen AS (
    SELECT * FROM dated QUALIFY file_date >= max(file_date) FILTER (kind = 'FULL') OVER (PARTITION BY directory)),
usable AS (SELECT * FROM chosen QUALIFY bool_and(is_array) OVER (PARTITION BY directory)),
elements AS (
    SELECT object_key, folder, unnest(items) AS record, (generate_subscripts(items, 1) - 1)::INT AS pos
    FROM (SELECT *, json_extract(document, '$[*]') AS items FROM arrays WHERE is_array)),
records AS (
    SELECT *, CASE WHEN folder = 'user' THEN {text("record", "$.Eid")} ELSE {text("record", "$.Id")} END AS record_id
    FROM elements WHERE json_type(record) = 'OBJECT'),
loaded AS (SELECT records.*, file_date, kind_rank FROM records JOIN usable USING (object_key)),
users AS (SELECT * FROM records WHERE object_key LIKE 'user/%json')"""
