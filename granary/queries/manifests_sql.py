"""DuckDB SQL equivalents of the queries in `granary.queries.manifests`."""

from granary.queries.shared_sql import (
    FILES_CTE,
    PII_FOLDERS,
    RUN_TIME,
    document_files,
    greedy_chunks_cte,
)

_MANIFEST_COLUMNS = f"folder, fname, size, date_trunc('second', last_modified) AS date, {RUN_TIME} AS updated_at"
_CHUNKED_CTES = f"WITH RECURSIVE {greedy_chunks_cte('file_manifest', 100_000)}"

MANIFEST_REBUILD = f"WITH {FILES_CTE} SELECT {_MANIFEST_COLUMNS} FROM files"

MANIFEST_REBUILD_MASKED = f"""
WITH {FILES_CTE}, masked AS ({document_files("lake_objects", "vendor/obfuscated_data/")})
SELECT {_MANIFEST_COLUMNS} FROM files WHERE folder NOT IN {PII_FOLDERS}
UNION ALL SELECT {_MANIFEST_COLUMNS} FROM masked WHERE folder IN {PII_FOLDERS}"""

MANIFEST_INSERT_IGNORE = f"""
WITH {FILES_CTE}
SELECT folder, fname, size, date, updated_at, false AS inserted FROM file_manifest
UNION ALL SELECT {_MANIFEST_COLUMNS}, true FROM files ANTI JOIN file_manifest USING (folder, fname)"""

MANIFEST_SNAPSHOT_ROUNDTRIP = f"""
WITH {FILES_CTE} SELECT folder, fname, row_number() OVER (PARTITION BY folder ORDER BY fname) - 1 AS pos, size FROM files"""

MANIFEST_DRIFT = f"""
WITH {FILES_CTE}
SELECT folder, fname,
       CASE WHEN m.fname IS NULL THEN 'unlisted' WHEN f.fname IS NULL THEN 'gone' ELSE 'changed' END AS drift,
       m.size AS listed_size, f.size AS store_size, m.date AS listed_date,
       date_trunc('second', last_modified) AS store_date
FROM file_manifest m FULL JOIN files f USING (folder, fname)
WHERE NOT coalesce(listed_size = store_size AND listed_date >= store_date, false)"""

MASKED_COPY_COVERAGE = f"""
WITH {FILES_CTE}, masked AS ({document_files("lake_objects", "vendor/obfuscated_data/")})
SELECT folder, count(*) FILTER (m.last_modified >= f.last_modified) AS n_current,
       count(*) FILTER (m.last_modified < f.last_modified) AS n_outdated,
       count(*) - count(m.fname) AS n_without_copy, count(*) - count(f.fname) AS n_without_source
FROM files f FULL JOIN masked m USING (folder, fname) WHERE folder IN {PII_FOLDERS} GROUP BY 1"""

LISTING_TEXT_MANIFEST = r"""
SELECT fields[4] AS path, array_to_string(string_split(path, '/')[-2:], '/') AS fname,
       TRY_CAST(fields[3] AS BIGINT) AS size,
       timezone('UTC', try_strptime(fields[1] || ' ' || fields[2], '%Y-%m-%d %H:%M:%S')) AS date
FROM (SELECT regexp_extract_all(line, '[^ \t]+') AS fields FROM listing_lines)
WHERE regexp_full_match(array_to_string(fields, ' '), '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d \d{1,18} [^ ]*/[^ ]*')
  AND contains(path, 'json') AND date IS NOT NULL"""

LISTING_EXCLUSIONS = """
SELECT object_key,
       CASE WHEN NOT starts_with(object_key, 'vendor/export/raw/') THEN 'prefix'
            WHEN object_key NOT LIKE '%json' THEN 'suffix'
            WHEN len(string_split(object_key, '/')) < 5 THEN 'too_shallow'
            WHEN len(string_split(object_key, '/')) > 6 THEN 'too_deep' END AS reason,
       size
FROM lake_objects WHERE reason IS NOT NULL"""

SOURCE_URI_ROUTING = f"""
SELECT environment, folder, fname, masked, 'landing-example/' || object_key AS uri, 'landing-example' AS bucket,
       object_key,
       object_key IN (SELECT object_key FROM lake_objects) AS present
FROM (
    SELECT *, environment <> 'prd' AND folder IN {PII_FOLDERS} AS masked,
           if(masked, 'vendor/obfuscated_data/', 'vendor/export/raw/') || folder || '/' || fname AS object_key
    FROM (SELECT folder, fname, unnest(['dev', 'prd']) AS environment FROM file_manifest))"""

FOLDER_TOTALS = f"""
WITH {FILES_CTE}
SELECT folder, count(*) AS n_files, sum(size)::BIGINT AS total_bytes, count(content) AS n_read,
       coalesce(strlen(string_agg(content, chr(10))), 0) AS payload_bytes, sum(size) > 1000000000 AS needs_chunks
FROM files GROUP BY folder"""

READ_COMPLETENESS = """
SELECT folder, fname,
       CASE WHEN object_key IS NULL THEN 'missing' WHEN content IS NULL THEN 'unreadable'
            WHEN m.size <> strlen(content) THEN 'size_differs' END AS problem,
       m.size AS listed_size, strlen(content) AS read_bytes
FROM file_manifest m LEFT JOIN lake_objects ON object_key = 'vendor/export/raw/' || folder || '/' || fname
WHERE problem IS NOT NULL"""

CHUNK_PLAN_GREEDY = f"{_CHUNKED_CTES} SELECT folder, fname, size, chunk FROM chunked"

CHUNK_PLAN_BY_OFFSET = f"""
{_CHUNKED_CTES} SELECT folder, fname, size, start_offset, start_offset // 100000 AS chunk FROM placed"""

CHUNK_STATISTICS = f"""
{_CHUNKED_CTES}
SELECT *, total_bytes // n_files AS mean_bytes,
       CASE WHEN sum(total_bytes) OVER (PARTITION BY folder) > 100000
            THEN 1 + greatest(total_bytes // 50000, n_files // 10)
            ELSE 1 + least(total_bytes // 50000, n_files // 10) END AS n_partitions
FROM (
    SELECT folder, chunk, count(*) AS n_files, sum(size)::BIGINT AS total_bytes, max(size) AS max_bytes,
           min(size) AS min_bytes
    FROM chunked GROUP BY ALL)"""
