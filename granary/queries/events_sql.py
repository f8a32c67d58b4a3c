"""DuckDB SQL equivalents of the queries in `granary.queries.events`."""

from granary.queries import shared_sql as sql
from granary.queries.shared_sql import (
    AUDITED_FOLDERS,
    DELIVERIES_CTE,
    DOCUMENTS_CTES,
    FILES_CTE,
    RECORDS_CTES,
    RUN_TIME,
)

_ANNOUNCED_CTES = f"{DELIVERIES_CTE}, announced AS ({sql.document_files('deliveries')})"

NOTIFICATION_PARSE = f"""
WITH {DELIVERIES_CTE}
SELECT delivery_seq,
       CASE WHEN json_type(notice, '$.Records') = 'ARRAY'
            THEN json_array_length(notice, '$.Records')::INT END AS n_records,
       {sql.string("notice", "$.Records[0].s3.bucket.name")} AS bucket, object_key, announced_size AS size,
       segments[4] AS folder, if(len(segments) = 6, segments[5] || '/' || segments[6], segments[5]) AS fname,
       strftime(epoch_ms(received_ms), '%Y-%m-%d %H:%M:%S') AS received
FROM (SELECT *, string_split(object_key, '/') AS segments FROM deliveries)"""

MISSED_NOTIFICATIONS = f"""
WITH {DELIVERIES_CTE}, {FILES_CTE}
SELECT folder, fname, if(max(sent_at) IS NULL, 'never_announced', 'earlier_write_only') AS reason, last_modified,
       max(sent_at) AS last_sent_at
FROM files LEFT JOIN deliveries USING (object_key) WHERE last_modified >= (SELECT min(sent_at) FROM lake_messages)
GROUP BY folder, fname, last_modified HAVING count(*) FILTER (sent_at >= last_modified) = 0"""

MISENCODED_NOTIFICATIONS = f"""
WITH {DELIVERIES_CTE}
SELECT o.object_key, d.object_key AS announced_key, count(*) AS n_deliveries, max(delivery_seq) AS last_delivery_seq
FROM deliveries d JOIN lake_objects o ON o.object_key = try(url_decode(replace(d.object_key, '+', ' ')))
WHERE d.object_key NOT IN (SELECT object_key FROM lake_objects) GROUP BY ALL"""

EVENT_BULK_AGREEMENT = f"""
WITH {DELIVERIES_CTE}, {DOCUMENTS_CTES}
SELECT folder, count(*) FILTER (by_event = by_bulk) AS n_same, count(*) FILTER (by_event <> by_bulk) AS n_different,
       count(by_event) FILTER (by_bulk IS NULL) AS n_event_only,
       count(by_bulk) FILTER (by_event IS NULL) AS n_bulk_only,
       count(*) FILTER (by_event IS NULL AND by_bulk IS NULL) AS n_neither
FROM (
    SELECT folder, arg_max(valid.fname, delivery_seq) AS by_event,
           if(folder IN {AUDITED_FOLDERS}, max(m.fname), min(m.fname)) AS by_bulk
    FROM valid LEFT JOIN deliveries USING (object_key) LEFT JOIN file_manifest m USING (folder, fname)
    GROUP BY folder, id)
GROUP BY folder"""

STREAM_DOCUMENT_INGEST = f"""
WITH {DELIVERIES_CTE}, {DOCUMENTS_CTES},
arrived AS (SELECT folder, id, arg_max(content, delivery_seq) AS content FROM valid JOIN deliveries USING (object_key)
    GROUP BY ALL)
SELECT folder, id, coalesce(content, json) AS json, if(content IS NULL, appended_at, {RUN_TIME}) AS appended_at,
       updated_at, external_id, reconciled_at, is_rejected
FROM arrived FULL JOIN stored_documents USING (folder, id)"""

STREAM_MANIFEST_UPSERT = f"""
WITH {_ANNOUNCED_CTES}
SELECT folder, fname, announced_size AS size, to_timestamp(received_ms // 1000) AS date, {RUN_TIME} AS updated_at
FROM announced QUALIFY delivery_seq = max(delivery_seq) OVER (PARTITION BY object_key)
UNION ALL SELECT folder, fname, size, date, updated_at FROM file_manifest ANTI JOIN announced USING (folder, fname)"""

STREAM_NEWEST_VERSION_WINS = f"""
WITH {DELIVERIES_CTE}, {DOCUMENTS_CTES}
SELECT folder, id, fname, content AS json, sent_at, delivery_seq FROM valid JOIN deliveries USING (object_key)
QUALIFY row_number() OVER (PARTITION BY folder, id ORDER BY sent_at DESC, fname DESC, delivery_seq) = 1"""

STREAM_DEAD_LETTERS = f"""
WITH {_ANNOUNCED_CTES}, {DOCUMENTS_CTES}
SELECT delivery_seq, message_id, object_key,
       CASE WHEN notice IS NULL THEN 'bad_body' WHEN object_key IS NULL THEN 'no_key'
            WHEN object_key NOT IN (SELECT object_key FROM announced) THEN 'not_document'
            WHEN fname IS NULL THEN 'missing'
            WHEN content IS NULL THEN 'unreadable' WHEN content = '""' THEN 'empty' ELSE 'invalid' END AS reason,
       body
FROM deliveries LEFT JOIN parsed USING (object_key) WHERE id IS NULL"""

QUEUE_PULL_ACKNOWLEDGE = f"""
WITH {DELIVERIES_CTE}, {DOCUMENTS_CTES}
SELECT message_id, count(*) AS n_deliveries, count(id) > 0 AS acknowledged,
       min(delivery_seq) FILTER (id IS NOT NULL) AS ack_seq, arg_min(folder, delivery_seq) AS folder,
       arg_min(id, delivery_seq) AS id
FROM deliveries LEFT JOIN valid USING (object_key) GROUP BY message_id"""

STREAM_REDELIVERY_DEDUP = f"WITH {DELIVERIES_CTE} SELECT DISTINCT message_id, sent_at, body, object_key FROM deliveries"

STREAM_HOURLY_ARRIVALS = f"""
WITH {_ANNOUNCED_CTES}
SELECT folder, to_timestamp(epoch_ms(sent_at) // 3600000 * 3600) AS hour_start, count(*) AS n_deliveries,
       coalesce(sum(announced_size), 0)::BIGINT AS total_bytes,
       max(received_ms - epoch_us(sent_at) // 1000) AS max_delay_ms
FROM announced GROUP BY ALL"""

STREAM_REWRITE_BURSTS = f"""
WITH {DELIVERIES_CTE},
paused AS (
    SELECT *, epoch_us(sent_at) - epoch_us(lag(sent_at)
           OVER (PARTITION BY object_key ORDER BY sent_at)) > 600000000 AS opens
    FROM deliveries WHERE object_key IS NOT NULL)
SELECT object_key, min(sent_at) AS first_sent, max(sent_at) AS last_sent, count(DISTINCT message_id) AS n_messages,
       count(*) AS n_deliveries
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY object_key ORDER BY sent_at) AS burst FROM paused)
GROUP BY object_key, burst HAVING n_messages > 1"""

STREAM_DELTA_APPLY = f"""
WITH {RECORDS_CTES},
applied AS (
    SELECT * FROM dated WHERE folder = 'farm' AND is_array
    QUALIFY file_date >= max(file_date) FILTER (kind = 'FULL') OVER (PARTITION BY directory))
SELECT directory, {sql.extract_text_columns("record", "Id Name AccountId Acres Active")}, object_key AS source_file
FROM records JOIN applied USING (object_key) WHERE record_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY directory, record_id ORDER BY file_date DESC, kind_rank DESC, pos DESC) = 1"""

STREAM_NDJSON_APPEND = f"""
WITH {DOCUMENTS_CTES}
SELECT folder, strftime(timezone('UTC', last_modified), '%Y-%m') AS month, count(*) AS n_lines,
       count(DISTINCT id) AS n_ids
FROM parsed WHERE json_type(document) = 'OBJECT' GROUP BY ALL"""
