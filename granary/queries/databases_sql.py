"""DuckDB reference queries for `granary.queries.databases`."""

from granary.queries import manifests_sql
from granary.queries.shared_sql import DOCUMENTS_CTES, RUN_TIME

DATABASE_MANIFEST_ROUNDTRIP = manifests_sql.MANIFEST_REBUILD

DATABASE_UPSERT_READ_BACK = f"""
WITH {DOCUMENTS_CTES}
SELECT folder, id, arg_max(content, (last_modified, fname)) AS json, {RUN_TIME} AS appended_at, true AS written
FROM valid GROUP BY folder, id
UNION ALL SELECT folder, id, json, appended_at, false FROM stored_documents ANTI JOIN valid USING (folder, id)"""
