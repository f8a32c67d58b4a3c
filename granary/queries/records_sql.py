"""DuckDB SQL equivalents of the queries in `granary.queries.records`."""

from granary.queries import shared_sql as sql
from granary.queries.shared_sql import RECORDS_CTES, RUN_TIME, extract_text_columns

_FARM_MEMBERS = (
    "InternalId Id Name AccountName AccountId AccountActive Acres State County Active CreatedTimestamp "
    "ModifiedTimestamp country"
)
_FIELD_MEMBERS = (
    "InternalId Id Name AccountId AccountActive AccountName Locale Acres State County Municipality Active FarmName "
    "FarmId Section Township Range Quarter CreatedTimestamp ModifiedTimestamp country"
)
_FIELD_MASKED_MEMBERS = (
    "Name AccountName Locale FarmName State County Municipality Township"
)
_USER_MEMBERS = (
    "FirstName LastName Email PhoneNumber Eid DefaultAccountNumber DefaultAccountSetByUser DefaultBranchId "
    "DefaultBranchSetByUser DefaultZipPostalCode DefaultZipPostalCodeSetByUser DefaultCropConsultant"
)
_ACCOUNT_MEMBERS = "AccountNumber Eid Name ActiveStatus DebtStatus CreditStatus LocationCode ZipPostalCode CustomerType"
_ENTITY_FOLDERS = "('farm', 'field', 'user')"


def _unnest_query(source: str, parent: str, member: str, child: str) -> str:
    return f"""
    SELECT * FROM (
        SELECT * EXCLUDE items, unnest(items) AS {child}, (generate_subscripts(items, 1) - 1)::INT AS {child}_pos
        FROM (SELECT *, json_extract({parent}, '$.{member}[*]') AS items FROM {source}))
    WHERE json_type({child}) = 'OBJECT'"""


def _organization_account_ctes(users_table: str) -> str:
    return f"""
organizations AS ({_unnest_query(users_table, "record", "Organizations", "organization")}),
accounts AS ({_unnest_query("organizations", "organization", "Accounts", "account")})"""


_LOADED_USERS_CTES = f"""{RECORDS_CTES},
loaded_users AS (SELECT * FROM loaded WHERE object_key LIKE 'user/PROD/staging/%'), {_organization_account_ctes("loaded_users")}"""
_LINEAGE_COLUMNS = f"{RUN_TIME} AS row_loaded_timestamp, object_key AS source_file"
_AGGREGATED_LINEAGE_COLUMNS = (
    f"{RUN_TIME} AS row_loaded_timestamp, max(object_key) AS source_file"
)
_LATEST_SNAPSHOT_CTE = "newest AS (SELECT * FROM records WHERE object_key IN (SELECT object_key FROM fulls WHERE age = 1))"
_DEDUPLICATED_CTE = """
kept AS (
    SELECT * FROM newest WHERE record_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY folder, record_id ORDER BY object_key DESC, pos DESC) = 1)"""

SNAPSHOT_LOAD_FARM = f"""
WITH {RECORDS_CTES} SELECT {extract_text_columns("record", _FARM_MEMBERS)}, {_LINEAGE_COLUMNS} FROM loaded
WHERE object_key LIKE 'farm/PROD/staging/USA/%'"""

SNAPSHOT_LOAD_FIELD = f"""
WITH {RECORDS_CTES} SELECT {extract_text_columns("record", _FIELD_MEMBERS)}, {_LINEAGE_COLUMNS} FROM loaded
WHERE object_key LIKE 'field/PROD/staging/USA/%'"""

_FIELD_TOKENS = ", ".join(
    f"'{member}_for_id_' || accountid AS {member.lower()}"
    for member in _FIELD_MASKED_MEMBERS.split()
)

SNAPSHOT_LOAD_MASKED = f"""
WITH {RECORDS_CTES}
SELECT * REPLACE ({_FIELD_TOKENS}, 'obfuscated_data/' || source_file AS source_file) FROM (
    SELECT {extract_text_columns("record", _FIELD_MEMBERS)}, {_LINEAGE_COLUMNS} FROM loaded
    WHERE object_key LIKE 'field/PROD/staging/USA/%' AND json_type(record, '$.AccountId') = 'VARCHAR')"""

SNAPSHOT_LOAD_USER = f"""
WITH {_LOADED_USERS_CTES}
SELECT {extract_text_columns("record", _USER_MEMBERS)},
       nullif({sql.canonical_json("json_extract(record, '$.PhoneNumbers')")}::VARCHAR, 'null') AS phonenumbers,
       {_AGGREGATED_LINEAGE_COLUMNS}
FROM loaded_users GROUP BY ALL"""

SNAPSHOT_LOAD_ORGANIZATION = f"""
WITH {_LOADED_USERS_CTES}
SELECT {extract_text_columns("organization", "Name Eid ManagingUserEid Relationship")}, record_id AS user_eid, {_AGGREGATED_LINEAGE_COLUMNS}
FROM organizations GROUP BY ALL"""

SNAPSHOT_LOAD_ACCOUNT = f"""
WITH {_LOADED_USERS_CTES}
SELECT {extract_text_columns("account", _ACCOUNT_MEMBERS)}, {extract_text_columns("organization", "Eid", "organization_")}, {_AGGREGATED_LINEAGE_COLUMNS} FROM accounts
GROUP BY ALL"""

SNAPSHOT_LOAD_MASKED_ACCOUNT = f"""
WITH {_LOADED_USERS_CTES}
SELECT * EXCLUDE (mask_id, object_key)
         REPLACE ('Name_for_id_' || mask_id AS name, 'ZipPostalCode_for_id_' || mask_id AS zippostalcode),
       {_AGGREGATED_LINEAGE_COLUMNS}
FROM (
    SELECT {extract_text_columns("account", _ACCOUNT_MEMBERS)}, {extract_text_columns("organization", "Eid", "organization_")},
           coalesce(accountnumber, 'None') AS mask_id, 'obfuscated_data/' || object_key AS object_key
    FROM accounts WHERE {sql.string("record", "$.DefaultAccountNumber")} IS NOT NULL)
GROUP BY ALL"""

SNAPSHOT_LOAD_ALL_COUNTRIES = f"""
WITH {RECORDS_CTES}, sources(table_name, source) AS (VALUES ('farm', 'USA'), ('farm', 'CAN'), ('field', 'USA'),
    ('field', 'CAN'))
SELECT table_name, source, count(object_key) AS n_rows, count(DISTINCT object_key) AS n_files,
       count(DISTINCT record_id) AS n_ids
FROM sources LEFT JOIN loaded ON starts_with(object_key, table_name || '/PROD/staging/' || source || '/')
GROUP BY ALL"""

SNAPSHOT_LOAD_RUN_REPORT = f"""
WITH {RECORDS_CTES},
per_file AS (SELECT object_key, count(*) AS n_all, count(*) FILTER (json_type(record) = 'OBJECT') AS n FROM elements
    GROUP BY 1),
listed AS (
    SELECT directory, folder, count(*) FILTER (object_key LIKE '%json') AS n_listed FROM arrays
    WHERE regexp_matches(object_key, '^((farm|field)/PROD/staging/USA|user/PROD/staging)/') GROUP BY ALL),
counted AS (
    SELECT directory, count(*) AS n_files, min(object_key) FILTER (NOT is_array) AS first_bad_file,
           coalesce(sum(n), 0)::BIGINT AS n, sum(n_all)::BIGINT AS n_all
    FROM chosen LEFT JOIN per_file USING (object_key) GROUP BY ALL)
SELECT directory, folder,
       CASE WHEN n_files IS NULL THEN 'no_full' WHEN first_bad_file IS NOT NULL THEN 'bad_file' WHEN n = 0 THEN 'empty'
            ELSE 'ok' END AS status,
       n_listed, coalesce(n_files, 0) AS n_chosen, first_bad_file,
       if(status = 'ok', n, 0) AS n_records, if(status = 'ok', n_all - n, 0) AS n_invalid
FROM listed LEFT JOIN counted USING (directory)"""

FIELD_CURRENT_STATE = f"""
WITH {RECORDS_CTES}
SELECT {extract_text_columns("record", "Id Name FarmId AccountId Acres Active ModifiedTimestamp")}, object_key AS source_file,
       count(*) OVER (PARTITION BY record_id) AS n_versions
FROM loaded WHERE folder = 'field' AND record_id IS NOT NULL
QUALIFY row_number()
    OVER (PARTITION BY record_id ORDER BY file_date DESC, kind_rank DESC, object_key DESC, pos DESC) = 1"""

SNAPSHOT_SELECTION = f"""
WITH {RECORDS_CTES}
SELECT object_key, directory, kind, file_date, size,
       (row_number() OVER (PARTITION BY directory ORDER BY kind_rank, file_date) - 1)::INT AS load_order
FROM chosen"""

SNAPSHOT_SELECTION_TEXT_ORDER = f"""
WITH {RECORDS_CTES},
named AS (
    SELECT directory, object_key, file_name, unnest(['FULL', 'DELTA', 'UPDATE']) AS kind,
           unnest([1, 2, 3]) AS kind_rank,
           max(file_name) FILTER (contains(file_name, 'FULL_') AND NOT contains(file_name, 'FULL_SAP'))
               OVER (PARTITION BY directory) AS full_name
    FROM arrays WHERE object_key LIKE '%json'),
choices AS (
    SELECT * FROM named WHERE contains(file_name, kind || '_') AND (kind <> 'FULL' OR file_name = full_name)
    QUALIFY bool_or(contains(file_name, regexp_extract(full_name, '_([^_.]*)', 1)))
        OVER (PARTITION BY directory, kind ORDER BY file_name))
SELECT directory, (row_number() OVER (PARTITION BY directory ORDER BY kind_rank, file_name) - 1)::INT AS load_order,
       object_key, kind
FROM choices"""

SNAPSHOT_SELECTION_DIFFERENCES = f"""
SELECT DISTINCT directory, object_key, if(by_text.kind IS NULL, 'missed', 'superfluous') AS fault
FROM ({SNAPSHOT_SELECTION}) by_date FULL JOIN ({SNAPSHOT_SELECTION_TEXT_ORDER}) by_text USING (directory, object_key)
WHERE (by_date.kind IS NULL OR by_text.kind IS NULL) AND split_part(directory, '/', 1) IN {_ENTITY_FOLDERS}"""

SNAPSHOT_DIFF = f"""
WITH {RECORDS_CTES},
compared AS (SELECT * FROM fulls WHERE age <= 2 AND is_array QUALIFY count(*) OVER (PARTITION BY directory) = 2),
pairs AS (
    SELECT directory, record_id, arg_max({sql.canonical_json("record")}, pos) FILTER (age = 2) AS older,
           arg_max({sql.canonical_json("record")}, pos) FILTER (age = 1) AS newer
    FROM records JOIN compared USING (object_key, folder)
    WHERE record_id IS NOT NULL AND folder IN {_ENTITY_FOLDERS} GROUP BY ALL)
SELECT directory, record_id,
       CASE WHEN older IS NULL THEN 'added' WHEN newer IS NULL THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN change = 'changed' THEN array_to_string(list_sort(list_filter(
           list_distinct(json_keys(older) || json_keys(newer)),
           lambda member: json_extract(older, member) IS DISTINCT FROM json_extract(newer, member))),
               ',') END AS members
FROM pairs WHERE older IS DISTINCT FROM newer"""

DELTA_REPLAY_CHECK = f"""
WITH {RECORDS_CTES},
periods AS (
    SELECT directory, min(file_date) AS first_day, max(file_date) AS last_day FROM fulls
    WHERE age <= 2 AND folder IN {_ENTITY_FOLDERS} GROUP BY ALL HAVING count(*) = 2),
states AS (
    SELECT directory, record_id,
           arg_max({sql.canonical_json("record")}, (file_date, kind_rank, pos))
               FILTER (file_date >= first_day AND file_date < last_day) AS replayed,
           arg_max({sql.canonical_json("record")}, pos) FILTER (file_date = last_day AND kind = 'FULL') AS stated
    FROM records JOIN dated USING (object_key) JOIN periods USING (directory) WHERE record_id IS NOT NULL GROUP BY ALL)
SELECT directory, count(*) FILTER (replayed = stated) AS n_same, count(*) FILTER (replayed <> stated) AS n_different,
       count(replayed) FILTER (stated IS NULL) AS n_only_replayed,
       count(stated) FILTER (replayed IS NULL) AS n_only_snapshot,
       n_different + n_only_replayed + n_only_snapshot = 0 AS consistent
FROM periods LEFT JOIN states USING (directory) GROUP BY directory"""

FARM_FIELD_ACREAGE_CHECK = f"""
WITH {RECORDS_CTES}, {_LATEST_SNAPSHOT_CTE}, {_DEDUPLICATED_CTE},
farms AS (SELECT record_id AS farm_id, {sql.extract_quantity("record", "$.Acres")} AS farm_acres FROM kept
    WHERE folder = 'farm'),
fields AS (
    SELECT {sql.text("record", "$.FarmId")} AS farm_id, count(*) AS n, sum({sql.extract_quantity("record", "$.Acres")}) AS acres
    FROM kept WHERE folder = 'field' AND farm_id IS NOT NULL GROUP BY 1)
SELECT farm_id, farm_acres, coalesce(n, 0) AS n_fields, coalesce(acres, 0) AS field_acres,
       CASE WHEN farms.farm_id IS NULL THEN 'unknown_farm' WHEN n IS NULL THEN 'no_fields'
            WHEN farm_acres IS NULL THEN 'no_acres' WHEN field_acres - farm_acres > 0.005 THEN 'over'
            ELSE 'ok' END AS status
FROM farms FULL JOIN fields USING (farm_id)"""

RECORD_VALIDATION = f"""
WITH {RECORDS_CTES}
SELECT * FROM (
    SELECT object_key, pos, {sql.kind("record")} AS reason, {sql.text("record")} AS element FROM elements
    WHERE reason <> 'object'
    UNION ALL
    SELECT object_key, -1, CASE WHEN content IS NULL THEN 'unreadable' WHEN document IS NULL THEN 'malformed'
                                ELSE 'not_array' END, NULL
    FROM arrays WHERE NOT is_array)
WHERE object_key LIKE '%json'"""

INFERRED_INSERT_COLUMNS = f"""
WITH {RECORDS_CTES}
SELECT object_key,
       array_to_string(list_sort(list_transform(any_value(inferred), lambda one: lower(one))) || ['source_file'], ',')
           AS insert_columns,
       count(*) AS n_records, count(*) FILTER (NOT list_has_all(members, inferred)) AS n_missing,
       count(*) FILTER (NOT list_has_all(inferred, members)) AS n_extra
FROM (
    SELECT object_key, json_keys(record) AS members,
           arg_min(json_keys(record), pos) OVER (PARTITION BY object_key) AS inferred
    FROM records WHERE object_key LIKE '%json')
GROUP BY object_key"""

_SPLIT_BY_TYPE_COLUMNS = ", ".join(
    f"""{sql.extract_integer("record", "$." + member)} AS {member.lower()}_long,
    if({member.lower()}_long IS NULL, ({sql.number("record", "$." + member)})::DOUBLE, NULL) AS {member.lower()}_double,
    {sql.string("record", "$." + member)} AS {member.lower()}_string"""
    for member in ("Id", "Acres", "Section")
)

RESOLVE_MIXED_TYPES = f"""
WITH {RECORDS_CTES} SELECT object_key, pos, {_SPLIT_BY_TYPE_COLUMNS} FROM records WHERE object_key LIKE 'field/%json'"""

PARENT_KEYS_TO_ACCOUNTS = f"""
WITH {RECORDS_CTES}, {_organization_account_ctes("users")}
SELECT object_key, pos, organization_pos, account_pos, {extract_text_columns("account", "AccountNumber Eid")},
       {extract_text_columns("organization", "Eid ManagingUserEid Relationship", "organization_")}, record_id AS user_eid
FROM accounts"""

CHILD_KEYS_TO_USERS = f"""
WITH {RECORDS_CTES}, {_organization_account_ctes("users")}
SELECT object_key, pos, organization_pos, {extract_text_columns("record", "Eid DefaultAccountNumber DefaultBranchId")},
       {extract_text_columns("organization", "Eid Relationship", "organization_")}
FROM organizations"""

MASK_NESTED_USERS = f"""
WITH {RECORDS_CTES},
maskable AS (SELECT *, {sql.string("record", "$.DefaultAccountNumber")} AS mask_id FROM users
    WHERE mask_id IS NOT NULL),
{_organization_account_ctes("maskable")},
phones AS ({_unnest_query("maskable", "record", "PhoneNumbers", "phone")})
SELECT object_key, pos, place || member AS path, member || '_for_id_' || mask_id AS token FROM (
    SELECT object_key, pos, mask_id, '' AS place,
           unnest(['FirstName', 'LastName', 'Email', 'PhoneNumber', 'DefaultZipPostalCode']) AS member
    FROM maskable
    UNION ALL SELECT object_key, pos, mask_id, printf('PhoneNumbers[%d].', phone_pos), 'Number' FROM phones
    UNION ALL SELECT object_key, pos, mask_id, printf('Organizations[%d].', organization_pos), 'Name' FROM organizations
    UNION ALL SELECT object_key, pos, mask_id, printf('Organizations[%d].Accounts[%d].', organization_pos, account_pos),
                     unnest(['Name', 'ZipPostalCode']) FROM accounts)"""

MASK_TOKEN_COLLISIONS = f"""
WITH {RECORDS_CTES}
SELECT folder,
       if(folder = 'user', {sql.string("record", "$.DefaultAccountNumber")},
           {sql.string("record", "$.AccountId")}) AS mask_id,
       count(DISTINCT record_id) AS n_entities, count(*) AS n_records
FROM records WHERE folder IN {_ENTITY_FOLDERS} AND object_key LIKE '%json' AND mask_id IS NOT NULL
GROUP BY 1, 2 HAVING n_entities > 1"""

USER_FARM_ACCESS = f"""
WITH {RECORDS_CTES}, {_LATEST_SNAPSHOT_CTE}, {_DEDUPLICATED_CTE},
known AS (SELECT * FROM newest WHERE folder = 'user' AND record_id <> ''),
{_organization_account_ctes("known")},
reached AS (SELECT DISTINCT record_id, nullif({sql.text("account", "$.AccountNumber")}, '') AS accountid FROM accounts),
farms AS (SELECT record_id AS farm_id, {extract_text_columns("record", "AccountId")} FROM kept
    WHERE folder = 'farm' AND record_id <> '')
SELECT record_id AS user_eid, count(DISTINCT accountid) AS n_accounts, count(farm_id) AS n_farms
FROM (SELECT DISTINCT record_id FROM known) LEFT JOIN reached USING (record_id) LEFT JOIN farms USING (accountid)
GROUP BY 1"""

_KNOWN_USERS_CTES = f"""{RECORDS_CTES},
known AS (SELECT *, record_id AS user_eid FROM users WHERE record_id <> ''), {_organization_account_ctes("known")}"""

USER_ORGANIZATION_GROUPS = f"""
WITH RECURSIVE {_KNOWN_USERS_CTES},
memberships AS (SELECT DISTINCT user_eid, {extract_text_columns("organization", "Eid")} FROM organizations WHERE eid <> ''),
linked(user_eid, peer) AS (
    SELECT DISTINCT user_eid, user_eid FROM known
    UNION SELECT linked.user_eid, other.user_eid
    FROM linked JOIN memberships own ON own.user_eid = peer JOIN memberships other ON other.eid = own.eid)
SELECT linked.user_eid, min(peer) AS group_id, count(DISTINCT peer) AS n_users, count(DISTINCT eid) AS n_organizations
FROM linked LEFT JOIN memberships ON memberships.user_eid = peer GROUP BY 1"""

MANAGING_USER_CHAIN = f"""
WITH RECURSIVE {_KNOWN_USERS_CTES},
managers AS (
    SELECT DISTINCT user_eid AS managed, {sql.text("organization", "$.ManagingUserEid")} AS manager FROM organizations
    WHERE manager NOT IN ('', managed)),
walks(user_eid, reached, depth) AS (
    SELECT DISTINCT user_eid, user_eid, 0 FROM known
    UNION SELECT user_eid, manager, depth + 1 FROM walks JOIN managers ON managed = reached
    WHERE depth < (SELECT count(*) FROM managers))
SELECT user_eid, arg_min(reached, (depth, reached)) FILTER (is_top) AS top_eid, min(depth) FILTER (is_top) AS depth
FROM (SELECT *, reached NOT IN (SELECT managed FROM managers) AS is_top FROM walks) GROUP BY user_eid"""
