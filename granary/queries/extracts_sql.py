"""DuckDB SQL equivalents of the queries in `granary.queries.extracts`."""

from granary.queries import shared_sql as sql
from granary.queries.shared_sql import RUN_TIME

_CUSTOMER_MASKED_COLUMNS = (
    "customername customerbillingaddressline1 customerbillingaddressline2 billingcity billingpostal "
    "billingphonenumber cellphonenumber"
)
_SALESREP_MASKED_COLUMNS = "firstname lastname employeeemailid salesrepphone salesrepcell workphonenmbr workcity"
_TRACKED_COLUMNS = "customerstatus, creditstatus, currentcreditlimit, defaultsalesrepid"


def _nullif_empty(columns: str) -> str:
    return ", ".join(f"nullif({column}, '') AS {column}" for column in columns.split())


def _mask_tokens(columns: str, id_column: str) -> str:
    return ", ".join(
        f"'{column}_for_id_' || coalesce({id_column}, 'None') AS {column}"
        for column in columns.split()
    )


def _normalize_text(expr: str) -> str:
    lowercased = (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )
    return f"trim({lowercased}, ' ')"


def _cast(column: str, pattern: str, data_type: str) -> str:
    return f"TRY_CAST(regexp_extract({column}, '^ *({pattern}) *$', 1) AS {data_type})"


FARM_IMPORT = f"""
SELECT {_nullif_empty("customerid status country farmid")}, totalfarmarea,
       {_nullif_empty("totalfarmareauom totalfarmareauomdescription sourcesystemid sourcesystem")},
       {_nullif_empty("extractdate extractedsystem")},
       {_mask_tokens("farmname customername state county", "farm_extract.farmid")},
       {RUN_TIME} AS rowloadedat, nullif(dt, '') AS sourcefile
FROM farm_extract"""

SALESREP_IMPORT = f"""
SELECT {_mask_tokens("firstname lastname", "employeeid")}, employeeid, {_nullif_empty("status")},
       {_mask_tokens("employeeemailid salesrepphone salesrepcell", "employeeid")}, {_nullif_empty("jobdescription")},
       {_mask_tokens("workphonenmbr", "employeeid")}, {_nullif_empty("workaddressline2 workaddressline1")},
       {_mask_tokens("workcity", "employeeid")}, {_nullif_empty("workstate workpostal workcountry workcounty defaultlocationid")},
       {_nullif_empty("defaultlocationname legacysalesrepid extractdate extractedsystem")}, {RUN_TIME} AS rowloadedat
FROM salesrep_extract WHERE employeeid <> ''"""

_WHOLE_NUMBER = r"[+-]?\d{1,18}"
_DECIMAL = r"[+-]?\d+(\.\d+)?"
_TIME = r"\d{4}-\d\d-\d\d [0-2]\d:\d\d:\d\d"

CUSTOMER_TYPED_MAPPING = f"""
SELECT * EXCLUDE n_given,
       (n_given - list_count([legacycustomerid, homebranch, legalflag, currentcreditlimit,
           epoch(extractdate)]))::INT AS n_failed
FROM (
    SELECT {_cast("c.legacycustomerid", _WHOLE_NUMBER, "BIGINT")} AS legacycustomerid,
           {_cast("c.homebranch", _WHOLE_NUMBER, "BIGINT")} AS homebranch,
           {_cast("c.legalflag", _WHOLE_NUMBER, "BIGINT")} AS legalflag,
           {_cast("c.currentcreditlimit", _DECIMAL, "DOUBLE")} AS currentcreditlimit,
           timezone('UTC', {_cast("c.extractdate", _TIME, "TIMESTAMP")}) AS extractdate, dt AS sourcefile,
           len(list_filter([c.legacycustomerid, c.homebranch, c.legalflag, c.currentcreditlimit, c.extractdate],
                           lambda one: trim(one, ' ') <> '')) AS n_given
    FROM customer_extract c)"""

DROP_NULL_COLUMNS = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, column_name, count(*) - count(cell) AS n_null, count(*) FILTER (cell = '') AS n_empty,
       count(*) FILTER (cell <> '') AS n_value, n_value = 0 AS dropped
FROM (SELECT COLUMNS(*)::VARCHAR FROM {table}) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
GROUP BY column_name"""
    for table in ("customer_extract", "farm_extract", "salesrep_extract")
)

CUSTOMER_HISTORY = f"""
WITH cleaned AS (
    SELECT dt, {_nullif_empty("legacycustomerid extractdate " + _TRACKED_COLUMNS.replace(",", ""))}
    FROM customer_extract WHERE legacycustomerid <> ''),
kept AS (
    SELECT * FROM cleaned QUALIFY 1 = row_number() OVER (
        PARTITION BY legacycustomerid, dt
        ORDER BY extractdate DESC, customerstatus DESC, creditstatus DESC, currentcreditlimit DESC,
        defaultsalesrepid DESC)),
changes AS (
    SELECT * FROM kept
    QUALIFY [{_TRACKED_COLUMNS}] IS DISTINCT FROM lag([{_TRACKED_COLUMNS}]) OVER (PARTITION BY legacycustomerid ORDER BY dt))
SELECT legacycustomerid, (row_number() OVER in_order)::INT AS version, dt AS valid_from,
       lead(dt) OVER in_order AS valid_to,
       {_TRACKED_COLUMNS}
FROM changes WINDOW in_order AS (PARTITION BY legacycustomerid ORDER BY dt)"""

CUSTOMER_MASTER_VIEW = """
WITH customers AS (
    SELECT legacycustomerid, max(nullif(defaultsalesrepid, '')) AS defaultsalesrepid FROM customer_extract
    WHERE dt = (SELECT max(dt) FROM customer_extract) AND legacycustomerid <> '' GROUP BY 1),
staff AS (SELECT legacysalesrepid, min(nullif(employeeid, '')) AS employeeid FROM salesrep_extract GROUP BY 1),
farms AS (SELECT * FROM farm_extract WHERE dt = (SELECT max(dt) FROM farm_extract) AND farmid <> '')
SELECT legacycustomerid, 'customername_for_id_' || legacycustomerid AS customername, defaultsalesrepid, employeeid,
       'lastname_for_id_' || employeeid AS salesrep_lastname, count(DISTINCT farmid) AS n_farms,
       count(DISTINCT farmid) FILTER (status = 'Active') AS n_active_farms
FROM customers LEFT JOIN staff ON legacysalesrepid = defaultsalesrepid LEFT JOIN farms ON customerid = legacycustomerid
GROUP BY legacycustomerid, defaultsalesrepid, employeeid"""

MASKING_LEAK_AUDIT = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, '{masked}' AS masked_column, '{unmasked}' AS kept_column, count(*) AS n_checked,
       count(*) FILTER (contains({_normalize_text(unmasked)}, {_normalize_text(masked)})) AS n_leaks
FROM {table} WHERE length(trim({masked}, ' ')) >= 4"""
    for table, masked_columns, unmasked_columns in (
        ("customer_extract", _CUSTOMER_MASKED_COLUMNS, "nickname"),
        (
            "salesrep_extract",
            _SALESREP_MASKED_COLUMNS,
            "workaddressline1 workaddressline2 defaultlocationname",
        ),
    )
    for masked in masked_columns.split()
    for unmasked in unmasked_columns.split()
)


def _match_key(*exprs: str) -> str:
    parts = (
        f"nullif(regexp_replace({_normalize_text(expr)}, ' +', ' ', 'g'), '')"
        for expr in exprs
    )
    return ", ".join(f"{part} AS part_{index}" for index, part in enumerate(parts))


FARM_CROSS_SOURCE_MATCH = f"""
WITH vendor AS (
    SELECT id, {_match_key(*[sql.string("document", "$.farm." + name) for name in ("name", "state", "county")])}
    FROM (SELECT id, {sql.strict_json("json")} AS document FROM stored_documents WHERE folder = 'farm')),
master AS (SELECT DISTINCT farmid, {_match_key("farmname", "state", "county")} FROM farm_extract WHERE farmid <> '')
SELECT id, count(farmid) AS n_candidates,
       CASE n_candidates WHEN 0 THEN 'none' WHEN 1 THEN 'unique' ELSE 'ambiguous' END AS outcome,
       CASE n_candidates WHEN 1 THEN min(farmid) END AS farmid
FROM vendor LEFT JOIN master USING (part_0, part_1, part_2) GROUP BY id"""
