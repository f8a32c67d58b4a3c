import re

import pyarrow.parquet as pq

from tests.brute_force import common as c

_FARM_COLUMNS = (
    "customerid status country farmid totalfarmarea totalfarmareauom totalfarmareauomdescription sourcesystemid "
    "sourcesystem extractdate extractedsystem farmname customername state county"
).split()
_SALESREP_COLUMNS = (
    "firstname lastname employeeid status employeeemailid salesrepphone salesrepcell jobdescription workphonenmbr "
    "workaddressline2 workaddressline1 workcity workstate workpostal workcountry workcounty defaultlocationid "
    "defaultlocationname legacysalesrepid extractdate extractedsystem"
).split()
_SALESREP_MASKED_COLUMNS = "firstname lastname employeeemailid salesrepphone salesrepcell workphonenmbr workcity".split()
_CUSTOMER_MASKED_COLUMNS = (
    "customername customerbillingaddressline1 customerbillingaddressline2 billingcity billingpostal "
    "billingphonenumber cellphonenumber"
).split()
_TRACKED_COLUMNS = (
    "customerstatus",
    "creditstatus",
    "currentcreditlimit",
    "defaultsalesrepid",
)


def _empty_to_null(values, columns):
    return tuple(None if values[name] == "" else values[name] for name in columns)


def farm_import(tables):
    for row in tables.rows("farm_extract"):
        tokens = {
            name: f"{name}_for_id_{row.farmid}"
            for name in ("farmname", "customername", "state", "county")
        }
        yield *_empty_to_null(
            vars(row) | tokens, _FARM_COLUMNS
        ), c.RUN_TIME, row.dt or None


def salesrep_import(tables):
    for row in tables.rows("salesrep_extract"):
        if row.employeeid:
            tokens = {
                name: f"{name}_for_id_{row.employeeid}"
                for name in _SALESREP_MASKED_COLUMNS
            }
            yield *_empty_to_null(vars(row) | tokens, _SALESREP_COLUMNS), c.RUN_TIME


def customer_typed_mapping(tables):
    for row in tables.rows("customer_extract"):
        raw_values = (
            row.legacycustomerid,
            row.homebranch,
            row.legalflag,
            row.currentcreditlimit,
            row.extractdate,
        )
        values = [(value or "").strip(" ") for value in raw_values]
        typed = [
            int(value) if re.fullmatch("[+-]?[0-9]{1,18}", value) else None
            for value in values[:3]
        ]
        typed += [
            (
                float(values[3])
                if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", values[3])
                else None
            ),
            c.parse_utc(values[4]),
        ]
        yield *typed, row.dt, sum(
            bool(value) and result is None for value, result in zip(values, typed)
        )


def drop_null_columns(tables):
    for table in ("customer_extract", "farm_extract", "salesrep_extract"):
        for column in pq.ParquetDataset(
            f"{tables.folder}/{table}.parquet"
        ).schema.names:
            values = [getattr(row, column) for row in tables.rows(table)]
            n_populated = len(values) - values.count(None) - values.count("")
            yield table, column, values.count(None), values.count(
                ""
            ), n_populated, not n_populated


def customer_history(tables):
    rows_with_id = [
        row for row in tables.rows("customer_extract") if row.legacycustomerid
    ]
    for customer_id, rows in c.group_by(
        rows_with_id, lambda row: row.legacycustomerid
    ).items():
        versions = []
        for dt, partition_rows in sorted(c.group_by(rows, lambda row: row.dt).items()):
            latest_row = max(
                partition_rows,
                key=lambda row: [
                    getattr(row, name) or ""
                    for name in ("extractdate", *_TRACKED_COLUMNS)
                ],
            )
            values = _empty_to_null(vars(latest_row), _TRACKED_COLUMNS)
            if not versions or versions[-1][1] != values:
                versions.append((dt, values))
        end_dates = [dt for dt, _ in versions[1:]] + [None]
        for version_number, ((dt, values), end_date) in enumerate(
            zip(versions, end_dates), start=1
        ):
            yield customer_id, version_number, dt, end_date, *values


def _filter_latest_partition(rows):
    latest_dt = max((row.dt for row in rows), default=None)
    return [row for row in rows if row.dt == latest_dt]


def customer_master_view(tables):
    farms_by_customer = c.group_by(
        [
            row
            for row in _filter_latest_partition(tables.rows("farm_extract"))
            if row.farmid
        ],
        lambda row: row.customerid,
    )
    salesreps_by_id = c.group_by(
        tables.rows("salesrep_extract"), lambda row: row.legacysalesrepid
    )
    for customer_id, rows in c.group_by(
        _filter_latest_partition(tables.rows("customer_extract")),
        lambda row: row.legacycustomerid,
    ).items():
        if customer_id:
            salesrep_id = max(
                (row.defaultsalesrepid for row in rows if row.defaultsalesrepid),
                default=None,
            )
            employee_id = min(
                (
                    row.employeeid
                    for row in salesreps_by_id.get(salesrep_id, [])
                    if salesrep_id and row.employeeid
                ),
                default=None,
            )
            farms = farms_by_customer.get(customer_id, [])
            farm_counts = len({row.farmid for row in farms}), len(
                {row.farmid for row in farms if row.status == "Active"}
            )
            lastname = employee_id and f"lastname_for_id_{employee_id}"
            yield customer_id, f"customername_for_id_{customer_id}", salesrep_id, employee_id, lastname, *farm_counts


def masking_leak_audit(tables):
    checks = {
        "customer_extract": (_CUSTOMER_MASKED_COLUMNS, ["nickname"]),
        "salesrep_extract": (
            _SALESREP_MASKED_COLUMNS,
            ["workaddressline1", "workaddressline2", "defaultlocationname"],
        ),
    }
    for table, (masked_columns, unmasked_columns) in checks.items():
        for masked_column in masked_columns:
            values = [
                (c.lower_ascii(getattr(row, masked_column) or "").strip(" "), row)
                for row in tables.rows(table)
            ]
            for unmasked_column in unmasked_columns:
                leaks = [
                    value in c.lower_ascii(getattr(row, unmasked_column) or "")
                    for value, row in values
                    if len(value) >= 4
                ]
                yield table, masked_column, unmasked_column, len(leaks), sum(leaks)


def farm_cross_source_match(tables):
    def build_join_key(*values):
        return tuple(
            re.sub(" +", " ", c.lower_ascii(value or "")).strip(" ") for value in values
        )

    master_by_key = c.group_by(
        tables.rows("farm_extract"),
        lambda row: build_join_key(row.farmname, row.state, row.county),
    )
    for (folder, document_id), row in tables.stored.items():
        if folder == "farm":
            join_key = build_join_key(
                *[
                    c.string(c.parse_json(row.json), "farm", name)
                    for name in ("name", "state", "county")
                ]
            )
            farm_ids = {
                candidate.farmid
                for candidate in master_by_key.get(join_key, [])
                if candidate.farmid and all(join_key)
            }
            yield document_id, len(farm_ids), ["none", "unique", "ambiguous"][
                min(len(farm_ids), 2)
            ], (min(farm_ids) if len(farm_ids) == 1 else None)
