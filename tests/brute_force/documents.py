import re
from collections import Counter

from tests.brute_force import common as c

_PARENT_FOLDERS = {
    "grower": "organization",
    "farm": "grower",
    "field": "farm",
    "field_event": "field",
}


def _build_new_row(file):
    audit_values = (
        (c.RUN_TIME, None, None, False)
        if file.folder in c.AUDITED_FOLDERS
        else (None, None, None, None)
    )
    return file.folder, file.id, file.content, c.RUN_TIME, *audit_values


def _build_stored_row(row):
    audit_values = row.updated_at, row.external_id, row.reconciled_at, row.is_rejected
    return row.folder, row.id, row.json, row.appended_at, *audit_values


def _resolve_manifest_files(tables, masked=False):
    """Yield the file each manifest row references. Its content is None if the object is missing or unreadable."""
    contents = {row.object_key: row.content for row in tables.rows("lake_objects")}
    for folder, fname in tables.manifest:
        content = contents.get(
            f"{c.MASKED if masked and folder in c.PII_FOLDERS else c.RAW}{folder}/{fname}"
        )
        yield c.SimpleNamespace(
            folder=folder,
            fname=fname,
            content=content,
            id=c.identifier(c.parse_json(content), folder, "id"),
        )


def bulk_document_load(tables):
    return [
        _build_new_row(c.select_bulk_load_file(files))
        for files in c.group_by_id(_resolve_manifest_files(tables)).values()
    ]


def bulk_document_load_masked(tables):
    return [
        _build_new_row(c.select_bulk_load_file(files))
        for files in c.group_by_id(
            _resolve_manifest_files(tables, masked=True)
        ).values()
    ]


def bulk_document_load_first_wins(tables):
    return [
        _build_new_row(c.select_bulk_load_file(files, ()))[:4]
        for files in c.group_by_id(_resolve_manifest_files(tables)).values()
    ]


def bulk_load_run_report(tables):
    for folder, files in c.group_by(
        _resolve_manifest_files(tables), lambda file: file.folder
    ).items():
        total_bytes = sum(
            tables.manifest[folder, file.fname].size or 0 for file in files
        )
        contents = [file.content for file in files]
        ids = [file.id for file in files if file.id is not None]
        n_unread = contents.count(None)
        n_empty = contents.count('""')
        n_invalid = len(files) - n_unread - n_empty - len(ids)
        yield folder, len(files), total_bytes, n_unread, n_empty, n_invalid, len(
            ids
        ), len(set(ids)), not n_unread, "ok"


def folder_compaction(tables):
    for key, files in c.greedy_chunks(tables.files.values(), 1_500_000_000).items():
        n_lines = sum(isinstance(file.value, dict) for file in files)
        yield *key, len(files), sum(file.size for file in files), n_lines, len(
            c.group_by_id(files)
        )


def catalog_table_recreate(tables):
    statements = {row.folder: row.statement for row in tables.rows("table_statements")}
    for folder, files in c.group_by(
        tables.files.values(), lambda file: file.folder
    ).items():
        table_name = f"{folder}_from_json"
        statement = statements.get(folder)
        if statement and re.fullmatch(
            rf"(?s)\s*CREATE TABLE `{table_name}` \(.*/{folder}_all';?\s*", statement
        ):
            yield folder, table_name, "ok", sum(
                isinstance(file.value, dict) for file in files
            )
        else:
            yield folder, table_name, "failed" if statement else "no_statement", None


def document_quarantine(tables):
    for file in tables.files.values():
        reasons = {
            "unreadable": file.content is None,
            "empty": file.content == '""',
            "malformed": file.value is c.INVALID_JSON,
            "no_envelope": not isinstance(file.entity, dict),
            "no_id": file.id is None,
        }
        if file.id is None:
            yield file.folder, file.fname, next(
                filter(reasons.get, reasons)
            ), file.content


def merge_documents_audit_reset(tables):
    rows = {
        key: (*_build_stored_row(row), "kept") for key, row in tables.stored.items()
    }
    for key, files in tables.copies.items():
        rows[key] = *_build_new_row(c.select_bulk_load_file(files)), (
            "updated" if key in rows else "inserted"
        )
    return [row for row in rows.values() if row[0] in c.AUDITED_FOLDERS]


def merge_documents_insert_ignore(tables):
    rows = {
        key: (*_build_new_row(c.select_bulk_load_file(files))[:4], "inserted")
        for key, files in tables.copies.items()
    }
    for key, row in tables.stored.items():
        rows[key] = *_build_stored_row(row)[:4], "ignored" if key in rows else "kept"
    return [row for row in rows.values() if row[0] not in c.AUDITED_FOLDERS]


def incremental_document_load(tables):
    def is_new_or_changed(file):
        row = tables.manifest.get((file.folder, file.fname))
        return not (
            row
            and row.size == file.size
            and row.date
            and row.date >= c.truncate_to_seconds(file.last_modified)
        )

    rows = {
        key: (*_build_stored_row(row)[:4], "kept") for key, row in tables.stored.items()
    }
    for key, files in c.group_by_id(
        filter(is_new_or_changed, tables.files.values())
    ).items():
        latest_file = max(files, key=lambda file: (file.last_modified, file.fname))
        stored_row = tables.stored.get(key)
        if not (
            stored_row
            and stored_row.appended_at
            and stored_row.appended_at > latest_file.last_modified
        ):
            rows[key] = *_build_new_row(latest_file)[:4], (
                "updated" if stored_row else "inserted"
            )
    return rows.values()


def _walk_json(value, path):
    if isinstance(value, c.Number):
        yield path, "decimal" if re.search("[.eE]", value.written) else "integer"
    else:
        yield path, c.kind(value)
    if isinstance(value, dict):
        for name, child in value.items():
            yield from _walk_json(child, f"{path}.{name}")
    if isinstance(value, list):
        for child in value:
            yield from _walk_json(child, f"{path}[]")


def document_schema_inference(tables):
    n_values, n_files = Counter(), Counter()
    for file in tables.files.values():
        if isinstance(file.value, dict):
            path_types = [
                (file.folder, *path_type)
                for name, child in file.value.items()
                for path_type in _walk_json(child, name)
            ]
            n_values.update(path_types)
            n_files.update(set(path_types))
    return [(*key, n_values[key], n_files[key]) for key in n_values]


def _parse_declared_fields(statement):
    body = (statement or "").partition("STRUCT<")[2]
    while (stripped_body := re.sub(r"<[^<>]*>|\([^()]*\)", "", body, count=1)) != body:
        body = stripped_body
    fields, closing_bracket, _ = body.partition(">")
    return (
        {field.split(":")[0].strip("` \n") for field in fields.split(",")}
        if closing_bracket
        else None
    )


def declared_schema_drift(tables):
    for row in tables.rows("table_statements"):
        if (declared_fields := _parse_declared_fields(row.statement)) is None:
            continue
        files = [
            file
            for file in tables.files.values()
            if file.folder == row.folder and isinstance(file.entity, dict)
        ]
        for field_name in declared_fields.union(*[file.entity for file in files]):
            modified_times = [
                file.last_modified for file in files if field_name in file.entity
            ]
            status = (
                "undeclared"
                if field_name not in declared_fields
                else "ok" if modified_times else "unused"
            )
            yield row.folder, field_name, status, len(modified_times), min(
                modified_times, default=None
            )


def duplicate_document_ids(tables):
    for key, files in tables.copies.items():
        if len(files) > 1:
            first = min(files, key=c.by_fname)
            last = max(files, key=c.by_fname)
            owners = {file.owner_id for file in files}
            versions = {c.to_hashable(file.value) for file in files}
            content_differs = c.to_hashable(first.value) != c.to_hashable(last.value)
            yield *key, len(files), len(owners), len(
                versions
            ), first.fname, last.fname, content_differs


def document_table_reconcile(tables):
    for key in {*tables.copies, *tables.stored}:
        files, row = tables.copies.get(key, []), tables.stored.get(key)
        if not row or c.to_hashable(c.parse_json(row.json)) not in {
            c.to_hashable(file.value) for file in files
        }:
            problem = "not_loaded" if not row else "stale" if files else "orphaned"
            last_modified = max((file.last_modified for file in files), default=None)
            yield *key, problem, len(files), last_modified, row and row.appended_at


def orphan_documents(tables):
    for file in tables.files.values():
        if file.id is not None and (parent_folder := _PARENT_FOLDERS.get(file.folder)):
            parent_id = c.identifier(file.entity, f"{parent_folder}_id")
            if (
                parent_id is not None
                and (parent_folder, parent_id) not in tables.copies
            ):
                yield file.folder, file.fname, file.id, parent_folder, parent_id


def grower_acreage_rollup(tables):
    current_by_folder = c.group_by(
        [max(files, key=c.by_fname) for files in tables.copies.values()],
        lambda file: file.folder,
    )
    farms_by_grower = c.group_by(
        current_by_folder.get("farm", []), lambda farm: c.text(farm.entity, "grower_id")
    )
    fields_by_farm = c.group_by(
        current_by_folder.get("field", []),
        lambda field: c.text(field.entity, "farm_id"),
    )
    for grower in current_by_folder.get("grower", []):
        farms = farms_by_grower.get(grower.id, [])
        acres = [
            c.quantity(field.entity.get("acres")) or 0
            for farm in farms
            for field in fields_by_farm.get(farm.id, [])
        ]
        yield grower.id, len(farms), len(acres), float(sum(acres))


def reconciliation_backlog(tables):
    def get_status(row):
        if row.is_rejected:
            return "rejected"
        return "pending" if None in (row.reconciled_at, row.external_id) else "matched"

    for folder, rows in c.group_by(
        tables.stored.values(), lambda row: row.folder
    ).items():
        if folder in c.AUDITED_FOLDERS:
            counts = Counter(map(get_status, rows))
            pending_times = [
                row.appended_at
                for row in rows
                if get_status(row) == "pending" and row.appended_at
            ]
            reconciled_rows = [
                row for row in rows if row.reconciled_at and row.appended_at
            ]
            lag_hours = [
                (row.reconciled_at - row.appended_at).total_seconds() / 3600
                for row in reconciled_rows
            ]
            mean_lag = sum(lag_hours) / len(lag_hours) if lag_hours else None
            yield folder, counts["pending"], counts["matched"], counts["rejected"], min(
                pending_times, default=None
            ), mean_lag


def document_table_sync(tables):
    rows = {key: _build_stored_row(row) for key, row in tables.stored.items()}
    actions = [{}, {}]
    for run_actions, table, run_time in zip(
        actions, ("lake_objects", "lake_objects_later"), (c.RUN_TIME, c.NEXT_DAY)
    ):
        files_by_id = c.group_by_id(tables.files_below(c.RAW, table).values())
        selected_files = {
            key: c.select_bulk_load_file(files) for key, files in files_by_id.items()
        }
        for key in rows.keys() - selected_files.keys():
            run_actions[key] = "deleted"
            del rows[key]
        for key, file in selected_files.items():
            if key in rows and c.to_hashable(
                c.parse_json(rows[key][2])
            ) == c.to_hashable(file.value):
                run_actions[key] = "kept"
            else:
                run_actions[key] = "updated" if key in rows else "inserted"
                rows[key] = tuple(
                    run_time if value is c.RUN_TIME else value
                    for value in _build_new_row(file)
                )
    for key in actions[0].keys() | actions[1].keys():
        yield *rows.get(key, (*key, *[None] * 6)), actions[0].get(key), actions[1].get(
            key
        )
