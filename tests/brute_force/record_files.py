"""Plain Python helpers for reading, selecting and masking record files."""

import re
from datetime import date
from functools import cache
from types import SimpleNamespace

from tests.brute_force import common as c

KINDS = ["FULL", "DELTA", "UPDATE"]
ENTITY_FOLDERS = ("farm/", "field/", "user/")
MASKS = {
    "farm": ("AccountId", "Name AccountName State County"),
    "field": (
        "AccountId",
        "Name AccountName State County Locale FarmName Municipality Township",
    ),
    "user": (
        "DefaultAccountNumber",
        "FirstName LastName Email PhoneNumber DefaultZipPostalCode",
    ),
}


def _parse_kind_and_date(filename):
    if match := re.fullmatch(
        r"(FULL|DELTA|UPDATE)_(\d\d)-(\d\d)-(\d{4})\.json", filename, re.ASCII
    ):
        try:
            return match[1], date(int(match[4]), int(match[2]), int(match[3]))
        except ValueError:
            pass
    return None, None


@cache
def _all_files(tables):
    files = []
    for row in tables.rows("record_files"):
        key = row.object_key
        value = c.parse_json(row.content)
        filename = key.split("/")[-1]
        kind, file_date = _parse_kind_and_date(filename)
        path_attrs = {
            "key": key,
            "folder": key.split("/")[0],
            "directory": key[: len(key) - len(filename)],
            "name": filename,
        }
        content_attrs = {
            "value": value,
            "is_array": isinstance(value, list),
            "records": c.enumerate_objects(value),
        }
        files.append(
            SimpleNamespace(
                **vars(row), **path_attrs, **content_attrs, kind=kind, day=file_date
            )
        )
    return sorted(files, key=lambda file: file.key)


def files(tables, prefix="", suffix=""):
    """Return the record files matching the prefix and suffix, sorted by object key."""
    return [
        file
        for file in _all_files(tables)
        if file.key.startswith(prefix) and file.key.endswith(suffix)
    ]


def group_by_directory(record_files):
    return c.group_by(record_files, lambda file: file.directory)


def records(record_files):
    return [
        (file, pos, record) for file in record_files for pos, record in file.records
    ]


def record_id(file, record):
    return c.text(record, "Eid" if file.key.startswith("user/") else "Id")


def get_full_snapshots(directory_files):
    return sorted(
        (file for file in directory_files if file.kind == "FULL"),
        key=lambda file: file.day,
    )


def get_latest_full_snapshots(tables, prefix):
    latest_snapshots = [
        file
        for directory_files in group_by_directory(files(tables, prefix)).values()
        for file in get_full_snapshots(directory_files)[-1:]
    ]
    return sorted(latest_snapshots, key=lambda file: file.key)


def chosen(directory_files):
    """Return the latest full snapshot and the incremental files dated on or after it, in load order."""
    snapshot_dates = [snapshot.day for snapshot in get_full_snapshots(directory_files)]
    selected_files = [
        file
        for file in directory_files
        if snapshot_dates and file.day and file.day >= snapshot_dates[-1]
    ]
    return sorted(selected_files, key=lambda file: (KINDS.index(file.kind), file.day))


def sort_chronologically(record_files):
    return sorted(
        record_files, key=lambda file: (file.day, KINDS.index(file.kind), file.key)
    )


def get_loaded_files(tables, prefix):
    selections = map(chosen, group_by_directory(files(tables, prefix)).values())
    return [
        file
        for selection in selections
        if all(candidate.is_array for candidate in selection)
        for file in selection
    ]


def get_latest_records(ordered_files):
    """Return the latest (file, record) pair for each non-null record id."""
    versions = {
        record_id(file, record): (file, record)
        for file, _, record in records(ordered_files)
    }
    return {
        entity_id: version
        for entity_id, version in versions.items()
        if entity_id is not None
    }


def mask_record(folder, record):
    """Return the record with its PII fields masked, or None if it has no masking id."""
    id_field, pii_fields = MASKS[folder]
    if (mask_id := c.string(record, id_field)) is None:
        return None
    return record | {
        field_name: f"{field_name}_for_id_{mask_id}"
        for field_name in pii_fields.split()
    }


def get_text_values(record, field_names):
    return tuple(c.text(record, field_name) for field_name in field_names.split())
