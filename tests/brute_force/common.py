"""Plain Python helpers for strict JSON parsing, object keys and document files."""

import json
import re
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from functools import cache, cached_property
from types import SimpleNamespace

import pyarrow.parquet as pq

RUN_TIME = datetime(2024, 3, 1, tzinfo=UTC)
NEXT_DAY = datetime(2024, 3, 2, tzinfo=UTC)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
RAW = "vendor/export/raw/"
MASKED = "vendor/obfuscated_data/"
AUDITED_FOLDERS = {
    "grower",
    "farm",
    "field",
    "country",
    "county",
    "state",
    "organization",
}
PII_FOLDERS = {"farm", "field", "grower", "organization"}
INVALID_JSON = object()


class Number:
    def __init__(self, literal):
        self.written = literal


def _reject_constant(constant):
    raise ValueError(constant)


def _escape_lone_surrogates(value):
    """Replace each unpaired surrogate with U+FFFF followed by its hex code point."""
    if isinstance(value, dict):
        return {
            _escape_lone_surrogates(name): _escape_lone_surrogates(child)
            for name, child in value.items()
        }
    if isinstance(value, list):
        return list(map(_escape_lone_surrogates, value))
    return (
        re.sub("[\ud800-\udfff]", lambda match: f"\uffff{ord(match[0]):x}", value)
        if isinstance(value, str)
        else value
    )


def parse_json(content):
    try:
        value = json.loads(
            content,
            parse_int=Number,
            parse_float=Number,
            parse_constant=_reject_constant,
        )
    except (TypeError, ValueError):
        return INVALID_JSON
    return _escape_lone_surrogates(value) if r"\ud" in content else value


def get_path(value, *steps):
    for step in steps:
        if isinstance(step, int):
            value = (
                value[step] if isinstance(value, list) and step < len(value) else None
            )
        else:
            value = value.get(step) if isinstance(value, dict) else None
    return value


def kind(value):
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        Number: "number",
        bool: "boolean",
    }
    return type_names.get(type(value), "null")


def string(value, *steps):
    value = get_path(value, *steps)
    return value if isinstance(value, str) else None


def identifier(value, *steps):
    value = get_path(value, *steps)
    return value.written if isinstance(value, Number) else string(value)


def text(value, *steps):
    value = get_path(value, *steps)
    return json.dumps(value) if isinstance(value, bool) else identifier(value)


def integer(value):
    if (
        isinstance(value, Number)
        and re.fullmatch(r"-?\d+", value.written)
        and -(2**63) <= int(value.written) < 2**63
    ):
        return int(value.written)
    return None


def quantity(value):
    if isinstance(value, Number) or re.fullmatch(
        r"[0-9]+(\.[0-9]+)?", string(value) or ""
    ):
        return float(text(value))
    return None


def enumerate_objects(value):
    return (
        [(pos, item) for pos, item in enumerate(value) if isinstance(item, dict)]
        if isinstance(value, list)
        else []
    )


def to_hashable(value, parse_number=Decimal):
    """Return a hashable representation that compares equal for equivalent JSON values."""
    if isinstance(value, dict):
        return "object", tuple(
            sorted(
                (name, to_hashable(child, parse_number))
                for name, child in value.items()
            )
        )
    if isinstance(value, list):
        return "array", tuple(to_hashable(child, parse_number) for child in value)
    return kind(value), (
        parse_number(value.written) if isinstance(value, Number) else value
    )


def render(value):
    if isinstance(value, dict):
        names = sorted(value)
        return (
            "{"
            + ",".join(f"{render(name)}:{render(value[name])}" for name in names)
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(render, value)) + "]"
    return (
        value.written
        if isinstance(value, Number)
        else json.dumps(value, ensure_ascii=False)
    )


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def truncate_to_seconds(timestamp):
    return timestamp and timestamp.replace(microsecond=0)


def lower_ascii(value):
    return re.sub("[A-Z]", lambda match: match[0].lower(), value)


def parse_utc(timestamp_str):
    if not re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", timestamp_str, re.ASCII):
        return None
    try:
        return datetime(*map(int, re.split("[- :]", timestamp_str)), tzinfo=UTC)
    except ValueError:
        return None


def place(key, prefix=RAW):
    """Parse an object key into (folder, fname), or return None if it is not a document file key."""
    segments = (
        key[len(prefix) :].split("/")
        if key and key.startswith(prefix) and key.endswith("json")
        else []
    )
    return (segments[0], "/".join(segments[1:])) if len(segments) in (2, 3) else None


class Tables:
    def __init__(self, folder):
        self.folder = folder
        self.rows = cache(self._read)

    def _read(self, name):
        return [
            SimpleNamespace(**row)
            for row in pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        ]

    def files_below(self, prefix, table="lake_objects"):
        files = {}
        for row in self.rows(table):
            if location := place(row.object_key, prefix):
                value = parse_json(row.content)
                entity = get_path(value, location[0])
                files[location] = SimpleNamespace(
                    **vars(row),
                    folder=location[0],
                    fname=location[1],
                    value=value,
                    entity=entity,
                    id=identifier(entity, "id"),
                )
        return files

    @cached_property
    def files(self):
        """Raw document files, keyed by (folder, fname)."""
        return self.files_below(RAW)

    @cached_property
    def copies(self):
        """Valid raw files, grouped by (folder, id)."""
        return group_by_id(self.files.values())

    @cached_property
    def manifest(self):
        return {(row.folder, row.fname): row for row in self.rows("file_manifest")}

    @cached_property
    def stored(self):
        return {(row.folder, row.id): row for row in self.rows("stored_documents")}

    def messages(self, name="lake_messages"):
        """Return the decoded messages in delivery order."""
        decoded = []
        for row in sorted(self.rows(name), key=lambda message: message.delivery_seq):
            value = parse_json(row.body)
            s3_object = get_path(value, "Records", 0, "s3", "object")
            has_receive_time = re.fullmatch("[0-9]{1,13}", row.first_receive_ms or "")
            received_at = (
                EPOCH + timedelta(milliseconds=int(row.first_receive_ms))
                if has_receive_time
                else None
            )
            key = string(s3_object, "key")
            decoded.append(
                SimpleNamespace(
                    **vars(row),
                    value=value,
                    key=key,
                    place=place(key),
                    size=integer(get_path(s3_object, "size")),
                    received=received_at,
                )
            )
        return decoded


def group_by_id(files):
    return group_by(
        [file for file in files if file and file.id is not None],
        lambda file: (file.folder, file.id),
    )


def by_fname(file):
    return file.fname


def select_bulk_load_file(files, keep_last_folders=AUDITED_FOLDERS):
    return (max if files[0].folder in keep_last_folders else min)(files, key=by_fname)


def greedy_chunks(files, threshold_bytes):
    """Group files by (folder, chunk id), closing each chunk once its size exceeds `threshold_bytes`."""
    chunks = defaultdict(list)
    for folder, folder_files in group_by(files, lambda file: file.folder).items():
        chunk_id = chunk_bytes = 0
        for file in sorted(folder_files, key=by_fname):
            chunks[folder, chunk_id].append(file)
            chunk_bytes += file.size or 0
            if chunk_bytes > threshold_bytes:
                chunk_id, chunk_bytes = chunk_id + 1, 0
    return dict(chunks)
