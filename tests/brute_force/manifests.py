import re

from tests.brute_force import common as c


def _build_manifest_rows(files):
    return [
        (
            file.folder,
            file.fname,
            file.size,
            c.truncate_to_seconds(file.last_modified),
            c.RUN_TIME,
        )
        for file in files
    ]


def manifest_rebuild(tables):
    return _build_manifest_rows(tables.files.values())


def manifest_rebuild_masked(tables):
    raw_files = [
        file for file in tables.files.values() if file.folder not in c.PII_FOLDERS
    ]
    return _build_manifest_rows(
        raw_files
        + [
            file
            for file in tables.files_below(c.MASKED).values()
            if file.folder in c.PII_FOLDERS
        ]
    )


def manifest_insert_ignore(tables):
    existing_rows = [
        (*key, row.size, row.date, row.updated_at, False)
        for key, row in tables.manifest.items()
    ]
    return existing_rows + [
        (*row, True)
        for row in manifest_rebuild(tables)
        if row[:2] not in tables.manifest
    ]


def manifest_snapshot_roundtrip(tables):
    for files in c.group_by(tables.files.values(), lambda file: file.folder).values():
        for pos, file in enumerate(sorted(files, key=c.by_fname)):
            yield file.folder, file.fname, pos, file.size


def manifest_drift(tables):
    for key in {*tables.files, *tables.manifest}:
        file = tables.files.get(key)
        row = tables.manifest.get(key)
        last_modified = file and c.truncate_to_seconds(file.last_modified)
        if not (
            file
            and row
            and row.size == file.size
            and row.date
            and last_modified <= row.date
        ):
            drift = "changed" if file and row else "unlisted" if file else "gone"
            yield *key, drift, row and row.size, file and file.size, row and row.date, last_modified


def masked_copy_coverage(tables):
    masked_files = tables.files_below(c.MASKED)
    for folder, keys in c.group_by(
        {*tables.files, *masked_files}, lambda key: key[0]
    ).items():
        if folder in c.PII_FOLDERS:
            pairs = [(tables.files.get(key), masked_files.get(key)) for key in keys]
            freshness_flags = [
                masked.last_modified >= raw.last_modified
                for raw, masked in pairs
                if raw and masked
            ]
            missing_counts = sum(not masked for _, masked in pairs), sum(
                not raw for raw, _ in pairs
            )
            yield folder, freshness_flags.count(True), freshness_flags.count(
                False
            ), *missing_counts


def listing_text_manifest(tables):
    for row in tables.rows("listing_lines"):
        fields = re.split("[ \t]+", (row.line or "").strip(" \t"))
        if len(fields) == 4:
            date, time, size, path = fields
            if (
                (last_modified := c.parse_utc(f"{date} {time}"))
                and re.fullmatch("[0-9]{1,18}", size)
                and "/" in path
                and "json" in path
            ):
                yield path, "/".join(path.split("/")[-2:]), int(size), last_modified


def listing_exclusions(tables):
    for row in tables.rows("lake_objects"):
        key = row.object_key
        if not key.startswith(c.RAW):
            yield key, "prefix", row.size
        elif not key.endswith("json"):
            yield key, "suffix", row.size
        elif not c.place(key):
            yield key, "too_shallow" if key.count("/") == 3 else "too_deep", row.size


def source_uri_routing(tables):
    existing_keys = {row.object_key for row in tables.rows("lake_objects")}
    for folder, fname in tables.manifest:
        for environment in ("dev", "prd"):
            is_masked = environment == "dev" and folder in c.PII_FOLDERS
            key = f"{c.MASKED if is_masked else c.RAW}{folder}/{fname}"
            yield environment, folder, fname, is_masked, f"landing-example/{key}", "landing-example", key, key in existing_keys


def folder_totals(tables):
    for folder, files in c.group_by(
        tables.files.values(), lambda file: file.folder
    ).items():
        total_bytes = sum(file.size for file in files)
        contents = [file.content for file in files if file.content is not None]
        yield folder, len(files), total_bytes, len(contents), len(
            "\n".join(contents).encode()
        ), total_bytes > 10**9


def read_completeness(tables):
    contents = {row.object_key: row.content for row in tables.rows("lake_objects")}
    for (folder, fname), row in tables.manifest.items():
        key = f"{c.RAW}{folder}/{fname}"
        if contents.get(key) is None:
            yield folder, fname, (
                "unreadable" if key in contents else "missing"
            ), row.size, None
        elif row.size not in (None, len(contents[key].encode())):
            yield folder, fname, "size_differs", row.size, len(contents[key].encode())


def chunk_plan_greedy(tables):
    chunks = c.greedy_chunks(tables.manifest.values(), 100_000)
    return [
        (folder, file.fname, file.size or 0, chunk_id)
        for (folder, chunk_id), files in chunks.items()
        for file in files
    ]


def chunk_plan_by_offset(tables):
    for folder, files in c.group_by(
        tables.manifest.values(), lambda file: file.folder
    ).items():
        offset = 0
        for file in sorted(files, key=c.by_fname):
            yield folder, file.fname, file.size or 0, offset, offset // 100_000
            offset += file.size or 0


def chunk_statistics(tables):
    files_by_folder = c.group_by(tables.manifest.values(), lambda file: file.folder)
    for (folder, chunk_id), files in c.greedy_chunks(
        tables.manifest.values(), 100_000
    ).items():
        sizes = [file.size or 0 for file in files]
        select_estimate = (
            max
            if sum(file.size or 0 for file in files_by_folder[folder]) > 100_000
            else min
        )
        n_partitions = select_estimate(1 + sum(sizes) // 50_000, 1 + len(sizes) // 10)
        yield folder, chunk_id, len(sizes), sum(sizes), max(sizes), min(sizes), sum(
            sizes
        ) // len(sizes), n_partitions
