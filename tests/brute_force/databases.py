from tests.brute_force import common as c
from tests.brute_force import documents, manifests


def database_manifest_roundtrip(tables):
    return manifests.manifest_rebuild(tables)


def database_upsert_read_back(tables):
    rows = {
        key: (*key, row.json, row.appended_at, False)
        for key, row in tables.stored.items()
    }
    for key, files in tables.copies.items():
        rows[key] = (
            *key,
            max(files, key=lambda file: (file.last_modified, file.fname)).content,
            c.RUN_TIME,
            True,
        )
    return rows.values()


def database_shared_upserts(tables):
    rows = {key: tuple(vars(row).values()) for key, row in tables.stored.items()}
    rows |= {
        row[:2]: row
        for row in documents.bulk_document_load(tables)
        if row[0] in c.AUDITED_FOLDERS or row[:2] not in rows
    }
    for message in tables.messages():
        if (file := tables.files.get(message.place)) and file.id is not None:
            key = file.folder, file.id
            rows[key] = *key, file.content, c.NEXT_DAY, *rows.get(key, [None] * 8)[4:]
    return rows.values()
