from collections import Counter
from datetime import timedelta
from urllib.parse import unquote_plus

from tests.brute_force import common as c
from tests.brute_force import record_files as r


def _resolve_deliveries(tables):
    """Yield (message, file) for each delivery. The file is None if it is missing or invalid."""
    for message in tables.messages():
        file = tables.files.get(message.place)
        yield message, file if file and file.id is not None else None


def notification_parse(tables):
    for message in tables.messages():
        records = c.get_path(message.value, "Records")
        segments = dict(
            enumerate([] if message.key is None else message.key.split("/"))
        )
        fname = (
            f"{segments[4]}/{segments[5]}" if len(segments) == 6 else segments.get(4)
        )
        yield (
            message.delivery_seq,
            len(records) if isinstance(records, list) else None,
            c.string(records, 0, "s3", "bucket", "name"),
            message.key,
            message.size,
            segments.get(3),
            fname,
            message.received and message.received.strftime("%Y-%m-%d %H:%M:%S"),
        )


def missed_notifications(tables):
    messages = tables.messages()
    messages_by_location = c.group_by(messages, lambda message: message.place)
    first_sent_at = min((message.sent_at for message in messages), default=None)
    for location, file in tables.files.items():
        last_sent_at = max(
            (message.sent_at for message in messages_by_location.get(location, [])),
            default=None,
        )
        if (
            first_sent_at
            and file.last_modified >= first_sent_at
            and not (last_sent_at and last_sent_at >= file.last_modified)
        ):
            yield *location, (
                "earlier_write_only" if last_sent_at else "never_announced"
            ), file.last_modified, last_sent_at


def misencoded_notifications(tables):
    existing_keys = {row.object_key for row in tables.rows("lake_objects")}
    for key, messages in c.group_by(
        tables.messages(), lambda message: message.key
    ).items():
        if key and key not in existing_keys and unquote_plus(key) in existing_keys:
            yield unquote_plus(key), key, len(messages), messages[-1].delivery_seq


def event_bulk_agreement(tables):
    event_files = {
        (file.folder, file.id): file for _, file in _resolve_deliveries(tables) if file
    }
    counts = Counter()
    for (folder, document_id), files in tables.copies.items():
        manifest_files = [
            file for file in files if (folder, file.fname) in tables.manifest
        ]
        event_file = event_files.get((folder, document_id))
        if event_file and manifest_files:
            counts[
                folder,
                (
                    "same"
                    if event_file is c.select_bulk_load_file(manifest_files)
                    else "different"
                ),
            ] += 1
        else:
            counts[
                folder,
                "event" if event_file else "bulk" if manifest_files else "neither",
            ] += 1
    outcomes = ("same", "different", "event", "bulk", "neither")
    return {
        (folder, *[counts[folder, outcome] for outcome in outcomes])
        for folder, _ in counts
    }


def stream_document_ingest(tables):
    contents = {key: (row.json, row.appended_at) for key, row in tables.stored.items()}
    contents |= {
        (file.folder, file.id): (file.content, c.RUN_TIME)
        for _, file in _resolve_deliveries(tables)
        if file
    }
    audit_columns = ("updated_at", "external_id", "reconciled_at", "is_rejected")
    return [
        (
            *key,
            *values,
            *[getattr(tables.stored.get(key), name, None) for name in audit_columns],
        )
        for key, values in contents.items()
    ]


def stream_manifest_upsert(tables):
    rows = {
        key: (row.size, row.date, row.updated_at)
        for key, row in tables.manifest.items()
    }
    rows |= {
        message.place: (
            message.size,
            c.truncate_to_seconds(message.received),
            c.RUN_TIME,
        )
        for message in tables.messages()
        if message.place
    }
    return [(*key, *row) for key, row in rows.items()]


def stream_newest_version_wins(tables):
    writes = [(message, file) for message, file in _resolve_deliveries(tables) if file]
    for key, versions in c.group_by(
        writes, lambda write: (write[1].folder, write[1].id)
    ).items():
        message, file = max(
            versions,
            key=lambda write: (
                write[0].sent_at,
                write[1].fname,
                -write[0].delivery_seq,
            ),
        )
        yield *key, file.fname, file.content, message.sent_at, message.delivery_seq


def stream_dead_letters(tables):
    for message in tables.messages():
        file = tables.files.get(message.place)
        reasons = {
            "bad_body": message.value is c.INVALID_JSON,
            "no_key": message.key is None,
            "not_document": message.place is None,
            "missing": file is None,
            "unreadable": file and file.content is None,
            "empty": file and file.content == '""',
            "invalid": file and file.id is None,
        }
        if reason := next(filter(reasons.get, reasons), None):
            yield message.delivery_seq, message.message_id, message.key, reason, message.body


def queue_pull_acknowledge(tables):
    for message_id, deliveries in c.group_by(
        _resolve_deliveries(tables), lambda delivery: delivery[0].message_id
    ).items():
        writes = [
            (message.delivery_seq, file.folder, file.id)
            for message, file in deliveries
            if file
        ]
        yield message_id, len(deliveries), bool(writes), *min(
            writes, default=(None, None, None)
        )


def queue_retry(tables):
    next_day_files = tables.files_below(c.RAW, "lake_objects_later")
    valid_files = {
        location: file
        for location, file in next_day_files.items()
        if file.id is not None
    }
    for message_id, deliveries in c.group_by(
        _resolve_deliveries(tables), lambda delivery: delivery[0].message_id
    ).items():
        if not any(file for _, file in deliveries):
            recovered = [
                (message.delivery_seq, valid_files[message.place])
                for message, _ in deliveries
                if message.place in valid_files
            ]
            writes = [
                (delivery_seq, file.folder, file.id, file.content)
                for delivery_seq, file in recovered
            ]
            yield message_id, len(deliveries), bool(writes), *min(
                writes, default=[None] * 4
            )


def stream_redelivery_dedup(tables):
    return {
        (message.message_id, message.sent_at, message.body, message.key)
        for message in tables.messages()
    }


def stream_hourly_arrivals(tables):
    def to_epoch_ms(timestamp):
        return (timestamp - c.EPOCH) // timedelta(milliseconds=1)

    document_messages = [message for message in tables.messages() if message.place]
    hourly_windows = c.group_by(
        document_messages,
        lambda message: (
            message.place[0],
            message.sent_at.replace(minute=0, second=0, microsecond=0),
        ),
    )
    for key, messages in hourly_windows.items():
        delays_ms = [
            to_epoch_ms(message.received) - to_epoch_ms(message.sent_at)
            for message in messages
            if message.received
        ]
        yield *key, len(messages), sum(message.size or 0 for message in messages), max(
            delays_ms, default=None
        )


def stream_rewrite_bursts(tables):
    keyed_messages = sorted(
        (message for message in tables.messages() if message.key is not None),
        key=lambda message: (message.key, message.sent_at),
    )
    bursts = []
    for previous, message in zip([None, *keyed_messages], keyed_messages):
        if (
            not previous
            or previous.key != message.key
            or message.sent_at - previous.sent_at > timedelta(minutes=10)
        ):
            bursts.append([])
        bursts[-1].append(message)
    for burst in bursts:
        if (n_messages := len({message.message_id for message in burst})) > 1:
            yield burst[0].key, burst[0].sent_at, burst[-1].sent_at, n_messages, len(
                burst
            )


def stream_mask_record_files(tables):
    notified_keys = {message.key for message in tables.messages("record_messages")}
    for file, pos, record in r.records(r.files(tables)):
        if (
            file.key in notified_keys
            and file.folder in r.MASKS
            and (masked := r.mask_record(file.folder, record))
        ):
            name = masked["FirstName" if file.folder == "user" else "Name"]
            yield f"obfuscated_data/{file.key}", pos, masked[
                r.MASKS[file.folder][0]
            ], name, c.render(masked)


def stream_delta_apply(tables):
    for directory, files in r.group_by_directory(
        file for file in r.files(tables, "farm/") if file.is_array
    ).items():
        for record_id, (file, record) in r.get_latest_records(
            r.sort_chronologically(r.chosen(files))
        ).items():
            yield directory, record_id, *r.get_text_values(
                record, "Name AccountId Acres Active"
            ), file.key


def stream_ndjson_append(tables):
    json_object_files = [
        file for file in tables.files.values() if isinstance(file.value, dict)
    ]
    monthly_partitions = c.group_by(
        json_object_files,
        lambda file: (file.folder, file.last_modified.strftime("%Y-%m")),
    )
    return [
        (*key, len(files), len(c.group_by_id(files)))
        for key, files in monthly_partitions.items()
    ]
