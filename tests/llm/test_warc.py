"""Test that WARC archives round-trip pages losslessly and are written deterministically."""

import base64
import gzip
import hashlib
import random
import re
import zlib
from unittest.mock import patch

import pytest

from granary.llm.warc import ArchiveLayout, read_archive, write_archive
from granary.paths import SharedPath
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_dicts,
    generate_text,
    with_conflicting_columns,
)
from tests.support import RUN_TIME, force_large_data_plans, assert_same_rows

SMALL_FILE_LAYOUT = ArchiveLayout(file_bytes=8000, min_shards=4)


def create_pages_df(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def make_edge_case_pages():
    rng = random.Random(1)
    bodies = [
        generate_text(rng, 80) if i % 3 else "<p>a third of all pages</p>"
        for i in range(150)
    ]
    bodies += [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
        generate_text(rng, 8000),
    ]
    urls = [
        None,
        "",
        "https://example.org/a b\r\nWARC-Type: é",
        "https://example.org/?q=%20",
    ]
    rows = [
        (page_id, rng.choice(urls), body)
        for page_id, body in zip(rng.sample(range(-9, 999), 160), bodies)
    ]
    return rows + [rows[0], rows[1], (None, None, rows[2][2]), (None, None, "no id")]


def read_archive_files(archive_dir):
    return {file.name: file.read_bytes() for file in archive_dir.glob("*.gz*")}


def test_round_trips_edge_case_pages(spark, tmp_path):
    pages = make_edge_case_pages()
    manifest = collect_dicts(
        write_archive(
            with_conflicting_columns(create_pages_df(spark, pages), "shard"),
            str(tmp_path),
            RUN_TIME,
            SMALL_FILE_LAYOUT,
        )
    )
    rows = collect_dicts(read_archive(spark, str(tmp_path)))
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        canonical_id = max(
            (
                other_id
                for other_id, _, other_html in pages
                if (other_html or "") == (html or "") and other_id is not None
            ),
            default=None,
        )
        digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_fields = (
            ("response", payload, None)
            if page_id == canonical_id
            else ("revisit", None, canonical_id)
        )
        expected.append((page_id, len(payload), digest, *record_fields))
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "payload",
        "refers_to",
    )
    assert_same_rows([[row[name] for name in columns] for row in rows], expected)
    records_by_id = {row["record_id"]: row for row in rows}
    assert len(records_by_id) == len(rows)
    revisits = [row for row in rows if row["record_type"] == "revisit"]
    assert all(
        records_by_id[row["refers_to_record"]]["page_id"] == row["refers_to"]
        for row in revisits
    )
    assert "https://example.org/a%20b%0D%0AWARC-Type:%20%C3%A9" in {
        row["url"] for row in rows
    }

    files = read_archive_files(tmp_path)
    assert {entry["file"]: entry["sha256"] for entry in manifest} == {
        name: hashlib.sha256(content).hexdigest() for name, content in files.items()
    }
    assert len(files) > 2 * len({entry["shard"] for entry in manifest}) > 2
    assert all(
        len(files[entry["file"]]) <= 8000 or entry["n_pages"] == 1 for entry in manifest
    )
    decompressed = b"".join(gzip.decompress(files[name]) for name in sorted(files))
    assert list(
        map(int, re.findall(rb"\r\nWARC-Page-ID: (\S+)", decompressed))
    ) == sorted(page_id for page_id, *_ in pages[:-2])
    first_member = zlib.decompressobj(31).decompress(files[min(files)])
    assert (
        first_member.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo")
        and first_member.count(b"WARC/1.1") == 1
    )


def test_failed_write_is_not_committed_and_retry_writes_identical_bytes(
    spark, tmp_path
):
    pages_df = create_pages_df(spark, make_edge_case_pages())
    with patch.object(
        SharedPath, "move_to", side_effect=OSError("stopped")
    ), pytest.raises(OSError, match="stopped"):
        write_archive(pages_df, str(tmp_path), RUN_TIME, SMALL_FILE_LAYOUT)
    first_attempt_files = read_archive_files(tmp_path)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_archive(spark, str(tmp_path))
    with force_large_data_plans(spark):
        write_archive(
            pages_df.repartition(7), str(tmp_path), RUN_TIME, SMALL_FILE_LAYOUT
        )
    assert read_archive_files(tmp_path) == first_attempt_files
    with pytest.raises(FileExistsError):
        write_archive(pages_df, str(tmp_path), RUN_TIME)


def test_small_payloads_skip_deduplication_and_corruption_is_detected(spark, tmp_path):
    pages_df = create_pages_df(
        spark,
        [
            (1, None, "tiny"),
            (2, None, "tiny"),
            (3, None, "é" * 2_000_000),
            (4, None, "é" * 2_000_000),
        ],
    )
    write_archive(
        pages_df,
        str(tmp_path),
        RUN_TIME,
        ArchiveLayout(min_shards=1, min_revisit_bytes=5),
    )
    assert [
        row["refers_to"] for row in collect_dicts(read_archive(spark, str(tmp_path)))
    ] == [None, None, 4, None]
    (file,) = tmp_path.glob("*.gz")
    # Deliberately corrupt the archive.
    file.write_bytes(
        gzip.compress(gzip.decompress(file.read_bytes()).replace(b"tiny", b"tinY"))
    )
    with pytest.raises(Exception, match="does not match"):
        read_archive(spark, str(tmp_path)).collect()


def test_round_trips_empty_archive(spark, tmp_path):
    assert (
        write_archive(create_pages_df(spark, []), str(tmp_path), RUN_TIME).count() == 0
    )
    assert read_archive(spark, str(tmp_path)).count() == 0
