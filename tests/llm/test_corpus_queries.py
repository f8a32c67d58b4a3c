"""Test the corpus queries and pipeline on generated tables against SQL and plain Python references."""

import hashlib
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from granary.llm import queries
from granary.llm.jaccard import SimilarityConfig
from granary.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_dicts,
    documents,
    with_conflicting_columns,
)
from tests.llm.test_jaccard import brute_force_groups
from tests.llm.test_packing import best_fit_decreasing, count_sequences, expected_pieces
from tests.llm.test_secret_scan import find_pattern_spans
from tests.support import assert_same_rows, generated_data_path, collect_rows


@pytest.fixture(scope="module")
def folder():
    return generated_data_path("sf0.01")


def table(folder, name, *columns):
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{folder}/{name}.parquet", columns=[*columns]
        ).to_pylist()
    ]


def assert_packed(packed_df, texts):
    expected = [
        (*piece[:-1], zlib.crc32(piece[-1])) for piece in expected_pieces(texts, 1024)
    ]
    assert_same_rows(collect_rows(packed_df.drop("sequence_id", "offset")), expected)
    assert count_sequences(collect_dicts(packed_df), 1024) == best_fit_decreasing(
        [piece[3] for piece in expected], 1024
    )


def test_document_languages(spark, folder):
    labels = dict(table(folder, "documents", "doc_id", "lang"))
    rows = collect_rows(queries.document_languages(spark, folder))
    assert sorted(row[:2] for row in rows) == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 5 == 0) for doc_id in sorted(labels)
    ]
    correct = [
        prediction == labels[doc_id]
        for doc_id, held_out, prediction, _ in rows
        if held_out
    ]
    assert sum(correct) / len(correct) >= 0.99


def test_packed_documents(spark, folder):
    assert_packed(
        queries.packed_documents(spark, folder),
        table(folder, "documents", "doc_id", "text"),
    )


def test_document_secrets(spark, folder):
    rows_by_id = {
        row["doc_id"]: row
        for row in collect_dicts(queries.document_secrets(spark, folder))
    }
    for doc_id, text in table(folder, "documents", "doc_id", "text"):
        spans, row = find_pattern_spans(text), rows_by_id.pop(doc_id)
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert set(formatted_spans) <= set(row["spans"].split(",")) and bool(
            row["spans"]
        ) == bool(spans)
    assert not rows_by_id


def test_archived_pages(spark, folder):
    expected = [
        (page_id, len(html.encode()), 32, "response")
        for page_id, html in table(folder, "pages", "page_id", "html")
    ]
    pages_df = queries.archived_pages(spark, folder)
    actual_df = pages_df.selectExpr(
        "page_id", "payload_bytes", "length(payload_digest)", "record_type"
    )
    assert_same_rows(collect_rows(actual_df), expected)


def test_document_licenses(spark, folder):
    texts = table(folder, "documents", "doc_id", "text")
    expected = [
        (doc_id, "licens" in text.lower() or "rights reserved" in text.lower())
        for doc_id, text in texts
    ]
    assert_same_rows(
        collect_rows(
            queries.document_licenses(spark, folder).selectExpr(
                "doc_id", "licenses != ''"
            )
        ),
        expected,
    )


def test_each_pipeline_stage_produces_expected_output(spark, folder):
    input_rows = table(folder, "documents", "doc_id", "text", "lang", "source")
    edge_cases = [
        *enumerate(EDGE_CASE_TEXTS, 5000),
        input_rows[0],
        (None, input_rows[1][1]),
        (6000, input_rows[3][1][::-1] * 50),
    ]
    docs = with_conflicting_columns(
        documents(spark, input_rows + edge_cases), "rate", "score", "secrets", "length"
    )
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs, folder))
        assert result_df.dtypes == docs.dtypes
        docs, rows = result_df, collect_dicts(result_df)
        assert all(
            row["n_chars"] == len(row["text"]) and row["rate"] == "theirs"
            for row in rows
        )
        stage_outputs.append([(row["doc_id"], row["text"]) for row in rows])
    language_filtered, deduplicated, redacted, mixed = stage_outputs

    assert len(
        {doc_id for doc_id, _ in language_filtered} & {row[0] for row in input_rows}
    ) >= 0.995 * len(input_rows)
    assert not {text for _, text in language_filtered} & {None, "", "12 + 34"}
    groups = brute_force_groups(
        {row for row in language_filtered if row[0] is not None}, SimilarityConfig()
    )
    assert sorted(doc_id for doc_id, _ in deduplicated) == sorted(
        {label for *_, label in groups}
    )
    assert {doc_id for doc_id, _ in set(deduplicated) - set(redacted)} == {
        doc_id for doc_id, text in deduplicated if find_pattern_spans(text)
    }
    assert len(redacted) == len(deduplicated) and not any(
        find_pattern_spans(text) for _, text in redacted
    )
    assert set(mixed) < set(redacted) and max(Counter(mixed).values()) > 1
    assert_packed(
        corpus_pipeline.STAGES[-1][1](spark, docs, folder).withColumn(
            "ids", F.crc32("ids")
        ),
        mixed,
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
