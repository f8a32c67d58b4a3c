"""Test that language identification is accurate and calibrated on held-out texts."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from granary.llm import language
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_dicts,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_executed_plan


def generate_labelled_texts(seed, count, max_words):
    rng = random.Random(seed)
    labels = rng.choices(list(SYLLABLES), [6, 3, 1], k=count)
    return [
        (doc_id, generate_text(rng, rng.randint(1, max_words), lang), lang)
        for doc_id, lang in enumerate(labels)
    ]


@pytest.fixture(scope="module")
def model(spark):
    ignored_rows = [(-1, None, "never"), (-2, "1 + 1", "never"), (-3, "no label", None)]
    return language.fit_language_model(
        documents(spark, generate_labelled_texts(1, 1500, 30) + ignored_rows),
        language.TrainingConfig(600),
    )


def test_held_out_accuracy_and_calibration(spark, model):
    assert model.languages == ("east", "north", "south")
    rows = collect_dicts(
        language.identify_languages(
            documents(spark, generate_labelled_texts(2, 1500, 4)), model
        )
    )
    accuracy = np.mean([row["lang_pred"] == row["lang"] for row in rows])
    assert accuracy > 0.97
    assert np.mean([row["score"] for row in rows]) == pytest.approx(accuracy, abs=0.03)
    assert np.mean([row["score"] for row in rows if row["text"] == "en"]) < 0.9


def test_model_is_sparse_and_independent_of_partitioning(spark):
    docs = documents(spark, generate_labelled_texts(3, 200, 30))
    config = language.TrainingConfig(l1=0.2)
    base_model, repartitioned_model = (
        language.fit_language_model(df, config) for df in (docs, docs.repartition(5))
    )
    assert (
        np.array_equal(base_model.weights, repartitioned_model.weights)
        and base_model.temperature == repartitioned_model.temperature
    )
    assert (
        0 < len(base_model.features) < (base_model.idf < base_model.idf.max()).sum() / 2
    )


def test_ngram_counts_match_python_reference():
    texts = ["Banana", "", "🌽 ÉÉ", "a" * 50]
    offsets, _, counts = language._count_ngrams(pa.array(texts))
    for text, actual in zip(texts, np.split(counts, offsets[1:-1])):
        padded = f" {text.lower()} "
        expected = Counter(
            padded[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(padded) - n + 1)
        )
        assert sorted(actual) == sorted(expected.values())


def test_identifies_and_filters_edge_case_rows(spark, model):
    rng = random.Random(4)
    long_text = "1234 " * 200_000 + generate_text(rng, 300, "east")
    input_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text, "north"),
        (None, "skjaør"),
        (21, "cionlaño"),
        (21, "cionlaño"),
    ]
    docs = with_conflicting_columns(documents(spark, input_rows), "score", "lang_pred")
    rows = collect_dicts(language.identify_languages(docs, model))
    predictions = {row["doc_id"]: row["lang_pred"] for row in rows}
    assert len(rows) == len(input_rows) and [
        predictions[doc_id] for doc_id in (20, None, 21)
    ] == ["east", "north", "south"]
    assert {row["text"] for row in rows if row["lang_pred"] == "und"} == {
        None,
        "",
        " \t\r\n",
        "12 + 34",
    }
    assert all(
        0 <= row["score"] <= 1 and (row["score"] == 0) == (row["lang_pred"] == "und")
        for row in rows
    )
    assert all(row[name] == "theirs" for row in rows for name in CONFLICTING_COLUMNS)

    filtered_df = language.filter_by_language_score(docs, model)
    assert (
        filtered_df.columns == docs.columns
        and get_executed_plan(filtered_df).count("ArrowEvalPython") == 1
    )
    expected_ids = [row["doc_id"] for row in rows if row["score"] >= 0.5]
    assert Counter(row["doc_id"] for row in collect_dicts(filtered_df)) == Counter(
        expected_ids
    )


@pytest.mark.parametrize(
    ("given", "expected"), [([], ("und", 0.0)), ([(1, "ra", "south")], ("south", 1.0))]
)
def test_handles_empty_or_single_language_training_set(spark, given, expected):
    model = language.fit_language_model(documents(spark, given))
    (row,) = collect_dicts(
        language.identify_languages(documents(spark, [(1, "word")]), model)
    )
    assert (row["lang_pred"], row["score"]) == expected
    assert language.identify_languages(documents(spark, []), model).count() == 0
