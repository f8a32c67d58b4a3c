"""Tests for secret detection and redaction. All keys and passwords are synthetic."""

import random
import re
import string
from itertools import pairwise, product

import numpy as np
import pytest

from granary.llm.crf import LinearChainCRF, _compute_marginals
from granary.llm.secret_scan import find_secrets, fit_secret_tagger, redact_secrets
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    collect_dicts,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_executed_plan

HEX = "0123456789abcdef" * 2


def find_pattern_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def tagger(spark):
    rng = random.Random(1)
    texts = [
        ". ".join(generate_text(rng, 9).capitalize() for _ in range(12))
        for _ in range(200)
    ]
    return fit_secret_tagger(documents(spark, list(enumerate(texts + EDGE_CASE_TEXTS))))


def test_crf_decoding_and_marginals_match_brute_force():
    rng = np.random.default_rng(1)
    for _ in range(30):
        transitions, emissions = rng.normal(size=(3, 3)), rng.normal(
            size=(2, 6, 3)
        ) * 3 + [2, 0, 0]
        paths = np.array(list(product(range(3), repeat=6)))
        path_scores = [
            seq[np.arange(6), paths].sum(1)
            + transitions[paths[:, :-1], paths[:, 1:]].sum(1)
            for seq in emissions
        ]
        best_paths = [
            paths[
                np.argmax(
                    score + transitions[0, paths[:, 0]] + transitions[paths[:, -1], 0]
                )
            ]
            for score in path_scores
        ]
        decoded = LinearChainCRF(np.empty(0), transitions).decode(
            emissions.reshape(12, 3), np.arange(13) % 6 == 0
        )
        assert decoded.tolist() == np.concatenate(best_paths).tolist()
        path_probs = np.exp(path_scores[0]) / np.exp(path_scores[0]).sum()
        assert _compute_marginals(emissions, transitions)[0][0] == pytest.approx(
            np.tensordot(path_probs, np.eye(3)[paths], 1)
        )


def test_pattern_spans_match_python_reference(spark, tagger):
    rng = random.Random(2)
    fragments = [
        "token",
        "PassWd",
        "api_key",
        "to\u212aen",
        *'=: "\n',
        "é🌽",
        "abc",
        "AKIA",
        "Z9" * 4,
        HEX[:12],
    ]
    texts = (
        ["".join(rng.choices(fragments, k=30)) for _ in range(1000)]
        + EDGE_CASE_TEXTS
        + ["é " * 500_000 + HEX]
    )
    secrets_df = find_secrets(
        with_conflicting_columns(documents(spark, list(enumerate(texts))), "secrets"),
        tagger,
    )
    rows = collect_dicts(secrets_df)
    for row in rows:
        spans = [(span["kind"], span["start"], span["end"]) for span in row["secrets"]]
        assert [span for span in spans if span[0] != "tagged"] == find_pattern_spans(
            row["text"] or ""
        )
        assert all(prev[1] <= curr[1] for prev, curr in pairwise(spans))
    assert {span["kind"] for row in rows for span in row["secrets"]} == {
        "assign",
        "access",
        "hex",
        "tagged",
    }
    assert (
        get_executed_plan(secrets_df.filter("size(secrets) > 0")).count(
            "ArrowEvalPython"
        )
        == 1
    )


def test_tagger_detects_unseen_secrets_missed_by_patterns_without_false_positives(
    spark, tagger
):
    rng, cases = random.Random(3), []
    templates = [
        "clone with ghp_{0} then",
        "Authorization: Bearer {0}\n",
        'pwd = "{1}7";',
        "the password is {1}42 ok",
    ]
    non_secrets = [
        "mail la.34@ra7.example.com",
        "call +1-555-010-9999",
        "see v2.10.3 at 10.0.0.1",
        "a secret garden",
        "",
    ]
    for _ in range(300):
        key = "".join(rng.choices(string.ascii_letters + string.digits, k=36))
        cases.append(
            (
                f"{generate_text(rng, 60)} {rng.choice(templates).format(key, key[:9])} {generate_text(rng, 60)}",
                key[:9],
            )
        )
        cases.append(
            (
                f"{generate_text(rng, 60)} {rng.choice(non_secrets)} {generate_text(rng, 60, 'north')}",
                None,
            )
        )
    docs_df = documents(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]
    )
    redacted_texts = [
        row["text"]
        for row in collect_dicts(redact_secrets(docs_df, tagger).orderBy("doc_id"))
    ]
    assert not any(find_pattern_spans(text) for text, _ in cases)
    assert (
        np.mean(
            [
                key not in redacted
                for (_, key), redacted in zip(cases, redacted_texts)
                if key
            ]
        )
        > 0.97
    )
    assert all(
        redacted == text
        for (text, key), redacted in zip(cases, redacted_texts)
        if not key
    )


def test_redaction_preserves_key_names_nulls_and_other_columns(spark, tagger):
    text = f'🌽 token = "{HEX}" and password=hunter22\n{HEX}'
    input_rows = [*enumerate(EDGE_CASE_TEXTS), (None, text), (None, text)]
    docs_df = with_conflicting_columns(documents(spark, input_rows), "secrets")
    redacted_df = redact_secrets(docs_df, tagger, "#")
    rows = collect_dicts(redacted_df)
    assert redacted_df.columns == docs_df.columns and all(
        row[name] == "theirs" for row in rows for name in CONFLICTING_COLUMNS
    )
    expected = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, '🌽 token = "#" and password=#\n#')] * 2,
    ]
    assert_same_rows([(row["doc_id"], row["text"]) for row in rows], expected)


def test_tagger_trains_on_empty_corpus(spark):
    tagger = fit_secret_tagger(documents(spark, []), n_examples=500)
    assert find_secrets(documents(spark, []), tagger).count() == 0
    assert [
        row["secrets"]
        for row in collect_dicts(find_secrets(documents(spark, [(1, "")]), tagger))
    ] == [[]]
