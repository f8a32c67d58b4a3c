"""Test that license detection ignores formatting but rejects altered wording. Copyright holders are fictional."""

import textwrap

from granary.llm.license_texts import LICENSE_TEXTS, iter_known_texts
from granary.llm.licenses import scan_licenses
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import get_executed_plan, collect_rows

LICENSE_TEXT_BY_ID = {license_id: text for license_id, _, _, text in LICENSE_TEXTS}
NO_MATCH = [], None, None


def run_license_scan(spark, texts, catalog_df=None):
    result_df = scan_licenses(
        with_conflicting_columns(
            documents(spark, list(enumerate(texts))), "scope", "license"
        ),
        catalog_df,
    )
    assert not any(
        operator in get_executed_plan(result_df)
        for operator in ("Python", "Arrow", "NestedLoop")
    )
    return [row[1:] for row in collect_rows(result_df.orderBy("doc_id"))]


def test_ignores_formatting_spelling_variants_and_copyright_lines(spark, any_size):
    mit = LICENSE_TEXT_BY_ID["MIT"]
    bsd = LICENSE_TEXT_BY_ID["BSD-3-Clause"]
    apache_header = textwrap.indent(
        LICENSE_TEXT_BY_ID["Apache-2.0"].replace("http:", "https:"),
        "# ",
        lambda _: True,
    )
    cases = {
        f"The MIT Licence\r\n\r\nCopyright (c) 2031 A. Lind\r\n\r\n{textwrap.fill(mit.upper(), 23)}": (
            ["MIT"],
            "permissive",
            "text",
        ),
        "© 2030 Lind\nAll rights reserved.\n\n"
        + bsd.replace("HOLDER OR", "OWNER OR").replace("1.", " (a)"): (
            ["BSD-3-Clause"],
            "permissive",
            "text",
        ),
        LICENSE_TEXT_BY_ID["BSD-2-Clause"].replace(" and ", " & "): (
            ["BSD-2-Clause"],
            "permissive",
            "text",
        ),
        f"# Copyright 2029 Lind\n#\n{apache_header}\n\nprint(1)": (
            ["Apache-2.0"],
            "permissive",
            "paragraph",
        ),
        "word " * 200_000
        + "\nLicensed under CC BY-NC 4.0.\nReleased under the MIT License.": (
            ["CC-BY-NC-4.0", "MIT"],
            "non_commercial",
            "line",
        ),
        "Hello.\nThis work is licenced under the GNU General Public Licence, version 3": (
            ["GPL-3.0-only"],
            "copyleft",
            "line",
        ),
        "/* SPDX-License-Identifier: MPL-2.0 */\nint x;": (
            ["MPL-2.0"],
            "copyleft",
            "line",
        ),
        "Hello.\nAll rights reserved.": (
            ["LicenseRef-All-Rights-Reserved"],
            "proprietary",
            "line",
        ),
        mit.replace("free of charge", "for a fee"): NO_MATCH,
        "Not released under the MIT License.": NO_MATCH,
        "Licensed under the Apache License, Version 3.0.": NO_MATCH,
        **dict.fromkeys(
            [*EDGE_CASE_TEXTS, "Copyright 2030 Lind", "-" * 500_000], NO_MATCH
        ),
    }
    assert run_license_scan(spark, cases) == list(cases.values())


def test_each_known_text_matches_only_its_own_license(spark):
    known_texts = list(iter_known_texts())
    assert run_license_scan(spark, [text for *_, text in known_texts]) == [
        ([license_id], category, "text") for license_id, category, _ in known_texts
    ]


def test_supports_custom_license_catalog(spark):
    catalog_rows = [
        ("House", "internal", "For staff only."),
        ("Void", "internal", "..."),
    ]
    catalog_df = spark.createDataFrame(catalog_rows, ["license", "category", "text"])
    actual = run_license_scan(
        spark, ["FOR STAFF\nONLY", "", LICENSE_TEXT_BY_ID["MIT"]], catalog_df
    )
    assert actual == [(["House"], "internal", "text"), NO_MATCH, NO_MATCH]


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    docs = documents(
        spark,
        [
            (1, LICENSE_TEXT_BY_ID["ISC"]),
            (1, LICENSE_TEXT_BY_ID["ISC"]),
            (None, LICENSE_TEXT_BY_ID["MIT"]),
        ],
    )
    result_df = scan_licenses(docs).orderBy("doc_id").select("doc_id", "licenses")
    assert collect_rows(result_df) == [(None, ["MIT"]), (1, ["ISC"]), (1, ["ISC"])]
    assert scan_licenses(documents(spark, [])).collect() == []
