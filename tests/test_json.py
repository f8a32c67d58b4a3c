"""Test the JSON functions against Python's parser. Malformed inputs are synthetic."""

import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from granary.functions import json as J
from granary.operators import records, schemas
from tests.brute_force import common as c
from tests.support import collect_rows

json_numbers = st.from_regex(
    r"-?(0|[1-9][0-9]{0,42})(\.[0-9]{1,42})?([eE][+-]?[0-9]{1,2})?", fullmatch=True
)
words = st.text(alphabet='ab "\\,:[]{}-.01e\n\x1fé🌽\ud7ff\uff21', max_size=6)
json_strings = st.builds(json.dumps, words, ensure_ascii=st.booleans())
json_texts = st.recursive(
    json_numbers | json_strings | st.sampled_from(["null", "true", "false"]),
    lambda values: st.lists(values, max_size=3).map(
        lambda items: f"[{', '.join(items)}]"
    )
    | st.lists(st.tuples(json_strings, values).map(":".join), max_size=3).map(
        lambda pairs: f"{{{','.join(pairs)} }}"
    ),
    max_leaves=6,
)


@st.composite
def damaged(draw):
    text = draw(json_texts)
    position = draw(st.integers(0, len(text)))
    return (
        text[:position]
        + draw(st.sampled_from(["", *",:\"[]{}'0.-+x\t"]))
        + text[position + draw(st.integers(0, 1)) :]
    )


def _draw_examples(strategy, max_examples):
    """Draw examples up front so they can be checked in a single Spark job instead of one job per example."""
    drawn = []

    @settings(
        max_examples=max_examples,
        database=None,
        derandomize=True,
        deadline=None,
        suppress_health_check=list(HealthCheck),
    )
    @given(strategy)
    def collect(value):
        drawn.append(value)

    collect()
    return drawn


def _create_parsed_df(spark, contents):
    return J.with_parsed_value(
        spark.createDataFrame([(text,) for text in contents], "content string"),
        "content",
        "value",
    )


def test_parsed_values_match_python_parser(spark):
    extractors = (
        J.kind,
        J.text,
        J.identifier,
        J.string,
        J.integer,
        J.quantity,
        J.render,
    )
    result_df = _create_parsed_df(
        spark, _draw_examples(json_texts | damaged(), 1500)
    ).select("content", *[extract("value") for extract in extractors])
    for content, *actual in collect_rows(result_df):
        value = c.parse_json(content)
        reference_extractors = [
            c.kind,
            c.text,
            c.identifier,
            c.string,
            c.integer,
            c.quantity,
            c.render,
        ]
        assert actual == [
            None if value is c.INVALID_JSON else extract(value)
            for extract in reference_extractors
        ], content


def test_parsed_arrays_match_python_parser(spark):
    rows = [
        (content,)
        for text in _draw_examples(json_texts | damaged(), 600)
        for content in (text, f"[{text}]")
    ]
    arrays_df = J.with_parsed_array(
        spark.createDataFrame(rows, "content string"), "content", "elements"
    )
    for content, rendered in collect_rows(
        arrays_df.select("content", J.render("elements"))
    ):
        value = c.parse_json(content)
        assert rendered == (
            c.render(value) if isinstance(value, list) else None
        ), content


def test_canonical_forms_match_iff_values_are_equal(spark):
    numeric_variants = [
        f"[{sign}{digits}{exponent}]"
        for sign in ("", "-")
        for digits in (
            "0",
            "0.0",
            "1",
            "1.0",
            "10",
            "0.1",
            "0.10",
            "1000",
            "0.001",
            "12.5",
            "125",
            f"1{'0' * 41}",
        )
        for exponent in (
            "",
            "e0",
            "E+1",
            "e-1",
            "e3",
            "e-3",
            "e40",
            "e41",
            "e-41",
            "e400",
        )
    ]
    rows = collect_rows(
        _create_parsed_df(
            spark, numeric_variants + _draw_examples(json_texts, 500)
        ).select("content", J.canonicalize("value"))
    )
    pairs = {
        (c.to_hashable(c.parse_json(content)), canonical) for content, canonical in rows
    }
    assert (
        len(pairs)
        == len({value for value, _ in pairs})
        == len({canonical for _, canonical in pairs})
    )
    assert all(
        c.to_hashable(c.parse_json(canonical)) == value for value, canonical in pairs
    )


@pytest.mark.parametrize("filler", ['"\\\\\\" x"', "1.0", "[]"])
def test_large_documents_are_parsed_without_truncation(spark, filler):
    content = '{"notes":"%s","list":[%s],"id":1.50}' % (
        "\\n" * 500_000,
        ",".join([filler] * 200_000),
    )
    assert collect_rows(
        _create_parsed_df(spark, [content]).select(J.identifier("value", "id"))
    ) == [("1.50",)]


def nested(text, depth):
    return '[{"a":' * (depth // 2) + text + "}]" * (depth // 2)


def test_documents_exceeding_parser_limits_are_validated_and_preserved(spark):
    fragments = _draw_examples(json_texts | damaged(), 150)
    contents = [
        '{"deep":%s,"id":1.50}' % nested(f"[{text}]", 1100) for text in fragments
    ]
    id_by_content = dict(
        collect_rows(
            _create_parsed_df(spark, contents).select(
                "content", J.identifier("value", "id")
            )
        )
    )
    expected = [
        None if c.parse_json(f"[{text}]") is c.INVALID_JSON else "1.50"
        for text in fragments
    ]
    assert [id_by_content[content] for content in contents] == expected

    oversized_docs = [
        '{"deep":%s,"id":1.50}' % nested('"\\"é]"', 30_000),
        '{"id":1.50,"%s":[1.0]}' % ("n\\n" * 30_000),
    ]
    rows = collect_rows(
        _create_parsed_df(spark, oversized_docs).select(
            "content", J.render("value"), J.identifier("value", "id")
        )
    )
    assert [(content == rendered, doc_id) for content, rendered, doc_id in rows] == [
        (True, "1.50")
    ] * 2
    files_df = spark.createDataFrame(
        [(f'[{{"Id":1}}, {oversized_docs[0]}, null]',)], "content string"
    )
    assert collect_rows(records.validate(files_df).select("pos", "reason")) == [
        (0, None),
        (1, None),
        (2, "null"),
    ]


def test_schema_inference_handles_huge_integers_and_deep_nesting(spark):
    files_df = spark.createDataFrame(
        [("farm", '{"huge":%s}' % ("9" * 5000))], "folder string, content string"
    )
    assert collect_rows(schemas.infer_member_types(files_df)) == [
        ("farm", "huge", "integer", 1, 1)
    ]
    value = schemas._decode_object(
        json.JSONDecoder(), '{"a":%s}' % nested('["]", {}]', 30_000)
    )["a"]
    for _ in range(15_000):
        value = value[0]["a"]
    assert value == ["]", {}]
    for malformed in (
        nested("NaN", 30_000),
        nested("1", 30_000)[:-9000],
        nested("[1}", 30_000),
    ):
        assert schemas._decode_object(json.JSONDecoder(), '{"a":%s}' % malformed) == {}


def test_input_cannot_collide_with_sentinels_and_lone_surrogates_stay_distinct(spark):
    raw_ids = ['"\\u0000number:7"', "7", '"a\\ud800"', '"a\\ud801"', '"a?"']
    contents = ['{"id":%s}' % raw_id for raw_id in raw_ids] + [
        '{"id":3},{"granary:end-of-text":{}}] junk'
    ]
    parsed_ids = [
        doc_id
        for (doc_id,) in collect_rows(
            _create_parsed_df(spark, contents).select(J.identifier("value", "id"))
        )
    ]
    assert parsed_ids == ["\x00number:7", "7", "a\uffffd800", "a\uffffd801", "a?", None]
