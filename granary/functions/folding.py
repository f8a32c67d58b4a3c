"""Encode valid JSON to fit the limits of the JVM parser, which rejects deep nesting and very long keys.

A subtree beyond the depth limit is replaced with a marker-prefixed, hex-encoded string. A member with an oversized key
is split into two members with short keys: the first holds the encoded original key, and the second holds the value.
This fallback only runs on input the parser has rejected, so it is designed to avoid recursion rather than for speed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_DEPTH = 500
MAX_NAME_LENGTH = 10_000
# The placeholder for an oversized key is this Unicode noncharacter followed by a hash of the key.
NAME_PLACEHOLDER = "\uffff"

_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_SCALAR_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?|true|false|null"
_TOKEN_PATTERN = rf"{_STRING_PATTERN}|{_SCALAR_PATTERN}|[^ \t\r\n]"

# The JSON grammar as a pushdown automaton: each (top of stack, token type) pair maps to the states replacing the top.
# States: T start, E end, [ and { just opened, a after an element, b before an element, k after a key, c after a colon,
# o after a member, p before a member. Token types: " string, v other scalar; punctuation represents itself.
_STATE_AFTER_VALUE = {"T": "E", "[": "a", "b": "a", "c": "o"}
_TRANSITIONS = {
    **{
        state + kind: kind.strip('"v') + next_state
        for state, next_state in _STATE_AFTER_VALUE.items()
        for kind in '"v[{'
    },
    **{
        "[]": "",
        "a]": "",
        "a,": "b",
        "{}": "",
        '{"': "k",
        'p"': "k",
        "k:": "c",
        "o,": "p",
        "o}": "",
    },
}


def _build_within_limits_pattern(depth: int) -> str:
    """Build a regex matching complete or truncated JSON with no oversized keys and at most `depth` nesting levels."""
    string_pattern = rf'"(?:[^"\\]|\\.){{0,{MAX_NAME_LENGTH}}}+"|"(?:[^"\\]++|\\.?)*+(?:"(?!\s*+:)|\z)'
    nested_pattern = (
        rf"|[\[{{]{_build_within_limits_pattern(depth - 1)}(?:[\]}}]|\z)"
        if depth
        else ""
    )
    return rf'(?:[^"\[\]{{}}]++|{string_pattern}{nested_pattern})*+'


def encode_oversized_json(json_col: str, marker: str) -> Column:
    """Hex-encode the oversized parts of `json_col`, prefixing each with the JSON-escaped `marker`.

    Returns null if the input is invalid JSON or is clearly within the parser's limits.
    """
    transitions_sql = ", ".join(
        f"'{key}', '{next_states}'" for key, next_states in _TRANSITIONS.items()
    )
    token_type_sql = """CASE WHEN token RLIKE '(?s)^".' THEN '"' WHEN length(token) > 1 OR token RLIKE '[0-9]' THEN 'v'
              WHEN token NOT IN ('"', 'v') THEN token END"""
    next_state_sql = f"""named_struct(
        'stack', try_element_at(map({transitions_sql}), left(read.stack, 1) || {token_type_sql}) || substr(read.stack, 2),
        'done', read.done + 1,
        'cuts', IF(length(read.stack) = {MAX_DEPTH} + IF(token IN ('[', '{{'), 0, IF(token IN (']', '}}'), 1, NULL)),
                   array_append(read.cuts, read.done), read.cuts))"""
    placeholder_sql = f"""'"{NAME_PLACEHOLDER}' || sha2(token, 256)"""
    encoded_token_sql = f"""CASE
        WHEN size(filter(read.cuts, cut -> cut < at)) % 2 = 1
            THEN hex(token) || IF(array_contains(read.cuts, at), '"', '')
        WHEN array_contains(read.cuts, at) THEN r'"{marker}' || hex(token)
        WHEN length(token) > {MAX_NAME_LENGTH} AND get(tokens, at + 1) = ':'
            THEN {placeholder_sql} || r'":"{marker}' || hex(token) || '",' || {placeholder_sql} || '="'
        ELSE token END"""
    return F.expr(
        f"""IF(octet_length({json_col}) < {2 * MAX_DEPTH} OR {json_col} RLIKE r'(?s)\\A{_build_within_limits_pattern(12)}\\z', NULL,
            transform(array(regexp_extract_all({json_col}, r'{_TOKEN_PATTERN}', 0)), tokens -> aggregate(
                tokens,
                named_struct('stack', 'T', 'done', 0, 'cuts', CAST(array() AS ARRAY<INT>)),
                (read, token) -> {next_state_sql},
                read -> IF(read.stack = 'E', array_join(transform(tokens, (token, at) -> {encoded_token_sql}), ''), NULL)))[0])"""
    )


def decode_oversized_json(json_text: Column, marker_pattern: str) -> Column:
    """Decode the hex-encoded parts of a JSON string, preserving their literals and key order but not their spacing."""

    def decode_segment(segment: Column, index: Column) -> Column:
        encoded = F.substring_index(segment, '"', 1)
        decoded = F.concat(
            F.unhex(encoded).cast("string"), F.substr(segment, F.length(encoded) + 2)
        )
        return F.when(index == 0, segment).otherwise(decoded)

    without_placeholders = F.regexp_replace(
        json_text,
        rf'"({NAME_PLACEHOLDER}\w{{64}})":("{marker_pattern}\w*+"),"\1="',
        "$2",
    )
    return F.array_join(
        F.transform(
            F.split(without_placeholders, f'"{marker_pattern}'), decode_segment
        ),
        "",
    )
