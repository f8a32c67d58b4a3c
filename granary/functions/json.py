"""Strict, lossless JSON parsing built on Spark's VARIANT type.

Spark's parsers are unsuitable for exact ingestion: they ignore text after the first value, reject duplicate keys and
reformat numbers, so the ID `1.50` would become `1.5`. This module requires the input to be exactly one JSON value,
keeps the last value of a duplicate key, and preserves number literals. UTF-8 cannot encode a lone surrogate, so its
escape is read as the noncharacter U+FFFF followed by the original four hex digits. Input that exceeds the JVM parser's
limits is also supported; see `granary.functions.folding`.

Parse with `with_parsed_value` or `with_parsed_array`, and access the result only through this module's functions: if
VARIANT would reformat a document's numbers, they are stored as marker-prefixed strings.
"""

import secrets
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.functions.folding import encode_oversized_json, decode_oversized_json
from granary.functions.text import as_column, null_unless_matches

_STRICT_PARSE_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}

# Markers identify numbers stored as strings, hex-encoded parts and the end of the input. They contain a random nonce so
# that input data cannot forge them. Parsed values must therefore not be persisted for another process to read.
_MARKER_NONCE = secrets.token_hex(8)
_MARKER = f"\x00{_MARKER_NONCE}:"
_REGEX_ESCAPED_MARKER = rf"\\u0000{_MARKER_NONCE}:"
_OVERSIZED_MARKER = rf"\u0000{_MARKER_NONCE}="
_SENTINEL_NAME = f"end-{_MARKER_NONCE}"
_SENTINEL_JSON = f'{{"{_SENTINEL_NAME}":{{}}}}'

# Fast check for negative zeros, trailing zeros, exponents and very long numbers. May also match inside strings.
_LOSSY_NUMBER_PATTERN = r"[:,\[]\s*+(?=[-\d])(?:-0(?!\.)|-?+(?:\d{19}|\d++(?:[eE]|\.(?:\d{19}|\d++(?:[eE]|(?<=0))))))"
# Captures the text up to the next number outside a string, then the number itself.
_NEXT_NUMBER_PATTERN = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,\]}])"
)
# Captures the text up to the next lone surrogate escape, then its digits. A lone surrogate in a key corrupts a VARIANT.
_NEXT_LONE_SURROGATE_PATTERN = (
    r"\G((?:[^\\]++|\\u[dD][89abAB]\p{XDigit}{2}\\u[dD][c-fC-F]|\\(?!u[dD][89a-fA-F]).)*+)"
    r"\\u([dD][89a-fA-F]\p{XDigit}{2})"
)
# Canonical numbers use plain notation up to this many places from the decimal point, matching VARIANT's formatting.
_MAX_PLAIN_NOTATION_PLACES = 40


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. VARIANT supports this only as a session setting."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def with_column_computed_once(
    df: DataFrame, output_col: str, value: Column
) -> DataFrame:
    """Add an expensive column via a generator so that downstream filters reuse the result instead of recomputing it."""
    return df.withColumn(output_col, F.explode(F.array(value)))


def with_parsed_value(df: DataFrame, text: Column | str, output_col: str) -> DataFrame:
    """Add a column with `text` parsed as a VARIANT, or null if it is not exactly one JSON value."""
    parsed_df = _with_parsed_json(df, text, output_col, _SENTINEL_JSON, "variant")
    return parsed_df.withColumn(
        output_col, _unwrap_if_complete(output_col, F.get(output_col, 1))
    )


def with_parsed_array(df: DataFrame, text: Column | str, output_col: str) -> DataFrame:
    """Add a column with `text` parsed as an array of VARIANTs, or null if it is not exactly one JSON array.

    The VARIANT size limit applies to each element rather than to the whole input.
    """
    parsed_df = _with_parsed_json(
        df, text, output_col, f"[{_SENTINEL_JSON}]", "array<variant>"
    )
    return parsed_df.withColumn(
        output_col, _unwrap_if_complete(output_col, F.get(F.get(output_col, 1), 0))
    )


def _with_parsed_json(
    df: DataFrame, text: Column | str, output_col: str, end: str, data_type: str
) -> DataFrame:
    allow_duplicate_keys(df.sparkSession)
    return with_column_computed_once(
        df.withColumn("_text", as_column(text)),
        output_col,
        _parse_with_sentinel(end, data_type),
    ).drop("_text")


@cache
def _parse_with_sentinel(end: str, data_type: str) -> Column:
    """Parse `[<_text>,<end>]`, retrying with oversized parts encoded if that fails.

    The sentinel `end` is the second element only if the input is exactly one JSON value.
    """

    def try_parse(acc: Column, is_first_attempt: Column) -> Column:
        source = F.when(is_first_attempt, F.col("_text")).otherwise(
            encode_oversized_json("_text", _OVERSIZED_MARKER)
        )
        marked_json = F.transform(
            F.array(F.concat(F.lit("["), source, F.lit(f",{end}]"))), _mark_lossy_values
        )[0]
        parsed = F.from_json(marked_json, f"array<{data_type}>", _STRICT_PARSE_OPTIONS)
        return F.when(F.array_size(acc) == 2, acc).otherwise(parsed)

    return F.aggregate(
        F.lit([True, False]), F.lit(None).cast(f"array<{data_type}>"), try_parse
    )


def _mark_lossy_values(text: Column) -> Column:
    may_be_lossy = text.rlike(_LOSSY_NUMBER_PATTERN) | (
        text.contains(r"\u") & text.rlike(r"\\u[dD]")
    )
    utf8_safe = F.regexp_replace(text, _NEXT_LONE_SURROGATE_PATTERN, "$1\uffff$2")
    return F.when(
        may_be_lossy,
        F.regexp_replace(
            utf8_safe, _NEXT_NUMBER_PATTERN, f'$1"{_REGEX_ESCAPED_MARKER}$2"'
        ),
    ).otherwise(text)


def _unwrap_if_complete(pair_col: str, end: Column) -> Column:
    is_sentinel = F.try_variant_get(
        end, f'$["{_SENTINEL_NAME}"]', "struct<>"
    ).isNotNull()
    return F.when((F.array_size(pair_col) == 2) & is_sentinel, F.get(pair_col, 0))


def get_path(value: Column | str, *steps: str | int) -> Column:
    """Return the value at a path of object keys and array indices, or null if the path does not exist."""
    path = "".join(
        f"[{step}]" if isinstance(step, int) else f'["{step}"]' for step in steps
    )
    return (
        F.try_variant_get(value, f"${path}", "variant") if steps else as_column(value)
    )


def members(value: Column | str) -> Column:
    """Return a JSON object as a map of keys to values, or null for other types."""
    return as_column(value).try_cast("map<string,variant>")


def names(value: Column | str) -> Column:
    """Return the keys of a JSON object, or null for other types."""
    return F.map_keys(as_column(value).try_cast("map<string,struct<>>"))


def elements(value: Column | str, *steps: str | int) -> Column:
    """Return a JSON array as an array of VARIANTs, or null for other types."""
    return get_path(value, *steps).try_cast("array<variant>")


def is_object(value: Column | str) -> Column:
    return as_column(value).try_cast("struct<>").isNotNull()


def kind(value: Column | str) -> Column:
    """Return the JSON type ('object', 'array', 'string', 'number', 'boolean' or 'null'), or SQL null if missing."""
    variant_type = F.schema_of_variant(value)
    return (
        F.when(is_object(value), "object")
        .when(string(value).isNotNull(), "string")
        .when(variant_type.startswith("ARRAY"), "array")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type == "VOID", "null")
        .when(variant_type.isNotNull(), "number")
    )


def _to_unmarked_string(value: Column) -> Column:
    return F.replace(value.try_cast("string"), F.lit(_MARKER))


def text(value: Column | str, *steps: str | int) -> Column:
    """Return a scalar as text (unescaped string, original number literal, `true` or `false`), otherwise null."""
    value = get_path(value, *steps)
    return F.when(~F.schema_of_variant(value).endswith(">"), _to_unmarked_string(value))


def identifier(value: Column | str, *steps: str | int) -> Column:
    """Return a string or number as text, so that 7 and "7" are the same ID, or null for other types."""
    value = get_path(value, *steps)
    variant_type = F.substring_index(F.schema_of_variant(value), "(", 1)
    return F.when(
        variant_type.isin("STRING", "BIGINT", "DECIMAL"), _to_unmarked_string(value)
    )


def string(value: Column | str, *steps: str | int) -> Column:
    """Return an unescaped JSON string, or null for other types."""
    value = get_path(value, *steps)
    content = value.try_cast("string")
    return F.when(
        (F.schema_of_variant(value) == "STRING") & ~content.startswith(_MARKER), content
    )


def number(value: Column | str, *steps: str | int) -> Column:
    """Return the original literal of a JSON number, or null for other types."""
    value = get_path(value, *steps)
    return F.when(string(value).isNull(), identifier(value))


def integer(value: Column | str, *steps: str | int) -> Column:
    """Return a JSON number as a bigint if it has no fraction or exponent and fits in 64 bits, otherwise null."""
    return number(value, *steps).try_cast("bigint")


def quantity(value: Column | str, *steps: str | int) -> Column:
    """Cast a number, or a string of digits with an optional fraction, to a double. Return null for anything else."""
    value = get_path(value, *steps)
    return F.coalesce(
        number(value), null_unless_matches(string(value), r"\d+(\.\d+)?")
    ).try_cast("double")


def render(value: Column | str) -> Column:
    """Serialize to compact JSON with minimal escaping, keys sorted by code point and number literals preserved."""
    return F.transform(
        F.transform(F.array(F.to_json(value)), _sort_keys_by_code_point),
        _normalize_escapes,
    )[0]


def _sort_keys_by_code_point(written: Column) -> Column:
    """Sort the object keys in a JSON string by code point.

    VARIANT sorts keys in UTF-16 order, where U+E000 to U+FFFF come after the surrogates. Temporarily prefixing those
    characters with U+D7FF makes them sort before the surrogates.
    """
    prefixed = F.regexp_replace(written, r"[\x{D7FF}\x{E000}-\x{FFFF}]", "\ud7ff$0")
    reordered = F.regexp_replace(
        F.to_json(F.try_parse_json(prefixed)), r"\x{D7FF}(.)", "$1"
    )
    needs_reordering = (F.octet_length(written) > F.length(written)) & written.rlike(
        r"[\x{E000}-\x{FFFF}]"
    )
    return F.coalesce(F.when(needs_reordering, reordered), written)


def _normalize_escapes(written: Column) -> Column:
    """Remove internal markers and lowercase control character escapes, as in canonical JSON (RFC 8785)."""
    normalized = F.regexp_replace(written, f'"{_REGEX_ESCAPED_MARKER}([^"]*)"', "$1")
    for digit in "ABCDEF":
        normalized = F.regexp_replace(
            normalized, rf"(?<!\\)((?:\\\\)*+\\u00[01]){digit}", f"$1{digit.lower()}"
        )
    return F.when(
        written.contains(r"\u00"),
        decode_oversized_json(normalized, "\\" + _OVERSIZED_MARKER),
    ).otherwise(written)


def canonicalize(value: Column | str) -> Column:
    """Serialize to JSON with numbers in canonical form. Two values are equal as JSON if their outputs match."""

    def canonicalize_segment(segment: Column, index: Column) -> Column:
        number_literal = F.substring_index(segment, '"', 1)
        suffix = F.substr(segment, F.length(number_literal) + 2)
        return F.when(index == 0, segment).otherwise(
            F.concat(_canonicalize_number(number_literal), suffix)
        )

    return F.array_join(
        F.transform(
            F.split(F.to_json(value), f'"{_REGEX_ESCAPED_MARKER}'), canonicalize_segment
        ),
        "",
    )


def _canonicalize_number(written: Column) -> Column:
    """Normalize a number literal by rebuilding it from its sign, significant digits and power of ten."""
    mantissa = F.translate(F.regexp_extract(written, r"[\d.]+", 0), ".", "")
    n_trailing_zeros = F.length(F.regexp_extract(F.reverse(mantissa), "^0*", 0))
    n_decimals = F.length(F.regexp_extract(written, r"\.(\d+)", 1))
    exponent = F.regexp_extract(
        F.concat(written, F.lit("e0")), r"[eE]([+-]?\d+)", 1
    ).try_cast("decimal(30,0)")
    parts = F.struct(
        F.regexp_extract(written, "^-?", 0).alias("sign"),
        F.btrim(mantissa, F.lit("0")).alias("digits"),
        (exponent + n_trailing_zeros - n_decimals).alias("power"),
    )
    return F.coalesce(F.transform(F.array(parts), _format_number)[0], written)


def _format_number(parts: Column) -> Column:
    digits, power = parts["digits"], parts["power"]
    shift = power.try_cast("int")
    padded = F.concat(F.repeat(F.lit("0"), 1 - shift - F.length(digits)), digits)
    unsigned = (
        F.when(
            F.abs(power) > _MAX_PLAIN_NOTATION_PLACES,
            F.concat(digits, F.lit("e"), power.cast("string")),
        )
        .when(power >= 0, F.concat(digits, F.repeat(F.lit("0"), shift)))
        .otherwise(F.overlay(padded, F.lit("."), F.length(padded) + shift + 1, 0))
    )
    return F.when(digits == "", "0").otherwise(F.concat(parts["sign"], unsigned))


def is_equal(left: Column | str, right: Column | str) -> Column:
    """Check whether both values are present and equal as JSON."""
    left, right = as_column(left), as_column(right)
    # Fast path: most compared values are already identical, which is much cheaper to check than canonicalizing them.
    is_identical = (F.schema_of_variant(left) == F.schema_of_variant(right)) & (
        left.cast("string") == right.cast("string")
    )
    return F.coalesce(
        is_identical | (canonicalize(left) == canonicalize(right)), F.lit(False)
    )


def fingerprint(value: Column | str) -> Column:
    """Return the SHA-256 digest of the canonical JSON, for comparing values without shuffling them."""
    return F.unhex(F.sha2(canonicalize(value), 256))
