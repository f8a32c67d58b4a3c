"""Licence detection by hashing normalized text, using only built-in Spark functions.

Texts that differ only in case, punctuation, spacing, list markers, copyright lines or spelling variants have the same
canonical form, whose digest is joined against the digests of known licences. Paragraphs and lines are matched as well
as the full text, so a notice inside a longer document is also detected. Matching is exact after normalization.
"""

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm.frames import text_or_empty
from granary.llm.license_texts import CATEGORIES, iter_known_texts
from granary.scratch import measure

# Maps each spelling variant to its canonical equivalent in licence text.
_SPELLING_VARIANTS = {
    "acknowledgement": "acknowledgment",
    "authorisation": "authorization",
    "authorised": "authorized",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organisation": "organization",
    "programme": "program",
    "recognise": "recognize",
    "whilst": "while",
    "wilful": "willful",
}
_NON_ALPHANUMERIC_PATTERN = r"[^\p{L}\p{N}\n]"
# A copyright line needs a symbol or a year. "All rights reserved" on the next line is included in the match.
_COPYRIGHT_LINE_PATTERN = (
    r"(?:copyright[ \t:]*(?:\(c\)|©|[\[<{]?(?:\d{4}|yyyy|year))|\(c\)[ \t]*\d{4}|©)[^\n]*"
    rf"(?:\n{_NON_ALPHANUMERIC_PATTERN}*+all rights reserved{_NON_ALPHANUMERIC_PATTERN}*+$)?"
)
_LIST_MARKER_PATTERN = r"(?:\d{1,2}|[a-z])[.)](?=[ \t])"
_SCOPES = ("text", "paragraph", "line")
_PREFIX_CHARS = 12
_MAX_PREFIXES = 2000


def load_known_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in licences as `license`, `category` and `text`. Callers can add rows, such as full texts."""
    return spark.createDataFrame(
        pa.table(
            list(map(list, zip(*iter_known_texts()))), ["license", "category", "text"]
        )
    )


def scan_licenses(
    docs: DataFrame, known_licenses: DataFrame | None = None
) -> DataFrame:
    """Return each row's `doc_id`, the sorted `licenses` found, their strictest `category` and the widest `scope`.

    The scope is `text`, `paragraph` or `line`. If nothing matches, as with null or empty text, `licenses` is empty and
    `category` and `scope` are null. Rows with the same id get the same combined result. `known_licenses` defaults to
    `load_known_licenses` and must have the same columns. Custom categories are treated as the strictest.
    """
    known_licenses = (
        load_known_licenses(docs.sparkSession)
        if known_licenses is None
        else known_licenses
    )
    canonical_form = _normalize_spelling(
        _remove_newlines(_normalize_lines(F.col("text")))
    )
    normalized_licenses = known_licenses.select(
        "license", "category", canonical_form.alias("form")
    ).filter("form != ''")
    prefix = F.left("form", F.lit(_PREFIX_CHARS)).alias("opening")
    catalog = measure(
        normalized_licenses.select(
            "license", "category", prefix, _hash_canonical_form()
        ).distinct()
    )

    # Wrap the join key in a struct to make the join null-safe.
    join_key = F.struct("doc_id").alias("key")
    lines = F.col("lines")
    segments_by_scope = F.array(
        F.array(lines), F.split(lines, "\n\n"), F.split(lines, "\n")
    )
    candidates = (
        docs.select(join_key, _normalize_lines(F.col("text")).alias("lines"))
        .select("key", F.posexplode(segments_by_scope).alias("scope", "units"))
        .select("key", "scope", F.explode("units").alias("unit"))
        .select("key", "scope", _remove_newlines(F.col("unit")).alias("unit"))
        .filter(_has_known_prefix(F.col("unit"), catalog.rows))
        .withColumn("form", _normalize_spelling(F.col("unit")))
    )
    matches = candidates.select("key", "scope", _hash_canonical_form()).join(
        catalog.for_join(), "digest"
    )
    strictness = F.nullifzero(
        F.array_position(F.lit(list(CATEGORIES)), F.col("category"))
    )
    findings = matches.groupBy("key").agg(
        F.sort_array(F.collect_set("license")).alias("licenses"),
        F.max_by(
            "category", F.struct(strictness.isNull(), strictness, "category")
        ).alias("category"),
        F.lit(list(_SCOPES))[F.min("scope")].alias("scope"),
    )
    licenses = F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses")
    return (
        docs.select(join_key)
        .join(findings, "key", "left")
        .select("key.doc_id", licenses, "category", "scope")
    )


def _normalize_lines(text: Column) -> Column:
    """Reduce text to lowercase letters, digits and newlines, so a line of only comment markers ends a paragraph."""
    lowercased = F.replace(F.lower(text_or_empty(text)), F.lit("&"), F.lit("and"))
    stripped = F.regexp_replace(
        lowercased,
        rf"(?md)^{_NON_ALPHANUMERIC_PATTERN}{{0,40}}?(?:{_COPYRIGHT_LINE_PATTERN}|{_LIST_MARKER_PATTERN})",
        "",
    )
    return F.regexp_replace(stripped, f"{_NON_ALPHANUMERIC_PATTERN}+", "")


def _remove_newlines(text: Column) -> Column:
    return F.replace(text, F.lit("\n"))


def _normalize_spelling(text: Column) -> Column:
    """Replace spelling variants to get the canonical form. Runs last so that line and word breaks have no effect."""
    replacements = [
        [F.lit(phrase.replace(" ", "")) for phrase in pair]
        for pair in _SPELLING_VARIANTS.items()
    ]
    return reduce(lambda acc, pair: F.replace(acc, *pair), replacements, text)


def _has_known_prefix(text: Column, catalog: DataFrame) -> Column:
    """Return a cheap prefilter with no false negatives. Always true if the catalog has too many distinct prefixes."""
    known_prefixes = [
        row.opening
        for row in catalog.select("opening").distinct().take(_MAX_PREFIXES + 1)
    ]
    prefix = F.left(
        _normalize_spelling(F.left(text, F.lit(4 * _PREFIX_CHARS))),
        F.lit(_PREFIX_CHARS),
    )
    return (
        prefix.isin(known_prefixes)
        if len(known_prefixes) <= _MAX_PREFIXES
        else F.lit(True)
    )


def _hash_canonical_form() -> Column:
    return F.unhex(F.sha2("form", 256)).alias("digest")
