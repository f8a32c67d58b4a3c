"""Helpers for building small, synthetic test corpora."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
SYLLABLES = {
    "north": ["sk", "ja", "ør", "en", "vi", "tt", "å", "ne"],
    "south": ["ci", "on", "la", "ño", "ra", "en", "do", "ue"],
    "east": ["ст", "ра", "ни", "ов", "ка", "ли", "го", "ть"],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "12 + 34",
    "🌽 北 é",
    "a\x00b",
    "tab\tand\u00a0no-break\u2028space  \n\n end ",
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "row",
    "key",
    "rank",
    "size",
    "count",
    "digest",
    "block",
    "unit",
    "origin",
    "draw",
    "first",
    "guess",
    "has_letter",
    "index",
    "start",
    "content",
    "payload",
    "lines",
    "turn",
    "weight",
    "low",
    "tile_row",
    "a.b",
    "_row",
]


def generate_text(rng: random.Random, n_words: int, lang: str = "south") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def documents(spark, rows, partitions=3):
    """Create a documents DataFrame from tuples of `doc_id`, `text` and optionally `lang` and `source`."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return (
        spark.createDataFrame(table)
        .repartition(partitions)
        .withColumn("n_chars", F.length("text").cast("long"))
    )


def with_conflicting_columns(rows, *extra_columns):
    return rows.withColumns(
        {
            name: F.lit("theirs")
            for name in (*CONFLICTING_COLUMNS, *extra_columns)
            if name not in rows.columns
        }
    )


def collect_dicts(df):
    return df.toArrow().to_pylist()
