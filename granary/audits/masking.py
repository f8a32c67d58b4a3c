"""Masking audits: token collisions between records and PII leaks in free-text columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.entities import DEFAULT_MASKS
from granary.extracts import Extract
from granary.functions import keys
from granary.functions.text import lower_ascii
from granary.operators import records
from granary.operators.masking import apply_folder_rule
from granary.sources.stores import ObjectStore

# Shorter values match free text by chance and cause false positives.
_MIN_LEAK_LENGTH = 4


def find_token_collisions(store: ObjectStore) -> DataFrame:
    """Find mask ids that map multiple distinct farms, fields or users to the same tokens."""
    mask_id = apply_folder_rule(DEFAULT_MASKS, lambda rule: rule.identifier("record"))
    return (
        records.records(
            store.read_json_files([f"{folder}/" for folder in DEFAULT_MASKS])
        )
        .groupBy(
            keys.first_segment("object_key").alias("folder"), mask_id.alias("mask_id")
        )
        .agg(
            F.count_distinct(records.record_id()).alias("n_entities"),
            F.count("*").alias("n_records"),
        )
        .filter(F.isnotnull("mask_id") & (F.col("n_entities") > 1))
    )


def count_pii_leaks(unmasked_rows: DataFrame, extract: Extract) -> DataFrame:
    """Count unmasked rows whose free text contains a PII value, per pair of masked and free-text columns.

    The output contains no PII values.
    """
    pair_counts = []
    for masked_column in extract.labels:
        pii_value = F.trim(masked_column)
        meets_min_length = F.length(pii_value) >= _MIN_LEAK_LENGTH
        pair_counts += [
            F.struct(
                F.lit(masked_column).alias("masked_column"),
                F.lit(text_column).alias("kept_column"),
                F.count_if(meets_min_length).alias("n_checked"),
                F.count_if(
                    meets_min_length & F.col(text_column).contains(pii_value)
                ).alias("n_leaks"),
            )
            for text_column in extract.free_text
        ]
    lowercased = unmasked_rows.select(
        *[
            lower_ascii(name).alias(name)
            for name in (*extract.labels, *extract.free_text)
        ]
    )
    return lowercased.agg(F.array(*pair_counts).alias("pairs")).select(
        F.inline("pairs")
    )
