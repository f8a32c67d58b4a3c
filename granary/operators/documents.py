"""Parse, validate and deduplicate documents.

A document is a file containing one JSON object nested under its folder name, e.g. `{"farm": {"id": 7}}`.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from granary.functions import json as J
from granary.layout import AUDITED_FOLDERS

# The vendor's placeholder for an empty document.
EMPTY_CONTENT = '""'


def parse(files: DataFrame, content_column: str = "content") -> DataFrame:
    """Add `document` (the parsed content), `entity` (the value under the folder name key) and the entity's `id`."""
    documents = J.with_parsed_value(files, content_column, "document")
    entities = J.with_column_computed_once(
        documents, "entity", F.try_element_at(J.members("document"), F.col("folder"))
    )
    return J.with_column_computed_once(entities, "id", J.identifier("entity", "id"))


def classify(files: DataFrame) -> DataFrame:
    """Add `id`, `is_object` and `fault`, the validation failure reason (null for valid files)."""
    failure_reason = (
        F.when(F.col("id").isNotNull(), None)
        .when(F.col("content").isNull(), "unreadable")
        .when(F.col("content") == EMPTY_CONTENT, "empty")
        .when(F.col("document").isNull(), "malformed")
        .when(~J.is_object("entity"), "no_envelope")
        .otherwise("no_id")
    )
    return (
        parse(files)
        .withColumns({"is_object": J.is_object("document"), "fault": failure_reason})
        .drop("document", "entity")
    )


def valid(files: DataFrame) -> DataFrame:
    """Parse the files and keep those with a non-null id."""
    return parse(files).filter(F.col("id").isNotNull())


def bulk_winner_agg(
    value: Column, upsert_folders: Sequence[str] = AUDITED_FOLDERS
) -> Column:
    """Aggregate an id's files to the maximum `value` in `upsert_folders` and the minimum in all other folders."""
    is_upsert = F.col("folder").isin(list(upsert_folders))
    return F.coalesce(F.max(F.when(is_upsert, value)), F.min(F.when(~is_upsert, value)))


def deduplicate_bulk_files(
    files: DataFrame, upsert_folders: Sequence[str] = AUDITED_FOLDERS
) -> DataFrame:
    """Return one `json` per (`folder`, `id`), matching the result of loading the files in fname order.

    Audited folders are upserted, so the last file is kept. Other folders skip existing ids, so the first is kept.
    """
    selected_file = bulk_winner_agg(F.struct("fname", "content"), upsert_folders)
    return (
        files.filter(F.col("id").isNotNull())
        .groupBy("folder", "id")
        .agg(selected_file["content"].alias("json"))
    )


def with_audit_columns(documents: DataFrame, run_time: datetime) -> DataFrame:
    """Add the load timestamp and, for audited folders, initialize the audit columns as unreconciled."""
    is_audited = F.col("folder").isin(*AUDITED_FOLDERS)
    return documents.withColumns(
        {
            "appended_at": F.lit(run_time),
            "updated_at": F.when(is_audited, F.lit(run_time)),
            "external_id": F.lit(None).cast("string"),
            "reconciled_at": F.lit(None).cast("timestamp"),
            "is_rejected": F.when(is_audited, False),
        }
    )


def to_single_line(content: Column | str) -> Column:
    """Remove line breaks from JSON text. Strict JSON only allows them between tokens, so values are unchanged."""
    return F.trim(F.replace(F.replace(content, F.lit("\n")), F.lit("\r")))
