"""Parse and transform record files: JSON arrays whose object elements are the records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from granary.entities import ENTITIES
from granary.functions import json as J
from granary.functions import keys
from granary.functions.text import lower_ascii, join_sorted

# Sentinel position for file-level errors.
WHOLE_FILE_POS = -1


def parse(files: DataFrame) -> DataFrame:
    """Parse each file into `elements`, setting `file_fault` to unreadable, malformed or not_array on failure."""
    parsed = J.with_parsed_array(files, "content", "elements")
    with_fallback = J.with_parsed_value(
        parsed, F.when(F.col("elements").isNull(), F.col("content")), "_other"
    )
    fault = (
        F.when(F.col("elements").isNotNull(), None)
        .when(F.col("content").isNull(), "unreadable")
        .when(F.col("_other").isNull(), "malformed")
        .otherwise("not_array")
    )
    return with_fallback.withColumn("file_fault", fault).drop("_other")


def records(files: DataFrame) -> DataFrame:
    """Return one row per `record` with its `pos` in the file, skipping invalid files and non-object elements."""
    parsed = J.with_parsed_array(files, "content", "elements")
    elements = parsed.select("*", F.posexplode("elements").alias("pos", "record"))
    return elements.filter(J.is_object("record")).drop("content", "elements")


def validate(files: DataFrame) -> DataFrame:
    """Return one validation row per element, plus one at `WHOLE_FILE_POS` for each file without elements.

    `is_record` flags JSON objects. `reason` is the file-level error, or the JSON type of a non-object element.
    """
    elements = parse(files).select(
        "*", F.posexplode_outer("elements").alias("pos", "record")
    )
    flagged = J.with_column_computed_once(
        elements.drop("content", "elements"), "is_record", J.is_object("record")
    )
    return flagged.withColumns(
        {
            "pos": F.coalesce("pos", F.lit(WHOLE_FILE_POS)),
            "reason": F.when(
                ~F.col("is_record"), F.coalesce("file_fault", J.kind("record"))
            ),
        }
    )


def faults(validated: DataFrame) -> DataFrame:
    """Filter the output of `validate` to invalid files and elements, with scalar values as text in `element`."""
    return (
        validated.filter(F.col("reason").isNotNull())
        .withColumn("element", J.text("record"))
        .drop("record")
    )


def record_id() -> Column:
    """Return the id of `record` as a string, using the id member configured for the folder in `object_key`."""
    value = J.get_path("record", "Id")
    for entity in ENTITIES.values():
        if entity.id_member != "Id":
            in_folder = F.col("object_key").startswith(f"{entity.folder}/")
            value = F.when(in_folder, J.get_path("record", entity.id_member)).otherwise(
                value
            )
    return J.text(value)


def project(column: str, members: Sequence[str], prefix: str = "") -> list[Column]:
    """Extract members of a JSON object column as string columns with lowercase names."""
    return [J.text(column, name).alias(f"{prefix}{name}".lower()) for name in members]


def distinct(files: DataFrame) -> DataFrame:
    """Deduplicate records per folder by JSON equality, returning each one's first location and occurrence counts.

    Each file also emits a marker row per distinct fingerprint, so a single aggregation counts both records and files.
    """

    def build_entry(element: Column, position: Column) -> Column:
        fingerprint = J.fingerprint(element).alias("fingerprint")
        record = J.render(element).alias("record")
        return F.when(
            J.is_object(element), F.struct(fingerprint, position.alias("pos"), record)
        )

    def build_marker(fingerprint: Column) -> Column:
        null_fields = F.lit(None).cast("int").alias("pos"), F.lit(None).cast(
            "string"
        ).alias("record")
        return F.struct(F.unhex(fingerprint).alias("fingerprint"), *null_fields)

    parsed = J.with_parsed_array(files, "content", "elements")
    with_entries = J.with_column_computed_once(
        parsed, "entries", F.array_compact(F.transform("elements", build_entry))
    )
    markers = F.transform(
        F.array_distinct(
            F.transform("entries", lambda entry: F.hex(entry["fingerprint"]))
        ),
        build_marker,
    )
    exploded = with_entries.select("object_key", F.inline(F.concat("entries", markers)))
    first_occurrence = F.min(
        F.when(F.isnotnull("pos"), F.struct("object_key", "pos", "record"))
    ).alias("first")
    counts = F.count("pos").alias("n_copies"), F.count_if(F.isnull("pos")).alias(
        "n_files"
    )
    grouped = exploded.groupBy(
        keys.first_segment("object_key").alias("folder"), "fingerprint"
    ).agg(first_occurrence, *counts)
    location = F.col("first.object_key").alias("first_key"), F.col("first.pos").alias(
        "first_pos"
    )
    return grouped.select("folder", *location, "n_copies", "n_files", "first.record")


def select_scalar_members(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Drop array and object members from each record, except those named in `keep`."""

    def should_keep(name: Column, value: Column) -> Column:
        return name.isin(list(keep)) | ~(
            J.is_object(value) | J.elements(value).isNotNull()
        )

    with_scalars = J.with_column_computed_once(
        df, "scalars", F.map_filter(J.members("record"), should_keep)
    )
    return with_scalars.select(
        "object_key",
        "pos",
        join_sorted(F.map_keys("scalars")).alias("kept"),
        join_sorted(F.array_except(J.names("record"), F.map_keys("scalars"))).alias(
            "dropped"
        ),
        J.render("scalars").alias("record"),
    )


def split_by_type(df: DataFrame, members: Sequence[str]) -> DataFrame:
    """Split each member into long, double and string columns, populating the one that matches its JSON type."""
    columns = []
    for name in members:
        value = J.get_path("record", name)
        long_value = J.integer(value)
        columns += [
            long_value.alias(f"{name.lower()}_long"),
            F.when(long_value.isNull(), J.number(value).try_cast("double")).alias(
                f"{name.lower()}_double"
            ),
            J.string(value).alias(f"{name.lower()}_string"),
        ]
    return df.select("object_key", "pos", *columns)


def infer_columns(files: DataFrame) -> DataFrame:
    """Infer each file's insert columns from its first record, and count records with missing or extra members."""
    parsed = J.with_parsed_array(files, "content", "elements")
    with_names = J.with_column_computed_once(
        parsed, "shapes", F.array_compact(F.transform("elements", J.names))
    )
    expected_names = F.get("shapes", 0)
    columns = F.array_append(
        F.sort_array(F.transform(expected_names, lower_ascii)), "source_file"
    )
    missing = F.filter(
        "shapes", lambda names: F.array_size(F.array_except(expected_names, names)) > 0
    )
    extra = F.filter(
        "shapes", lambda names: F.array_size(F.array_except(names, expected_names)) > 0
    )
    return with_names.filter(expected_names.isNotNull()).select(
        "object_key",
        F.array_join(columns, ",").alias("insert_columns"),
        F.array_size("shapes").cast("bigint").alias("n_records"),
        F.array_size(missing).cast("bigint").alias("n_missing"),
        F.array_size(extra).cast("bigint").alias("n_extra"),
    )
