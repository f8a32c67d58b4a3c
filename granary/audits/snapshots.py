"""Snapshot audits: consistency across snapshots and with their change files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from granary.entities import ENTITIES, Entity
from granary.functions import json as J
from granary.functions import keys
from granary.functions.text import join_sorted
from granary.operators import records
from granary.operators.keyed import keep_last
from granary.operators.lookup import lookup
from granary.plans import snapshots
from granary.scratch import materialize, measure
from granary.sources.stores import ObjectStore

_ENTITY_PREFIXES = [f"{folder}/" for folder in ENTITIES]
# Acreage has two decimal places, so any smaller excess is floating-point error from the sum.
_ACRES_TOLERANCE = 0.005


def find_selection_differences(store: ObjectStore) -> DataFrame:
    """Find files that are 'missed' or 'superfluous' when selected lexicographically instead of by date."""
    listing = store.listing(_ENTITY_PREFIXES)
    by_date = snapshots.current_files(listing).select(
        "directory", "object_key", F.lit("missed").alias("fault")
    )
    by_name = snapshots.select_files_lexicographically(listing).select(
        "directory", "object_key", F.lit("superfluous")
    )
    mismatch_type = F.when(F.min("fault") == F.max("fault"), F.min("fault"))
    files = (
        by_date.union(by_name)
        .groupBy("directory", "object_key")
        .agg(mismatch_type.alias("fault"))
    )
    return files.filter(F.isnotnull("fault"))


def diff_full_snapshots(store: ObjectStore) -> DataFrame:
    """Find records added, removed or changed between each directory's two latest FULL snapshots, if both are valid."""
    full_snapshots = snapshots.last_period(store.listing(_ENTITY_PREFIXES)).filter(
        F.col("kind") == "FULL"
    )
    is_newest = F.col("is_newest")
    record_pairs = (
        records.validate(store.fetch(full_snapshots, _ENTITY_PREFIXES))
        .groupBy("directory", records.record_id().alias("record_id"))
        .agg(
            F.max_by("record", F.when(~is_newest, F.col("pos"))).alias("older"),
            F.max_by("record", F.when(is_newest, F.col("pos"))).alias("newer"),
            F.bool_or(F.isnotnull("file_fault")).alias("bad_file"),
        )
    )
    change_type = (
        F.when(F.isnull("older"), "added")
        .when(F.isnull("newer"), "removed")
        .otherwise("changed")
    )
    compared = J.with_column_computed_once(
        record_pairs, "members", _get_changed_members("older", "newer")
    )
    diffs = materialize(
        compared.filter(
            F.col("bad_file")
            | (F.isnotnull("record_id") & ~F.col("members").eqNullSafe(F.array()))
        ).select(
            "directory",
            "record_id",
            change_type.alias("change"),
            join_sorted(F.col("members")).alias("members"),
            "bad_file",
        )
    )
    skipped_dirs = measure(
        diffs.filter("bad_file").select("directory", F.lit(True).alias("skipped"))
    )
    return (
        lookup(diffs.drop("bad_file"), skipped_dirs, "directory")
        .filter(F.isnull("skipped"))
        .drop("skipped")
    )


def _get_changed_members(old_column: str, new_column: str) -> Column:
    change_flags = F.map_zip_with(
        J.members(old_column),
        J.members(new_column),
        lambda _, old, new: ~J.is_equal(old, new),
    )
    return F.map_keys(F.map_filter(change_flags, lambda _, is_changed: is_changed))


def check_replay_consistency(store: ObjectStore) -> DataFrame:
    """Check per directory that replaying change files onto the previous FULL snapshot reproduces the latest one.

    The loads rely on this invariant.
    """
    files = store.read_chosen(snapshots.last_period, _ENTITY_PREFIXES)
    sort_key = F.struct("file_date", snapshots.kind_rank(), "pos")
    # Rows without an id are not counted, but are retained so that directories with no records stay in the result.
    has_id = F.isnotnull("record_id")
    record_states = (
        records.validate(files)
        .withColumn("record_id", records.record_id())
        .groupBy("directory", "record_id")
        .agg(
            F.max_by("record", F.when(has_id & ~F.col("is_newest"), sort_key)).alias(
                "replayed"
            ),
            F.max_by("record", F.when(has_id & F.col("is_newest"), sort_key)).alias(
                "snapshot"
            ),
        )
    )
    in_replay = F.isnotnull("replayed")
    in_snapshot = F.isnotnull("snapshot")
    is_match = F.col("same")
    return (
        J.with_column_computed_once(
            record_states, "same", J.is_equal("replayed", "snapshot")
        )
        .groupBy("directory")
        .agg(
            F.count_if(is_match).alias("n_same"),
            F.count_if(in_replay & in_snapshot & ~is_match).alias("n_different"),
            F.count_if(in_replay & ~in_snapshot).alias("n_only_replayed"),
            F.count_if(~in_replay & in_snapshot).alias("n_only_snapshot"),
            F.bool_and(is_match | ~has_id).alias("consistent"),
        )
    )


def check_acreage_totals(store: ObjectStore) -> DataFrame:
    """Compare each farm's acreage with its total field acreage in the latest FULL snapshots.

    Also reports farms that are referenced by a field but have no farm record.
    """
    files = store.read_chosen(snapshots.newest_fulls, ["farm/", "field/"])
    versions = records.records(files).select(
        keys.first_segment("object_key").alias("folder"),
        *records.project("record", ["Id", "FarmId"]),
        J.quantity("record", "Acres").alias("acres"),
        "object_key",
        "pos",
    )
    is_farm = F.col("folder") == "farm"
    farm_acres = F.max(F.when(is_farm, F.col("acres")))
    field_acres = F.zeroifnull(F.sum(F.when(~is_farm, F.col("acres"))))
    status = (
        F.when(~F.bool_or(is_farm), "unknown_farm")
        .when(F.bool_and(is_farm), "no_fields")
        .when(farm_acres.isNull(), "no_acres")
        .when(field_acres - farm_acres > _ACRES_TOLERANCE, "over")
        .otherwise("ok")
    )
    return (
        keep_last(
            versions.filter(F.isnotnull("id")), ["folder", "id"], ["object_key", "pos"]
        )
        .groupBy(
            F.when(is_farm, F.col("id")).otherwise(F.col("farmid")).alias("farm_id")
        )
        .agg(
            farm_acres.alias("farm_acres"),
            F.count_if(~is_farm).alias("n_fields"),
            field_acres.alias("field_acres"),
            status.alias("status"),
        )
        .filter(F.isnotnull("farm_id"))
    )


def count_rows_per_country(
    loaded_table: DataFrame, entity: Entity, countries: Sequence[str]
) -> DataFrame:
    """Count a loaded table's rows, source files and distinct ids per source country, with zeros for empty sources."""
    prefixes = zip(countries, entity.source_prefixes(countries))
    source = F.coalesce(
        *[
            F.when(F.col("source_file").startswith(prefix), country)
            for country, prefix in prefixes
        ]
    )
    all_sources = loaded_table.sparkSession.range(1).select(
        F.explode(F.lit(list(countries))).alias("source")
    )
    return (
        loaded_table.select(source.alias("source"), "source_file", "id")
        .unionByName(all_sources, allowMissingColumns=True)
        .groupBy(F.lit(entity.folder).alias("table_name"), "source")
        .agg(
            F.count("source_file").alias("n_rows"),
            F.count_distinct("source_file").alias("n_files"),
            F.count_distinct("id").alias("n_ids"),
        )
    )
