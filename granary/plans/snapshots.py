"""Select the snapshot and change files that make up a directory's current state, using file names only.

`FULL_<MM-DD-YYYY>.json` is a full snapshot of its directory; `DELTA_` and `UPDATE_` files hold new or changed records.
A directory has at most three such files per calendar day, so window partitions stay small.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from granary.functions import keys
from granary.functions.text import null_unless_matches
from granary.operators.lookup import lookup
from granary.operators.running import with_position
from granary.scratch import measure

KINDS = ("FULL", "DELTA", "UPDATE")
# Full exports from another system, which share the directories and are never loaded.
_FOREIGN_FULL = "FULL_SAP"
_DATED_NAME = rf"(?:{'|'.join(KINDS)})_(\d\d)-(\d\d)-(?!0000)(\d{{4}})\.json"


def kind_rank() -> Column:
    """Return the rank of a row's `kind` in load order."""
    return F.array_position(F.lit(list(KINDS)), F.col("kind"))


def filter_dated_files(objects: DataFrame) -> DataFrame:
    """Filter to snapshot and change files named with a valid date, adding `directory`, `kind` and `file_date`."""
    name = null_unless_matches(keys.name("object_key"), _DATED_NAME)
    parsed_columns = {
        "directory": keys.directory("object_key"),
        "kind": F.substring_index(name, "_", 1),
        "file_date": F.regexp_replace(name, _DATED_NAME, "$3-$1-$2").try_cast("date"),
    }
    return objects.withColumns(parsed_columns).filter(F.isnotnull("file_date"))


def current_files(listing: DataFrame) -> DataFrame:
    """Return each directory's latest full snapshot and the change files from that date on, numbered by `load_order`."""
    directory_window = Window.partitionBy("directory")
    dated_files = filter_dated_files(listing).withColumn(
        "newest", F.max(_full_date()).over(directory_window)
    )
    load_order = (
        F.row_number().over(directory_window.orderBy(kind_rank(), "file_date")) - 1
    )
    return dated_files.filter(F.col("file_date") >= F.col("newest")).select(
        "object_key",
        "directory",
        "kind",
        "file_date",
        "size",
        load_order.alias("load_order"),
    )


def newest_fulls(listing: DataFrame) -> DataFrame:
    return current_files(listing).filter(F.col("kind") == "FULL").select("object_key")


def last_period(listing: DataFrame) -> DataFrame:
    """Return each directory's two latest full snapshots and the change files expected to reconcile them.

    `is_newest` flags the later snapshot. Directories with fewer than two full snapshots are omitted.
    """
    directory_window = Window.partitionBy("directory")
    file_date = F.col("file_date")
    latest_date = F.col("newest")
    dated_files = (
        filter_dated_files(listing)
        .withColumn("newest", F.max(_full_date()).over(directory_window))
        .withColumn(
            "previous",
            F.max(F.when(file_date < latest_date, _full_date())).over(directory_window),
        )
        .withColumn("is_newest", (F.col("kind") == "FULL") & (file_date == latest_date))
    )
    in_period = (file_date >= F.col("previous")) & (
        (file_date < latest_date) | F.col("is_newest")
    )
    return dated_files.filter(in_period).select(
        "object_key", "directory", "kind", "file_date", "is_newest"
    )


def _full_date() -> Column:
    return F.when(F.col("kind") == "FULL", F.col("file_date"))


def select_files_lexicographically(listing: DataFrame) -> DataFrame:
    """Select files by lexicographic name order, to reproduce what earlier loads contained.

    The FULL file whose name sorts last is selected, so December ranks above January regardless of year. Change files of
    each kind are selected starting from the first one containing that file's date tag, or skipped if none contains it.
    """
    name, kind = F.col("name"), F.col("kind")
    candidates = (
        listing.filter(F.col("object_key").endswith("json"))
        .select(
            "object_key",
            keys.directory("object_key").alias("directory"),
            keys.name("object_key").alias("name"),
        )
        .withColumn("kind", F.explode(F.lit(list(KINDS))))
        .filter(
            name.contains(F.concat(kind, F.lit("_")))
            & ~((kind == "FULL") & name.contains(_FOREIGN_FULL))
        )
    )
    full_snapshots = (
        candidates.filter(kind == "FULL")
        .groupBy("directory")
        .agg(F.max(name).alias("full"))
    )
    date_tag = F.regexp_extract("full", "_([^_.]*)", 1)
    start_names = (
        lookup(candidates, measure(full_snapshots), "directory")
        .filter(
            F.when(kind == "FULL", name == F.col("full")).otherwise(
                name.contains(date_tag)
            )
        )
        .groupBy("directory", "kind")
        .agg(F.min(name).alias("start"))
    )
    selected = lookup(candidates, measure(start_names), "directory", "kind").filter(
        name >= F.col("start")
    )
    ordered = with_position(
        selected.withColumn("rank", kind_rank()),
        "load_order",
        "directory",
        ["rank", "name"],
    )
    return ordered.select(
        "directory", F.col("load_order").cast("int"), "object_key", "kind"
    )
