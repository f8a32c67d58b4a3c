"""Continuous compaction: incoming documents are appended to `kind=lines/folder=<folder>/month=<YYYY-MM>/`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.functions import json as J
from granary.functions import times
from granary.operators.documents import to_single_line
from granary.streaming.runner import run
from granary.warehouse import Warehouse


def append_lines(
    objects: DataFrame, warehouse: Warehouse, every: str | None = None
) -> None:
    """Append each document file containing a JSON object as one line, and list other files under `kind=skipped`.

    The file sink's metadata log commits both outputs atomically and exactly once per batch.
    """
    files = J.with_parsed_value(
        warehouse.layout.document_files(objects), "content", "document"
    )
    is_object = J.is_object("document")
    lines = files.select(
        F.when(is_object, "lines").otherwise("skipped").alias("kind"),
        "folder",
        times.format_month("last_modified").alias("month"),
        F.when(is_object, to_single_line("content"))
        .otherwise(F.to_json(F.struct("fname")))
        .alias("line"),
    )
    writer = lines.writeStream.format("text").partitionBy("kind", "folder", "month")
    run(
        writer.option("path", warehouse.path("appended")),
        warehouse.checkpoint("append_lines"),
        every,
    )


def read_appended_lines(warehouse: Warehouse) -> DataFrame:
    """Return `folder`, `month` and `content` for every committed line."""
    return _read_committed(warehouse, "lines")


def read_skipped_files(warehouse: Warehouse) -> DataFrame:
    """Return `folder`, `month` and `fname` for every skipped file. Results are current even while the stream runs."""
    fname = F.get_json_object("content", "$.fname").alias("fname")
    return _read_committed(warehouse, "skipped").select("folder", "month", fname)


def _read_committed(warehouse: Warehouse, kind: str) -> DataFrame:
    spark = warehouse.spark
    path = warehouse.path("appended")
    schema = "content string, kind string, folder string, month string"
    has_files = "kind" in spark.read.text(path).columns
    lines = (
        spark.read.schema(schema).text(path)
        if has_files
        else spark.createDataFrame([], schema)
    )
    # Partition directory names do not distinguish an empty string from null.
    return lines.filter(F.col("kind") == kind).drop("kind").fillna({"folder": ""})
