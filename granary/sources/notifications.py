"""S3 event notifications: `{"Records": [{"s3": {"bucket": {"name": ...}, "object": {"key": ..., "size": ...}}}]}`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.functions import json as J
from granary.functions import times


def decode(messages: DataFrame) -> DataFrame:
    """Parse each delivery, adding `bucket`, `object_key`, `size`, `is_json`, `n_records` and `received_at`.

    Only the first record in the message body is read, and the object key is not URL-decoded.
    """
    s3_field = ("Records", 0, "s3")
    columns = {
        "is_json": F.isnotnull("notice"),
        "n_records": F.array_size(J.elements("notice", "Records")),
        "bucket": J.string("notice", *s3_field, "bucket", "name"),
        "size": J.integer("notice", *s3_field, "object", "size"),
        "received_at": times.parse_epoch_millis("first_receive_ms"),
    }
    parsed_df = J.with_parsed_value(messages, "body", "notice")
    keyed_df = J.with_column_computed_once(
        parsed_df, "object_key", J.string("notice", *s3_field, "object", "key")
    )
    return keyed_df.withColumns(columns).drop("notice")


def parse_notifications(messages: DataFrame, folder_index: int = 3) -> DataFrame:
    """Return one row per delivery, extracting folder and file name by position for any key prefix or suffix."""
    segments = F.split("object_key", "/")
    nested_fname = F.when(
        F.array_size(segments) == folder_index + 3,
        F.substring_index("object_key", "/", -2),
    )
    fname = F.coalesce(nested_fname, F.get(segments, folder_index + 1))
    return decode(messages).select(
        "delivery_seq",
        "n_records",
        "bucket",
        "object_key",
        "size",
        F.get(segments, folder_index).alias("folder"),
        fname.alias("fname"),
        times.format_utc("received_at").alias("received"),
    )
