"""Streaming readers for Parquet directories with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

MESSAGE_SCHEMA = "delivery_seq bigint, message_id string, sent_at timestamp, first_receive_ms string, body string"
OBJECT_SCHEMA = (
    "object_key string, size bigint, last_modified timestamp, content string"
)
DEFAULT_PULL_BYTES = 4 * 1024**3


def build_bounded_reader(
    spark: SparkSession, max_batch_bytes: int = DEFAULT_PULL_BYTES
) -> DataStreamReader:
    """Build a stream reader that reads whole files up to `max_batch_bytes` per batch, but always at least one file.

    By default, Spark ignores files over a week older than the newest one seen. This reader lifts that age limit.
    """
    return spark.readStream.options(
        maxBytesPerTrigger=max_batch_bytes, maxFileAge="36500d"
    )


def read_messages(
    spark: SparkSession, path: str, max_batch_bytes: int = DEFAULT_PULL_BYTES
) -> DataFrame:
    """Stream one row per queue delivery. The streaming jobs also accept any other source with this schema."""
    return (
        build_bounded_reader(spark, max_batch_bytes)
        .schema(MESSAGE_SCHEMA)
        .parquet(path)
    )


def read_objects(
    spark: SparkSession, path: str, max_batch_bytes: int = DEFAULT_PULL_BYTES
) -> DataFrame:
    """Stream the rows of an object table as they arrive."""
    return (
        build_bounded_reader(spark, max_batch_bytes).schema(OBJECT_SCHEMA).parquet(path)
    )
