"""UTC timestamp helpers that are independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from granary.functions.text import null_unless_matches


def now() -> datetime:
    """Return the current UTC time truncated to seconds, used as a job's default run time."""
    return datetime.now(UTC).replace(microsecond=0)


def truncate_to_second(timestamp: Column | str) -> Column:
    return F.timestamp_seconds(F.unix_seconds(timestamp))


def truncate_to_hour(timestamp: Column | str) -> Column:
    epoch_seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(epoch_seconds - F.pmod(epoch_seconds, F.lit(3600)))


def format_utc(timestamp: Column | str, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    utc_ntz = F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(timestamp),
        F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"),
    )
    return F.date_format(utc_ntz, pattern)


def format_month(timestamp: Column | str) -> Column:
    return format_utc(timestamp, "yyyy-MM")


def parse_utc(text: Column | str) -> Column:
    """Parse a valid `YYYY-MM-DD HH:MM:SS` string as a UTC timestamp. Return null for anything else."""
    matched_text = null_unless_matches(text, r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d")
    return F.concat(matched_text, F.lit("Z")).try_cast("timestamp")


def parse_epoch_millis(text: Column | str) -> Column:
    """Parse 1 to 13 digits of epoch milliseconds as a timestamp. Return null for anything else."""
    return F.timestamp_millis(null_unless_matches(text, r"\d{1,13}").try_cast("bigint"))
