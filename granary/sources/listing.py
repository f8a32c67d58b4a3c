"""Parser for text listings from command-line tools, with date, time, size and path on each line."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.functions import times
from granary.functions.text import null_unless_matches


def parse_listing(lines: DataFrame, marker: str = "json") -> DataFrame:
    """Parse each `line` that contains `marker` into `path`, `fname` (its last two segments), `size` and `date`.

    `parsed` is false for malformed lines, such as warnings, truncated lines and paths containing whitespace.
    """
    fields = F.regexp_extract_all("line", F.lit(r"[^ \t]+"), 0)
    tokenized_df = lines.filter(F.col("line").contains(marker)).select(
        "line", F.explode(F.array(fields)).alias("fields")
    )
    day, time, size, path = (F.get("fields", position) for position in range(4))
    entries = tokenized_df.withColumns(
        {
            "path": path,
            "fname": F.substring_index(path, "/", -2),
            "size": null_unless_matches(size, r"\d{1,18}").try_cast("bigint"),
            "date": times.parse_utc(F.concat(day, F.lit(" "), time)),
        }
    )
    is_valid = (
        (F.array_size("fields") == 4)
        & path.contains("/")
        & F.isnotnull("size")
        & F.isnotnull("date")
    )
    return entries.withColumn("parsed", is_valid).drop("fields")
