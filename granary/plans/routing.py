"""Resolve the URI from which each environment reads a manifest file."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.functions import keys
from granary.layout import Layout


def route(
    manifest: DataFrame, listing: DataFrame, bucket: str, layouts: Sequence[Layout]
) -> DataFrame:
    """Return the `uri`, bucket and key per manifest row and environment, and whether it is `present` in `listing`."""
    locations = [
        F.struct(
            F.lit(layout.environment).alias("environment"),
            layout.is_masked().alias("masked"),
            F.concat(F.lit(f"{bucket}/"), layout.object_key()).alias("uri"),
        )
        for layout in layouts
    ]
    routed = manifest.select(
        "folder", "fname", F.inline(F.array(*locations))
    ).withColumns(
        {
            "bucket": keys.first_segment("uri"),
            "object_key": keys.strip_first_segment("uri"),
        }
    )
    existing_keys = listing.select("object_key", F.lit(True).alias("stored"))
    return routed.join(existing_keys, "object_key", "left").select(
        "environment",
        "folder",
        "fname",
        "masked",
        "uri",
        "bucket",
        "object_key",
        F.isnotnull("stored").alias("present"),
    )
