"""Create masked copies of record files. Non-production environments may load only these copies."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from granary.entities import DEFAULT_MASKS
from granary.functions import json as J
from granary.functions import keys
from granary.layout import MASKED_RECORD_PREFIX
from granary.operators import records
from granary.operators.keyed import keep_last
from granary.operators.masking import MaskRule, apply_folder_rule
from granary.scratch import cached
from granary.sinks.table import MicroBatch
from granary.sources.files import FileStore, is_file_path
from granary.sources.stores import TableStore
from granary.warehouse import Warehouse

_COPY_SCHEMA = "object_key string, last_modified timestamp, content string, positions array<int>, revision bigint"
_REJECTION_SCHEMA = (
    "object_key string, rejected array<struct<pos:int,reason:string>>, revision bigint"
)


def mask_files(
    files_df: DataFrame, rules: Mapping[str, MaskRule] = DEFAULT_MASKS
) -> DataFrame:
    """Mask each file using the rule for its first key segment. Records are masked within their row to avoid a shuffle.

    `content` holds the masked array (null if the file is invalid) and `positions` holds each record's source index.
    `rejected` lists the position and reason of each rejection, without the rejected value.
    """

    def mask_element(element: Column, position: Column) -> Column:
        masked_record = apply_folder_rule(rules, lambda rule: rule.apply(element))
        reason = F.when(J.is_object(element), "no_mask_id").otherwise("not_object")
        return F.struct(
            position.alias("pos"), reason.alias("reason"), masked_record.alias("record")
        )

    def build_rejection(position: Column, reason: Column) -> Column:
        return F.struct(position.alias("pos"), reason.alias("reason"))

    masked_df = J.with_column_computed_once(
        records.parse(files_df), "outcomes", F.transform("elements", mask_element)
    )
    file_error = F.when(
        keys.first_segment("object_key").isin(*rules), F.col("file_fault")
    ).otherwise("no_rule")
    valid_elements = F.when(
        file_error.isNull(), F.filter("outcomes", lambda x: x["record"].isNotNull())
    )
    invalid_elements = F.filter("outcomes", lambda x: x["record"].isNull())
    rejected = F.when(
        file_error.isNull(),
        F.transform(invalid_elements, lambda x: build_rejection(x["pos"], x["reason"])),
    )
    return masked_df.select(
        "object_key",
        J.render(valid_elements["record"]).alias("content"),
        valid_elements["pos"].alias("positions"),
        rejected.otherwise(
            F.array(build_rejection(F.lit(records.WHOLE_FILE_POS), file_error))
        ).alias("rejected"),
    )


class MaskedArea:
    """An object table with one masked copy per record file, under `obfuscated_data/<key>`.

    With a `mirror`, each copy is also written there as a real file, which is replaced but never removed. Rejections
    go to a separate table.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        rules: Mapping[str, MaskRule] = DEFAULT_MASKS,
        mirror: FileStore | None = None,
    ):
        keep_latest = partial(keep_last, order=["revision"])
        self.rules = rules
        self._copies = warehouse.keyed_table(
            "masked_record_files", _COPY_SCHEMA, ["object_key"], keep_latest
        )
        self._rejections = warehouse.keyed_table(
            "masking_rejections", _REJECTION_SCHEMA, ["object_key"], keep_latest
        )
        self._mirror = mirror

    def add(
        self, files_df: DataFrame, run_time: datetime, batch: MicroBatch | None = None
    ) -> None:
        """Mask files and upsert their copies. Keys must be unique. A file that is now invalid has its copy cleared."""
        masked_key = F.concat(F.lit(MASKED_RECORD_PREFIX), "object_key")
        with cached(mask_files(files_df, self.rules)) as masked_df:
            copies_df = masked_df.withColumns(
                {"object_key": masked_key, "last_modified": F.lit(run_time)}
            )
            if self._mirror:
                self._mirror.put(
                    copies_df.filter(
                        F.isnotnull("content") & is_file_path("object_key")
                    )
                )
            for table, df in ((self._copies, copies_df), (self._rejections, masked_df)):
                table.upsert(
                    df.withColumn("revision", F.lit(table.version() + 1)), batch
                )

    def copies(self) -> DataFrame:
        valid_df = self._copies.read().filter(F.isnotnull("content"))
        return valid_df.withColumn("size", F.octet_length("content").cast("bigint"))

    def store(self) -> TableStore:
        return TableStore(self.copies())

    def records(self) -> DataFrame:
        """Return each masked `record` with its `masked_key`, source `object_key` and source position (`pos`)."""
        parsed_df = J.with_parsed_array(self.copies(), "content", "elements")
        return parsed_df.select(
            F.col("object_key").alias("masked_key"),
            keys.strip_prefix("object_key", MASKED_RECORD_PREFIX).alias("object_key"),
            F.inline(F.arrays_zip("positions", "elements")).alias("pos", "record"),
        )

    def rejections(self) -> DataFrame:
        """Return the `object_key`, `pos` and `reason` of each file or element that could not be masked."""
        return self._rejections.read().select("object_key", F.inline("rejected"))
