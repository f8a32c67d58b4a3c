"""Object store key layout for each environment."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from granary.functions import keys

ENVIRONMENTS = ("dev", "sit", "pre", "prd")
# Folders with personal data. Outside production only their masked copies may be read.
PERSONAL_FOLDERS = ("farm", "field", "grower", "organization")
# Folders whose documents are reconciled downstream and therefore have audit columns.
AUDITED_FOLDERS = (
    "grower",
    "farm",
    "field",
    "country",
    "county",
    "state",
    "organization",
)
# Masked copies of record files mirror their source keys under this prefix.
MASKED_RECORD_PREFIX = "obfuscated_data/"

# Number of key segments after the prefix: `<folder>/<name>` or `<folder>/<sub>/<name>`.
_LEAST_DEPTH, _GREATEST_DEPTH = 2, 3


@dataclass(frozen=True)
class Layout:
    """The document store's key layout for one environment.

    A document file has the key `<prefix><folder>/<fname>`, where fname is `name` or `sub/name` and ends in the suffix.
    """

    environment: str = "prd"
    raw_prefix: str = "vendor/export/raw/"
    masked_prefix: str = "vendor/obfuscated_data/"
    suffix: str = "json"

    def __post_init__(self) -> None:
        if self.environment not in ENVIRONMENTS:
            raise ValueError(
                f"environment must be one of {ENVIRONMENTS}, not {self.environment!r}"
            )

    @property
    def is_production(self) -> bool:
        return self.environment == "prd"

    def prefixes_of(self, folders: Sequence[str] | None = None) -> list[str]:
        """Return the key prefixes for the given folders, or for all folders if `folders` is None."""
        if folders is None:
            return (
                [self.raw_prefix]
                if self.is_production
                else [self.raw_prefix, self.masked_prefix]
            )
        masked_folders = () if self.is_production else PERSONAL_FOLDERS
        return [
            f"{self.masked_prefix if folder in masked_folders else self.raw_prefix}{folder}/"
            for folder in folders
        ]

    def is_masked(self) -> Column:
        """Return whether a row's `folder` is read from masked copies."""
        return F.lit(not self.is_production) & F.col("folder").isin(*PERSONAL_FOLDERS)

    def object_key(self) -> Column:
        """Build the object key from a row's `folder` and `fname`."""
        prefix = F.when(self.is_masked(), self.masked_prefix).otherwise(self.raw_prefix)
        return F.concat(prefix, "folder", F.lit("/"), "fname")

    def exclusion(self) -> Column:
        """Return the reason a row's `object_key` is not a raw document file, or null if it is one."""
        key = F.col("object_key")
        depth = keys.count_segments(keys.strip_prefix(key, self.raw_prefix))
        return (
            F.when(~key.startswith(self.raw_prefix), "prefix")
            .when(~key.endswith(self.suffix), "suffix")
            .when(depth < _LEAST_DEPTH, "too_shallow")
            .when(depth > _GREATEST_DEPTH, "too_deep")
        )

    def is_document(self) -> Column:
        """Return whether a row's `object_key` is a document file in this environment."""
        is_raw_file = self._is_file_below(self.raw_prefix)
        if self.is_production:
            return is_raw_file
        is_masked_file = self._is_file_below(self.masked_prefix)
        return (is_raw_file & ~_is_in_personal_folder(self.raw_prefix)) | (
            is_masked_file & _is_in_personal_folder(self.masked_prefix)
        )

    def document_files(self, objects_df: DataFrame) -> DataFrame:
        """Filter objects to this environment's document files and add the `folder` and `fname` columns."""
        relative_key = keys.strip_prefix("object_key", self.raw_prefix)
        if not self.is_production:
            masked_relative_key = keys.strip_prefix("object_key", self.masked_prefix)
            relative_key = F.when(
                _is_in_personal_folder(self.masked_prefix), masked_relative_key
            ).otherwise(relative_key)
        return objects_df.filter(self.is_document()).withColumns(
            {
                "folder": keys.first_segment(relative_key),
                "fname": keys.strip_first_segment(relative_key),
            }
        )

    def _is_file_below(self, prefix: str) -> Column:
        key = F.col("object_key")
        depth = keys.count_segments(keys.strip_prefix(key, prefix))
        return (
            key.startswith(prefix)
            & key.endswith(self.suffix)
            & depth.isin(_LEAST_DEPTH, _GREATEST_DEPTH)
        )


def _is_in_personal_folder(prefix: str) -> Column:
    return keys.has_prefix(
        "object_key", [f"{prefix}{folder}/" for folder in PERSONAL_FOLDERS]
    )


PRODUCTION = Layout()
