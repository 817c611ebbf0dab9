"""Read and write the pair table as CSV, the interchange format between preparation and training."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shortlist.domain import (
    APPLICANT,
    CATEGORICAL_COLUMNS,
    EXPORT_FIELD_NAMES,
    JOB,
    LABEL,
)
from shortlist.operators.ordered import with_sequential_ids
from shortlist.sources.files import Folder, VersionedFolder

# Null markers written by spreadsheet and DataFrame tools.
MISSING_MARKERS = ("", "NA", "None")

# Escape quotes by doubling rather than with a backslash, and preserve surrounding whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_pair_csv(pairs: DataFrame, path: str) -> None:
    """Publish the pairs as the next version of the CSV directory at ``path``."""
    with VersionedFolder(Folder(pairs.sparkSession, path)).publishing() as staging_dir:
        pairs.write.csv(staging_dir.path, quoteAll=True, lineSep="\n", **_CSV_OPTIONS)


def read_pair_csv(
    spark: SparkSession,
    path: str,
    id_type: str = "string",
    missing: Collection[str] = MISSING_MARKERS,
) -> DataFrame:
    """Read pairs from the current version at ``path``, or from any CSV file or directory.

    Columns are matched by header, and extra columns are ignored. Both text columns and the label
    are required. Missing categorical columns are filled with null, and sequential IDs are generated
    if ``pair_id`` is absent. Values listed in ``missing`` are converted to null.
    """
    current_dir = VersionedFolder(Folder(spark, path)).current()
    raw_df = spark.read.csv(
        current_dir.path if current_dir else path,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        # The default is NUL, which makes the parser drop that character from values.
        charToEscapeQuoteEscaping='"',
        **_CSV_OPTIONS,
    )
    if missing_columns := {APPLICANT.text, JOB.text, LABEL}.difference(raw_df.columns):
        raise ValueError(
            f"The pair table at {path} lacks the columns {sorted(missing_columns)}"
        )
    if "pair_id" not in raw_df.columns:
        raw_df, _ = with_sequential_ids(raw_df, "pair_id", 1)

    def parse_string_column(name: str) -> Column:
        aliases = (EXPORT_FIELD_NAMES.get(name), name)
        headers = [header for header in aliases if header in raw_df.columns]
        value = raw_df[headers[0]] if headers else F.lit(None).cast("string")
        return F.when(~value.isin(*missing), value).alias(name)

    return raw_df.select(
        F.col("pair_id").cast(id_type),
        *map(parse_string_column, (APPLICANT.text, JOB.text, *CATEGORICAL_COLUMNS)),
        F.col(LABEL).cast("int"),
    )
