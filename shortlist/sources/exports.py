"""Read the applicant, vacancy and prospect exports from Parquet tables or keyed JSON files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shortlist.domain import APPLICANT_CODE, JOB_CODE
from shortlist.operators.exports import Exports
from shortlist.session import fits_one_split
from shortlist.sources.inputs import APPLICANTS, PROSPECTS, VACANCIES
from shortlist.sources.keyed_json import (
    SLICE_BYTES,
    read_keyed_json,
    slice_long_entries,
)


@dataclass(frozen=True)
class ExportPaths:
    """Input paths of the exports. With ``keyed_json``, each path is a file, directory or glob."""

    applicants: str
    vacancies: str
    prospects: str
    keyed_json: bool = False

    def read(
        self, spark: SparkSession, slice_bytes: int | None = SLICE_BYTES
    ) -> Exports:
        """Read all three exports. JSON files are parsed eagerly, so malformed input fails fast.

        In both formats, long candidacy arrays are split into slices unless ``slice_bytes`` is None.
        """
        if not self.keyed_json:
            return Exports(
                APPLICANTS.read(spark, self.applicants),
                VACANCIES.read(spark, self.vacancies),
                read_prospects(spark, self.prospects, slice_bytes),
            )
        return Exports(
            read_keyed_json(spark, self.applicants, APPLICANT_CODE),
            read_keyed_json(spark, self.vacancies, JOB_CODE),
            read_keyed_json(spark, self.prospects, JOB_CODE, slice_bytes=slice_bytes),
        )


def read_prospects(
    spark: SparkSession, path: str, slice_bytes: int | None = SLICE_BYTES
) -> DataFrame:
    """Read the prospects table, slicing long arrays unless the table fits in one input split."""
    entries = PROSPECTS.read(spark, path)
    if slice_bytes is None or fits_one_split(entries):
        return entries
    return slice_long_entries(entries, JOB_CODE, slice_bytes=slice_bytes)
