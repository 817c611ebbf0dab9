"""Transform the raw exports into flat tables and labelled training pairs."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shortlist.domain import JOB, LISTING_TITLE, WordLists
from shortlist.operators import exports as flat
from shortlist.operators import pairs
from shortlist.operators.exports import Exports
from shortlist.session import materialize_with_counts
from shortlist.sources.pair_csv import read_pair_csv, write_pair_csv
from shortlist.sources.table import Table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class PrepareReport:
    """Counts of the candidacies excluded by status, and of the remaining ones by label."""

    removed: int
    kept: int
    hired: int
    not_hired: int


def prepare_pairs(exports: Exports, words: WordLists, output: str) -> PrepareReport:
    """Publish ``pairs`` as CSV and malformed entries as ``quarantine``, both under ``output``.

    The report counts are collected in the same pass that materializes the candidacies.
    """
    candidacies, (removed, hired, not_hired) = materialize_with_counts(
        flat.flatten_candidacies(exports.prospects).drop(
            LISTING_TITLE, flat.LISTING_MODALITY
        ),
        *[
            pairs.classify_status(words) == t
            for t in (pairs.EXCLUDED, pairs.HIRED, pairs.NOT_HIRED)
        ],
    )
    _write_quarantine(exports.stacked(), output)
    write_pair_csv(pairs.training_pairs(candidacies, exports, words), f"{output}/pairs")

    report = PrepareReport(removed, hired + not_hired, hired, not_hired)
    logger.info("Prepared pairs in %s: %s", output, report)
    return report


def read_prepared_pairs(spark: SparkSession, output: str) -> DataFrame:
    """Read the pairs last written by :func:`prepare_pairs`, preserving their exact values."""
    return read_pair_csv(spark, f"{output}/pairs", missing=()).fillna("")


def publish_applicants(
    entries: DataFrame,
    output: str,
    expected: Sequence[str] = (),
    max_columns: int | None = None,
) -> Table:
    """Publish ``applicants``, with one column per discovered or expected field, and ``quarantine``.

    If ``max_columns`` is set, the least frequent fields beyond that limit go into one map column.
    """
    fields = flat.discover_applicant_fields(entries, expected, max_columns)
    return _publish_flat_table(
        flat.flatten_applicants(entries, fields), entries, output, "applicants"
    )


def publish_jobs(
    entries: DataFrame,
    output: str,
    expected: Sequence[str] = JOB.categories,
    max_columns: int | None = None,
) -> Table:
    """Publish ``jobs`` and ``quarantine``. See :func:`publish_applicants`."""
    fields = flat.discover_job_fields(entries, expected, max_columns)
    return _publish_flat_table(
        flat.flatten_jobs(entries, fields), entries, output, "jobs"
    )


def publish_candidacies(
    entries: DataFrame, output: str, max_columns: int | None = None
) -> Table:
    """Publish ``candidacies`` and ``quarantine``. See :func:`publish_applicants`."""
    fields = flat.discover_candidacy_fields(entries, max_columns)
    return _publish_flat_table(
        flat.flatten_candidacies(entries, fields), entries, output, "candidacies"
    )


def _publish_flat_table(
    rows: DataFrame, entries: DataFrame, output: str, name: str
) -> Table:
    _write_quarantine(entries, output)
    table = Table(rows.sparkSession, f"{output}/{name}")
    table.replace(rows)
    return table


def _write_quarantine(entries: DataFrame, output: str) -> None:
    Table(entries.sparkSession, f"{output}/quarantine").replace(
        flat.unreadable_entries(entries)
    )
