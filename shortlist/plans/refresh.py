"""Incrementally update the labelled pair table from batches of new and updated export entries.

Entries are stored as they arrive, and only the pairs affected by new entries are rebuilt. The new
rows, or tombstones for deleted pairs, are appended as a *revision*, and reads keep the latest row
per pair (merge-on-read). Once revisions grow large, the table is compacted to drop superseded rows.
"""

import logging
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortlist.domain import (
    APPLICANT,
    APPLICANT_CODE,
    CATEGORICAL_COLUMNS,
    PAIR_KEY_COLUMNS,
    JOB,
    JOB_CODE,
    LABEL,
    STATUS,
    WordLists,
)
from shortlist.operators import exports as flat
from shortlist.operators.exports import CANDIDACY_KEY, Exports
from shortlist.operators.joins import broadcast_or_shuffle, salted_lookup_join
from shortlist.operators.pairs import training_pairs
from shortlist.session import materialize
from shortlist.sources.files import stored
from shortlist.sources.table import Table

logger = logging.getLogger(__name__)

VALUES = (APPLICANT.text, JOB.text, *CATEGORICAL_COLUMNS, LABEL)

# Source candidacy columns, stored with each pair to avoid rereading the job's prospect list.
_ORIGIN = (*PAIR_KEY_COLUMNS, "list_position", STATUS)
_CODE_OF = {"applicants": APPLICANT_CODE, "vacancies": JOB_CODE, "prospects": JOB_CODE}
# Compact the table when the ratio of revision rows to pairs exceeds this threshold.
_MOST_REVISED = 0.25


class PairTable:
    """The pair table under ``path``, with its source entries and a ``quarantine`` for bad ones."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.quarantine = Table(spark, f"{path}/quarantine")
        self._rows = Table(spark, f"{path}/revisions")
        self._entries = {name: Table(spark, f"{path}/{name}") for name in _CODE_OF}

    def exists(self) -> bool:
        """Return whether any batch has been applied."""
        return self._rows.exists()

    def read(self) -> DataFrame:
        """Return the current pairs, equivalent to a full rebuild from all ingested entries."""
        return self._standing().select("pair_id", *VALUES)

    def apply(self, batch: Exports, words: WordLists) -> DataFrame:
        """Ingest a batch and return each changed pair with its ``action``.

        The action is 'inserted', 'deleted' (with old values) or 'updated' (with
        ``changed_columns``). Pairs are committed atomically in the last step, and the next run
        recovers from a failed one. Reapplying a batch is a no-op. Changing the status lists
        relabels every pair.
        """
        malformed = flat.unreadable_entries(batch.stacked())
        self.quarantine.append_unseen(malformed, ["export_name", "entry_no"])
        for name, table in self._entries.items():
            table.append_unseen(
                flat.filter_readable_entries(getattr(batch, name)), ["entry_no"]
            )

        marks = {
            name: table.manifest().version for name, table in self._entries.items()
        }
        marks["statuses"] = [
            sorted(words.excluded_statuses),
            sorted(words.hired_statuses),
        ]
        applied_marks = self._rows.manifest().marks
        since_versions = (
            applied_marks
            if applied_marks.get("statuses") == marks["statuses"]
            else dict.fromkeys(marks, 0)
        )
        changes = stored(self._differences(since_versions, words), "pair-changes")
        self._publish(changes, marks)
        return changes.filter("action != 'kept'").drop(*_ORIGIN)

    def with_unchanged(self, changes: DataFrame) -> DataFrame:
        """Union the latest changes with all unchanged pairs, which get the action 'kept'."""
        unchanged = self.read().join(changes.select("pair_id"), "pair_id", "left_anti")
        unchanged = unchanged.withColumns(
            {"action": F.lit("kept"), "changed_columns": F.lit("")}
        )
        return changes.unionByName(unchanged)

    def _differences(self, since_versions: dict, words: WordLists) -> DataFrame:
        """Rebuild pairs affected by entries after ``since_versions``; diff against stored pairs."""
        applicants, vacancies, listings = (
            table.read_written_after(since_versions[name])
            .select(_CODE_OF[name])
            .distinct()
            for name, table in self._entries.items()
        )
        candidacies = flat.flatten_candidacies(
            self._about("prospects", listings)
        ).select(*_ORIGIN)
        old_pairs = None
        if self.exists():
            jobs = listings.withColumn("relisted", F.lit(True))
            jobs = jobs.join(vacancies, JOB_CODE, "full").fillna(False)
            changed_keys = {
                APPLICANT_CODE: applicants.withColumn("revised", F.lit(True)),
                JOB_CODE: jobs,
            }
            origins = materialize(self._standing().select("pair_id", *_ORIGIN))
            flagged = salted_lookup_join(origins, changed_keys, CANDIDACY_KEY)
            affected = materialize(flagged.filter("revised OR relisted IS NOT NULL"))
            candidacies = candidacies.union(
                affected.filter("relisted IS NOT TRUE").select(*_ORIGIN)
            )
            old_pairs = self._standing().join(
                _select_pair_ids(affected), "pair_id", "left_semi"
            )

        candidacies = materialize(candidacies)
        sources = Exports(*[self._about(name, candidacies) for name in _CODE_OF])
        new_pairs = training_pairs(candidacies, sources, words, keep=_ORIGIN)
        return _diff_pairs(
            new_pairs.limit(0) if old_pairs is None else old_pairs, new_pairs
        )

    def _about(self, export_name: str, rows: DataFrame) -> DataFrame:
        """Return the stored entries of an export whose join key appears in ``rows``."""
        join_key = _CODE_OF[export_name]
        codes = materialize(rows.select(join_key).distinct())
        return (
            self._entries[export_name]
            .read()
            .join(broadcast_or_shuffle(codes, codes.count()), join_key, "left_semi")
        )

    def _standing(self) -> DataFrame:
        manifest = self._rows.manifest()
        rows = self._rows.read()
        if revised_rows := manifest.marks["revised_rows"]:
            revisions = self._rows.read_written_after(manifest.marks["base_version"])
            latest_revisions = revisions.groupBy("pair_id").agg(
                F.max("revision").alias("last")
            )
            rows = rows.join(
                broadcast_or_shuffle(latest_revisions, revised_rows), "pair_id", "left"
            )
            rows = rows.filter("last IS NULL OR revision = last AND NOT deleted")
        return rows.select("pair_id", *VALUES, *_ORIGIN)

    def _publish(self, changes: DataFrame, marks: dict) -> None:
        manifest = self._rows.manifest()
        action_counts = Counter(dict(changes.groupBy("action").count().collect()))
        pair_count = (
            manifest.marks.get("pairs", 0)
            + action_counts["inserted"]
            - action_counts["deleted"]
        )
        revised_rows = manifest.marks.get("revised_rows", 0) + action_counts.total()
        version = manifest.version + 1
        rows = changes.selectExpr(
            "pair_id", *VALUES, *_ORIGIN, "action = 'deleted' AS deleted"
        )
        if self.exists() and revised_rows <= _MOST_REVISED * pair_count:
            rows = rows.withColumn("revision", F.lit(version))
            self._rows.append(
                rows, pairs=pair_count, revised_rows=revised_rows, **marks
            )
        else:
            if self.exists():
                unchanged = self._standing().join(
                    _select_pair_ids(changes), "pair_id", "left_anti"
                )
                rows = rows.unionByName(unchanged.withColumn("deleted", F.lit(False)))
            rows = rows.filter("NOT deleted").withColumn("revision", F.lit(version))
            self._rows.replace(
                rows, pairs=pair_count, revised_rows=0, base_version=version, **marks
            )
        logger.info(
            "Refreshed %s to %d pairs: %s",
            self._rows.path,
            pair_count,
            dict(action_counts),
        )


def _select_pair_ids(pairs: DataFrame) -> DataFrame:
    return broadcast_or_shuffle(pairs.select("pair_id"), pairs.count())


def _diff_pairs(old_pairs: DataFrame, new_pairs: DataFrame) -> DataFrame:
    """Return pairs that differ in any column. The action is 'kept' if only ``_ORIGIN`` changed."""

    def pack_as_struct(pairs: DataFrame, name: str) -> DataFrame:
        return pairs.select("pair_id", F.struct(*VALUES, *_ORIGIN).alias(name))

    old_row, new_row = F.col("was"), F.col("now")
    changed_columns = F.concat_ws(
        ",", *[F.when(old_row[name] != new_row[name], name) for name in sorted(VALUES)]
    )
    action = (
        F.when(old_row.isNull(), "inserted")
        .when(new_row.isNull(), "deleted")
        .when(changed_columns != "", "updated")
        .otherwise("kept")
    )
    return (
        pack_as_struct(old_pairs, "was")
        .join(pack_as_struct(new_pairs, "now"), "pair_id", "full")
        .filter(~old_row.eqNullSafe(new_row))
        .select("pair_id", action, changed_columns, F.coalesce(new_row, old_row))
        .toDF("pair_id", "action", "changed_columns", "row")
        .select("pair_id", "action", "changed_columns", "row.*")
    )
