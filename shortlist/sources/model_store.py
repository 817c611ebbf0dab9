"""Save and load models as per-version bundles or as rows of a shared feature table.

A bundle is self-contained and holds everything needed for scoring::

    models/version=2.0/bundle.json                       version, rows per block, training summary
    models/version=2.0/features/block=applicant_term/    one partition per block or word list
    models/version=2.0/reports/<name>/                   evaluation tables, if it was trained here
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shortlist.domain import SIDES, WordLists
from shortlist.model import CATEGORY_BLOCK, INTERCEPT, MAX_FEATURES, FeatureSpace, Model
from shortlist.session import collect_at_most, create_indexed_df
from shortlist.sources.files import Folder, VersionedFolder

SKILL_BLOCK = "skill"
STOP_WORD_BLOCK = "stop_word"

_MAX_VERSIONS = 100
_VERSION_PREFIX = "version="
_BUNDLE_METADATA_FILE = "bundle.json"
_DEPLOYMENT_FILE = "deployment.json"
_BUNDLE_SCHEMA = (
    "feature_no bigint, block string, feature string, idf double, coefficient double, "
    "list_position int"
)


class IncompleteModelError(LookupError):
    """Raised when a model version is missing or incomplete."""


def list_model_versions(model_features: DataFrame) -> list[str]:
    """Return the sorted, distinct versions in a model feature table."""
    versions = model_features.select("model_version").distinct()
    return sorted(
        version for (version,) in collect_at_most(versions, _MAX_VERSIONS, "versions")
    )


def model_from_table(
    model_features: DataFrame, word_lists: WordLists, version: str
) -> Model:
    """Load one version from a model feature table, which must have rows for every block."""
    version_df = model_features.filter(F.col("model_version") == version)
    blocks = _collect_features_by_block(version_df)
    model = _build_model(version, blocks, word_lists)
    if missing := [block for block in model.space.blocks if not blocks[block]]:
        raise IncompleteModelError(f"Model {version!r} has no rows for {missing}")
    return model


def model_to_df(spark: SparkSession, model: Model) -> DataFrame:
    """Convert a model to feature table rows. Non-term features have an IDF of 1."""
    features = [*model.space.features, (INTERCEPT, INTERCEPT)]
    blocks, names = zip(*features)
    vocabularies = model.space.vocabularies
    columns = {
        "feature_no": range(len(features)),
        "block": blocks,
        "feature": names,
        "idf": [vocabularies.get(block, {}).get(name, 1.0) for block, name in features],
        "coefficient": [*model.coefficients, model.intercept],
    }
    return spark.createDataFrame(pa.table(columns))


class ModelStore:
    """A directory of model bundles. Each version is published atomically and is immutable."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, path)

    def versions(self) -> list[str]:
        """List the published versions."""
        names = self._folder.names(f"{_VERSION_PREFIX}*")
        return [unquote(name.removeprefix(_VERSION_PREFIX)) for name in names]

    def require_new(self, version: str) -> None:
        """Raise if the version already exists, so that a job can fail fast before training."""
        if self._bundle(version).exists():
            raise FileExistsError(
                f"Model {version!r} is already published in {self._folder.path}"
            )

    def save(
        self,
        model: Model,
        summary: Mapping | None = None,
        reports: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Publish a model with its training summary and evaluation reports."""
        word_lists = WordLists(tuple(model.space.skills), tuple(model.space.stop_words))
        self._publish(
            model.version, model_to_df(self.spark, model), word_lists, summary, reports
        )

    def import_version(
        self, model_features: DataFrame, word_lists: WordLists, version: str
    ) -> None:
        """Publish one version from a model feature table, along with its word lists."""
        version_df = model_features.filter(F.col("model_version") == version)
        self._publish(version, version_df.drop("model_version"), word_lists)

    def read_bundle(self, version: str) -> DataFrame:
        """Read a bundle's features, validating per-block row counts against its metadata."""
        expected_counts = self.describe(version)["blocks"]
        features_dir = self._bundle(version) / "features"
        if not features_dir.exists():
            raise IncompleteModelError(
                f"The bundle of model {version!r} has no features"
            )
        features_df = self.spark.read.schema(_BUNDLE_SCHEMA).parquet(features_dir.path)
        actual_counts = _count_features_by_block(features_df)
        if mismatched := [
            block
            for block, count in expected_counts.items()
            if actual_counts.get(block) != count
        ]:
            raise IncompleteModelError(
                f"The bundle of model {version!r} lacks rows of {mismatched}"
            )
        return features_df

    def load(self, version: str | None = None) -> Model:
        """Load the given version, defaulting to the deployed one."""
        version = self.deployed_version() if version is None else version
        blocks = _collect_features_by_block(self.read_bundle(version))
        word_lists = WordLists(
            tuple(blocks[SKILL_BLOCK]), tuple(blocks[STOP_WORD_BLOCK])
        )
        return _build_model(version, blocks, word_lists)

    def describe(self, version: str) -> dict:
        """Return a bundle's metadata: ``version``, ``blocks`` (row counts) and ``summary``."""
        if not (self._bundle(version) / _BUNDLE_METADATA_FILE).exists():
            raise IncompleteModelError(
                f"No model {version!r} is published in {self._folder.path}"
            )
        return self._bundle(version).read_json(_BUNDLE_METADATA_FILE)

    def report(self, version: str, name: str) -> DataFrame:
        """Read an evaluation report saved with a version."""
        return self.spark.read.parquet(f"{self._bundle(version).path}/reports/{name}")

    def deploy(self, version: str) -> None:
        """Deploy a published version. Scoring jobs load it the next time they start."""
        self.read_bundle(version)
        with VersionedFolder(self._folder / "deployments").publishing() as staging_dir:
            staging_dir.write_json(_DEPLOYMENT_FILE, {"version": version})

    def deployed_version(self) -> str:
        """Return the most recently deployed version."""
        deployment = VersionedFolder(self._folder / "deployments").current()
        if deployment is None:
            raise IncompleteModelError(f"No model is deployed in {self._folder.path}")
        return deployment.read_json(_DEPLOYMENT_FILE)["version"]

    def _bundle(self, version: str) -> Folder:
        return self._folder / _bundle_name(version)

    def _publish(
        self,
        version: str,
        features: DataFrame,
        word_lists: WordLists,
        summary: Mapping | None = None,
        reports: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self.require_new(version)
        bundle_df = features
        for block, terms in (
            (SKILL_BLOCK, word_lists.skills),
            (STOP_WORD_BLOCK, word_lists.stop_words),
        ):
            bundle_df = bundle_df.unionByName(
                self._word_rows(block, terms), allowMissingColumns=True
            )
        block_counts = _count_features_by_block(bundle_df)
        if INTERCEPT not in block_counts:
            raise IncompleteModelError(f"Model {version!r} has no intercept")
        with self._folder.publishing(_bundle_name(version)) as staging_dir:
            bundle_df.coalesce(1).write.partitionBy("block").parquet(
                f"{staging_dir.path}/features"
            )
            for name, report in (reports or {}).items():
                report.write.parquet(f"{staging_dir.path}/reports/{name}")
            metadata = {
                "version": version,
                "blocks": block_counts,
                "summary": dict(summary or {}),
            }
            staging_dir.write_json(_BUNDLE_METADATA_FILE, metadata)

    def _word_rows(self, block: str, terms: Sequence[str]) -> DataFrame:
        terms_df = create_indexed_df(self.spark, terms, "list_position", "feature")
        return terms_df.withColumns(
            {"block": F.lit(block), "feature_no": F.col("list_position")}
        )


def _bundle_name(version: str) -> str:
    return _VERSION_PREFIX + quote(version, safe="")


def _count_features_by_block(rows: DataFrame) -> dict[str, int]:
    return dict(rows.groupBy("block").count().collect())


def _collect_features_by_block(features: DataFrame) -> dict[str, dict[str, Row]]:
    """Collect a model's rows, keyed by block and feature and ordered by ``feature_no``."""
    selected_df = features.select(
        "feature_no", "block", "feature", "idf", "coefficient"
    )
    blocks = defaultdict(dict)
    for row in sorted(collect_at_most(selected_df, MAX_FEATURES, "model features")):
        blocks[row.block][row.feature] = row
    return blocks


def _build_model(
    version: str, blocks: Mapping[str, dict[str, Row]], word_lists: WordLists
) -> Model:
    if INTERCEPT not in blocks[INTERCEPT]:
        raise IncompleteModelError(f"Model {version!r} is missing or has no intercept")
    feature_space = FeatureSpace(
        vocabularies={
            side.term_block: {
                term: row.idf for term, row in blocks[side.term_block].items()
            }
            for side in SIDES
        },
        indicators=list(blocks[CATEGORY_BLOCK]),
        skills=word_lists.skills,
        stop_words=word_lists.stop_words,
    )
    # Skills added to the list after the model was fitted have no coefficient, so default to 0.
    coefficients = [
        blocks[block][name].coefficient if name in blocks[block] else 0.0
        for block, name in feature_space.features
    ]
    return Model(
        version, feature_space, coefficients, blocks[INTERCEPT][INTERCEPT].coefficient
    )
