"""Access to a directory that stores each input table as ``<name>.parquet``."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shortlist.domain import WordLists
from shortlist.model import Model
from shortlist.operators.exports import Exports
from shortlist.operators.feedback import with_final_outcomes
from shortlist.sources import inputs
from shortlist.sources.exports import ExportPaths, read_prospects
from shortlist.sources.inputs import InputTable
from shortlist.sources.keyed_json import SLICE_BYTES
from shortlist.sources.model_store import model_from_table, list_model_versions

# The version of the model in production.
SERVING_VERSION = "2.0"


class Dataset:
    """Reader for the input tables in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def path(self, table: InputTable) -> str:
        """Return the Parquet path of a table."""
        return f"{self.folder}/{table.name}.parquet"

    def read(self, table: InputTable) -> DataFrame:
        """Read a table in full."""
        return table.read(self.spark, self.path(table))

    @cached_property
    def words(self) -> WordLists:
        """The word lists, loaded on first access."""
        return inputs.read_word_lists(self.spark, self.path(inputs.WORD_LISTS))

    def exports(self, slice_bytes: int | None = SLICE_BYTES) -> Exports:
        """Read the three exports, splitting long lists into slices unless ``slice_bytes`` is None."""
        tables = (inputs.APPLICANTS, inputs.VACANCIES, inputs.PROSPECTS)
        return ExportPaths(*map(self.path, tables)).read(self.spark, slice_bytes)

    def prospects(self) -> DataFrame:
        """Read only the prospects export."""
        return read_prospects(self.spark, self.path(inputs.PROSPECTS))

    def model(self, version: str = SERVING_VERSION) -> Model:
        """Load the saved model with the given version."""
        return model_from_table(self.read(inputs.MODEL_FEATURES), self.words, version)

    def models(self) -> list[Model]:
        """Load all saved models."""
        return [
            self.model(version)
            for version in list_model_versions(self.read(inputs.MODEL_FEATURES))
        ]

    def settled_log(self) -> DataFrame:
        """Return the prediction log with all feedback applied."""
        return with_final_outcomes(
            self.read(inputs.PREDICTIONS), self.read(inputs.FEEDBACK)
        )
