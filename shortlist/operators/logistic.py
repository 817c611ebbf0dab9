"""Fit the class-balanced logistic regression with MLlib.

The objective is half the squared L2 norm of the coefficients plus ``penalty_c`` times the summed,
class-weighted log loss. The intercept is not regularized and the features are not standardized.
"""

import logging
import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortlist.domain import LABEL
from shortlist.model import FeatureSpace, Model
from shortlist.operators.features import with_features
from shortlist.operators.splits import compute_class_weights, count_labels
from shortlist.session import scratch_folder

logger = logging.getLogger(__name__)

MAX_ITERATIONS = 1000

# The solver stops when the objective's relative improvement over twenty iterations is below this.
_TOLERANCE = 1e-5

# Every iteration is a Spark job, so tasks must be large enough to amortize scheduling overhead.
_ROWS_PER_SOLVER_TASK = 50_000

_PRECONDITIONER_VALUE = 1e9
_PRECONDITIONER_SQUARES = 100.0


@dataclass(frozen=True)
class FitResult:
    """A fitted regression with its iteration count and convergence status."""

    regression: LogisticRegressionModel
    iterations: int
    converged: bool

    def to_model(self, version: str, feature_space: FeatureSpace) -> Model:
        """Convert the fit to a model that can be saved and served."""
        coefficients = self.regression.coefficients.toArray().tolist()
        return Model(version, feature_space, coefficients, self.regression.intercept)

    def score(self, matrix: DataFrame) -> DataFrame:
        """Replace the ``features`` of a training matrix with the predicted ``probability``."""
        scored = self.regression.transform(matrix).drop("features")
        return scored.withColumn(
            "probability", vector_to_array(F.col("probability"))[1]
        )


def build_training_matrix(pairs: DataFrame, feature_space: FeatureSpace) -> DataFrame:
    """Encode texts and categories as a sparse ``features`` vector, persisted to shared storage.

    The solver scans the matrix many times, and should not have to re-encode texts when an executor
    is lost. Features are written in the Parquet layout of an MLlib vector and read back as
    ``VectorUDT``, which avoids a Python UDF.
    """
    spark = pairs.sparkSession
    sparse_vector = F.struct(
        F.lit(0).cast("tinyint").alias("type"),
        F.lit(len(feature_space.features)).alias("size"),
        "indices",
        "values",
    )
    encoded = (
        with_features(pairs, feature_space)
        .withColumn("features", sparse_vector)
        .drop("indices", "values")
    )
    path = scratch_folder(spark, "matrix")
    encoded.write.parquet(path)
    vector_schema = encoded.drop("features").schema.add("features", VectorUDT())
    return spark.read.schema(vector_schema).parquet(path)


def fit_logistic(
    matrix: DataFrame,
    feature_space: FeatureSpace,
    penalty_c: float = 1.0,
    max_iterations: int = MAX_ITERATIONS,
) -> FitResult:
    """Fit a logistic regression on a training matrix, which must contain both labels."""
    label_counts = count_labels(matrix)
    if label_counts.keys() != {0, 1}:
        raise ValueError(
            f"Training needs the labels 0 and 1, but the rows per label are {label_counts}"
        )
    row_count = sum(label_counts.values())
    class_weights = compute_class_weights(label_counts)
    weight = F.when(F.col(LABEL) == 1, class_weights[1]).otherwise(class_weights[0])
    training_rows = matrix.select(LABEL, weight.alias("weight"), "features")
    training_rows = training_rows.union(
        _build_preconditioner_row(matrix, len(feature_space.features), penalty_c)
    )

    # MLlib minimises the mean loss, so the penalty is divided by the total weight.
    regression = LogisticRegression(
        labelCol=LABEL,
        weightCol="weight",
        regParam=1 / (penalty_c * row_count),
        standardization=False,
        maxIter=max_iterations,
        tol=_TOLERANCE,
        rawPredictionCol="",
        predictionCol="",
    ).fit(training_rows.coalesce(math.ceil(row_count / _ROWS_PER_SOLVER_TASK)))

    iterations = regression.summary.totalIterations
    result = FitResult(regression, iterations, converged=iterations < max_iterations)
    logger.log(
        logging.INFO if result.converged else logging.WARNING,
        "Fitted %d rows in %d iterations; converged: %s",
        row_count,
        result.iterations,
        result.converged,
    )
    return result


def _build_preconditioner_row(
    matrix: DataFrame, num_features: int, penalty_c: float
) -> DataFrame:
    """Build a synthetic row that speeds up convergence without changing the optimum.

    MLlib always scales features by their standard deviation internally. A rare term's is close to
    zero, so its scaled penalty is enormous and L-BFGS stalls far from the optimum. This row sets a
    lower bound on every standard deviation: its variance contribution (weight times value squared)
    is significant, while its gradient contribution (weight times value) is negligible.
    """
    return matrix.sparkSession.range(1, numPartitions=1).select(
        F.lit(0),
        F.lit(_PRECONDITIONER_SQUARES / penalty_c / _PRECONDITIONER_VALUE**2),
        array_to_vector(
            F.array_repeat(F.col("id") + _PRECONDITIONER_VALUE, num_features)
        ),
    )
