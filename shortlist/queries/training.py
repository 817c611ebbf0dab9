"""Queries for splitting data and for training, tuning and publishing models."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortlist.domain import LABEL
from shortlist.operators import logistic, splits
from shortlist.operators.scoring import with_probabilities
from shortlist.operators.vocabulary import fit_feature_space
from shortlist.plans import train, tune
from shortlist.plans.prepare import read_prepared_pairs
from shortlist.queries.dataset import Dataset
from shortlist.session import reusable, scratch_folder
from shortlist.sources.inputs import (
    FEEDBACK,
    MODEL_FEATURES,
    PREDICTIONS,
    TRAINING_PAIRS,
)
from shortlist.sources.model_store import ModelStore, model_to_df, list_model_versions

# The version under which a newly trained model is published.
NEXT_VERSION = "3.0"


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each pair to a deterministic train/test split that holds out 20% of each label."""
    pairs = Dataset(spark, data_dir).read(TRAINING_PAIRS)
    return splits.with_split(pairs).select("pair_id", LABEL, "split")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pair count and balanced class weight for each label."""
    return splits.summarize_class_balance(Dataset(spark, data_dir).read(TRAINING_PAIRS))


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the model on all pairs and return its coefficients by feature name."""
    dataset = Dataset(spark, data_dir)
    pairs = dataset.read(TRAINING_PAIRS)
    feature_space = fit_feature_space(pairs, dataset.words)
    fit = logistic.fit_logistic(
        logistic.build_training_matrix(pairs, feature_space), feature_space
    )
    model_df = model_to_df(spark, fit.to_model(NEXT_VERSION, feature_space))
    return model_df.select("block", "feature", "coefficient")


def train_hire_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job and return each pair with its split, probability and prediction."""
    dataset = Dataset(spark, data_dir)
    run = train.train_model(
        dataset.read(TRAINING_PAIRS),
        dataset.words,
        _create_temp_store(spark),
        NEXT_VERSION,
    )
    return run.scored.select("pair_id", LABEL, "split", "probability", "predicted")


def test_set_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job and return the metrics it published for the holdout set."""
    dataset = Dataset(spark, data_dir)
    store = _create_temp_store(spark)
    train.train_model(dataset.read(TRAINING_PAIRS), dataset.words, store, NEXT_VERSION)
    return train.build_holdout_report(store, NEXT_VERSION)


def release_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release a model from the exports, then score its pairs with the published bundle."""
    dataset = Dataset(spark, data_dir)
    store = _create_temp_store(spark)
    output_path = scratch_folder(spark, "release")
    run = train.release_model(
        dataset.exports(), dataset.words, store, NEXT_VERSION, output_path
    )
    model = store.load(NEXT_VERSION)
    pairs = reusable(read_prepared_pairs(spark, output_path))
    predictions = with_probabilities(pairs, {"probability": model})
    return predictions.join(run.scored.select("pair_id", "split"), "pair_id").select(
        "pair_id",
        LABEL,
        F.lit(model.version).alias("model_version"),
        "split",
        "probability",
    )


def retrain_from_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on prediction logs and feedback, and return each labelled row's old and new score."""
    dataset = Dataset(spark, data_dir)
    run = train.retrain_model(
        dataset.read(PREDICTIONS),
        dataset.read(FEEDBACK),
        dataset.words,
        _create_temp_store(spark),
        NEXT_VERSION,
    )
    return run.scored.selectExpr(
        "pair_id AS id",
        "split",
        f"{LABEL} = 1 AS outcome",
        "old_probability",
        "probability AS new_probability",
    )


def cross_validate_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 3-fold cross-validation and return each pair's out-of-fold probability per penalty."""
    dataset = Dataset(spark, data_dir)
    result = tune.cross_validate(dataset.read(TRAINING_PAIRS), dataset.words)
    return result.scored.select("pair_id", "penalty_c", LABEL, "fold", "probability")


def model_bundle_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each model version as a bundle, then reload the bundles and return their contents."""
    dataset = Dataset(spark, data_dir)
    store = _create_temp_store(spark)
    model_features = dataset.read(MODEL_FEATURES)
    for version in list_model_versions(model_features):
        store.import_version(model_features, dataset.words, version)
    bundles = [
        store.read_bundle(version).withColumn("model_version", F.lit(version))
        for version in store.versions()
    ]
    return reduce(DataFrame.union, bundles).select(
        "model_version", "block", "feature", "idf", "coefficient", "list_position"
    )


def _create_temp_store(spark: SparkSession) -> ModelStore:
    return ModelStore(spark, scratch_folder(spark, "models"))
