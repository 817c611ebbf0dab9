"""Queries that run each feature engineering step on the training pairs."""

from pyspark.sql import DataFrame, SparkSession

from shortlist.domain import WordLists
from shortlist.operators import features, vocabulary
from shortlist.queries.dataset import SERVING_VERSION, Dataset
from shortlist.sources.inputs import MODEL_FEATURES, TRAINING_PAIRS
from shortlist.sources.model_store import model_from_table


def tokenize_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each pair's applicant and job text into lowercase tokens, removing stop words."""
    dataset = Dataset(spark, data_dir)
    return features.tokenize_pairs(
        dataset.read(TRAINING_PAIRS), dataset.words.stop_words
    )


def tfidf_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each side's 5,000 most frequent terms with counts and inverse document frequency."""
    dataset = Dataset(spark, data_dir)
    return vocabulary.fit_vocabularies(
        dataset.read(TRAINING_PAIRS), dataset.words.stop_words
    )


def tfidf_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute L2-normalized TF-IDF weights for each text using the serving model's vocabularies."""
    dataset = Dataset(spark, data_dir)
    return features.compute_term_weights(
        dataset.read(TRAINING_PAIRS), dataset.model().space
    )


def skill_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the listed skills from each pair's applicant and job text, and count the overlap."""
    dataset = Dataset(spark, data_dir)
    return features.summarize_skills(dataset.read(TRAINING_PAIRS), dataset.words.skills)


def one_hot_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a one-hot indicator for each category value and count the pairs with that value."""
    return vocabulary.fit_indicators(Dataset(spark, data_dir).read(TRAINING_PAIRS))


def one_hot_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serving model's active one-hot indicators per pair, ignoring unseen values."""
    dataset = Dataset(spark, data_dir)
    model = model_from_table(dataset.read(MODEL_FEATURES), WordLists(), SERVING_VERSION)
    return features.get_active_indicators(dataset.read(TRAINING_PAIRS), model.space)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the feature space on all pairs and return the non-zero entries of the training matrix."""
    dataset = Dataset(spark, data_dir)
    pairs_df = dataset.read(TRAINING_PAIRS)
    return features.explode_features(
        pairs_df, vocabulary.fit_feature_space(pairs_df, dataset.words)
    )
