"""Queries that transform the raw exports into the pair table."""

import sys

from pyspark.sql import DataFrame, SparkSession

from shortlist.domain import APPLICANT_CODE, JOB, JOB_CODE, LISTING_TITLE, STATUS
from shortlist.operators import exports as flat
from shortlist.operators import pairs
from shortlist.plans import prepare
from shortlist.plans.refresh import PairTable
from shortlist.queries.dataset import Dataset
from shortlist.session import reusable, scratch_folder
from shortlist.sources.inputs import APPLICANTS, TRAINING_PAIRS, VACANCIES
from shortlist.sources.pair_csv import read_pair_csv, write_pair_csv


def export_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields in the exports' schemaless sections and how often each is populated."""
    return flat.profile_fields(Dataset(spark, data_dir).exports())


def flatten_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the flattened applicant table and return its main columns."""
    fields = ("nome", "email", "idade", "cidade", "local", "objetivo_profissional")
    applicants_df = Dataset(spark, data_dir).read(APPLICANTS)
    table = prepare.publish_applicants(
        applicants_df, scratch_folder(spark, "applicants"), fields
    )
    return table.read().select(
        APPLICANT_CODE, *fields, flat.CV_COLUMN, flat.HISTORY_COLUMN
    )


def flatten_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the flattened job table and return its main columns."""
    _, title_field, *description_fields = JOB.text_members
    fields = (title_field, "cliente", *description_fields, *JOB.categories)
    vacancies_df = Dataset(spark, data_dir).read(VACANCIES)
    table = prepare.publish_jobs(vacancies_df, scratch_folder(spark, "jobs"), fields)
    return table.read().select(JOB_CODE, *fields)


def flatten_candidacies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return one row per candidacy, with all candidacy fields."""
    prospects_df = Dataset(spark, data_dir).prospects()
    return prepare.publish_candidacies(
        prospects_df, scratch_folder(spark, "candidacies")
    ).read()


def join_candidacies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each candidacy to its applicant and job, flagging unmatched join keys."""
    exports = Dataset(spark, data_dir).exports()
    joined_df = pairs.join_applicants_and_jobs(
        reusable(
            flat.flatten_candidacies(
                exports.prospects, flat.get_source_field_names("nome")
            )
        ),
        flat.flatten_applicants(
            exports.applicants, flat.get_source_field_names("nome")
        ),
        flat.flatten_jobs(
            exports.vacancies, flat.get_source_field_names("titulo_vaga")
        ),
    )
    return joined_df.select(
        JOB_CODE,
        "list_position",
        APPLICANT_CODE,
        STATUS,
        "nome_prospect",
        LISTING_TITLE,
        flat.LISTING_MODALITY,
        "applicant_found",
        "job_found",
        "nome_applicant",
        "titulo_vaga",
    )


def status_filter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the candidacies each status excludes from training or labels as hired or not hired."""
    dataset = Dataset(spark, data_dir)
    return pairs.summarize_statuses(
        flat.flatten_candidacies(dataset.prospects()), dataset.words
    )


def prepare_training_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the preparation job and return the labelled pairs it wrote."""
    dataset = Dataset(spark, data_dir)
    output_dir = scratch_folder(spark, "prepare")
    prepare.prepare_pairs(dataset.exports(), dataset.words, output_dir)
    return prepare.read_prepared_pairs(spark, output_dir)


def refresh_training_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a pair table from each key's first entry, merge later entries, and return the changes.

    Every pair stored before or after the merge is marked 'inserted', 'updated', 'deleted' or 'kept'.
    """
    dataset = Dataset(spark, data_dir)
    table = PairTable(spark, scratch_folder(spark, "refresh"))
    initial_exports, revisions = dataset.exports().first_and_later()
    table.apply(initial_exports, dataset.words)
    return table.with_unchanged(table.apply(revisions, dataset.words))


def pair_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's candidacy, applicant and job fields, excluding PII and administrative ones."""
    return pairs.build_pair_details(Dataset(spark, data_dir).exports())


def pair_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pair table as CSV and read it back."""
    output_dir = scratch_folder(spark, "pairs")
    write_pair_csv(Dataset(spark, data_dir).read(TRAINING_PAIRS), output_dir)
    return read_pair_csv(spark, output_dir, id_type="bigint")


def pair_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and the non-null and empty counts of each pair table column.

    Also prints a preview of five pairs to stderr.
    """
    pairs_df = Dataset(spark, data_dir).read(TRAINING_PAIRS)
    print(
        pairs.preview_pairs(pairs_df)
        .toPandas()
        .to_string(index=False, max_colwidth=40),
        file=sys.stderr,
    )
    return pairs.profile_columns(pairs_df)
