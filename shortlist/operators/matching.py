"""Match exported applicants and jobs using a saved model."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortlist.domain import (
    APPLICANT,
    APPLICANT_CODE,
    PAIR_KEY_COLUMNS,
    HIRE_THRESHOLD,
    JOB,
    JOB_CODE,
    STATUS,
    PairSide,
    WordLists,
)
from shortlist.functions.measures import descending_score_key, predicts_hire, sigmoid
from shortlist.functions.text import (
    collapse_whitespace,
    join_texts,
    or_blank,
    skill_positions,
)
from shortlist.model import OVERLAP_FEATURE, Model
from shortlist.operators import pairs, scoring
from shortlist.operators.exports import (
    CANDIDACY_KEY,
    Exports,
    Fields,
    get_current_codes,
    flatten_candidacies,
)
from shortlist.operators.joins import broadcast_if_small
from shortlist.operators.ordered import with_rank
from shortlist.session import (
    materialize,
    create_indexed_df,
    reusable,
    repartition_small_input,
)


def compute_applicant_parts(
    exports: Exports, model: Model, extra_fields: Fields | None = None
) -> DataFrame:
    """Return each applicant's code, extra fields and partial logit.

    Each entry is scored in the task that parses it, so the partial logit is shuffled instead of the
    texts.
    """

    def score_profiles(profiles: DataFrame) -> DataFrame:
        scored = scoring.with_part(profiles, model, APPLICANT, APPLICANT.text)
        return scored.drop(APPLICANT.text, *APPLICANT.categories)

    return pairs.build_applicant_profiles(exports, extra_fields, score_profiles)


def compute_job_parts(exports: Exports, model: Model) -> DataFrame:
    """Return each vacancy's code and partial logit."""
    return _compute_parts(
        pairs.build_job_profiles(exports), model, JOB, source=exports.vacancies
    )


def hires(exports: Exports, word_lists: WordLists) -> DataFrame:
    """Return the distinct job-applicant pairs that have a hired status."""
    candidacies = flatten_candidacies(exports.prospects)
    return (
        candidacies.filter(pairs.classify_status(word_lists) == pairs.HIRED)
        .select(*PAIR_KEY_COLUMNS)
        .distinct()
    )


def find_most_applied_job(exports: Exports) -> str | None:
    """Return the code of the vacancy with the most candidacies, or None if there are no vacancies.

    Ties are broken by the smallest code.
    """
    vacancies = get_current_codes(exports.vacancies, JOB_CODE)
    counts = flatten_candidacies(exports.prospects).groupBy(JOB_CODE).count()
    top_job = (
        vacancies.join(counts, JOB_CODE, "left")
        .orderBy(F.desc("count"), JOB_CODE)
        .first()
    )
    return top_job and top_job[JOB_CODE]


def rank_candidacies(exports: Exports, model: Model) -> DataFrame:
    """Rank each vacancy's known applicants by descending probability, deduplicating candidacies."""
    candidacies = reusable(
        flatten_candidacies(exports.prospects).select(*PAIR_KEY_COLUMNS).distinct()
    )
    partial_logits = {
        APPLICANT_CODE: compute_applicant_parts(exports, model),
        JOB_CODE: compute_job_parts(exports, model),
    }
    scored = pairs.join_export_tables(
        candidacies, partial_logits, PAIR_KEY_COLUMNS, how="inner"
    ).select(
        *PAIR_KEY_COLUMNS,
        sigmoid(scoring.pair_logit(model)).alias("probability"),
        scoring.count_shared_skills().alias(OVERLAP_FEATURE),
    )
    return _rank_by_probability(scored, JOB_CODE).withColumn(
        "rank", F.col("rank").cast("int")
    )


def rank_pool(
    exports: Exports, model: Model, word_lists: WordLists, job_code: str | None
) -> DataFrame:
    """Rank all applicants for a vacancy, except those hired for it. An unknown job has no rows."""
    job_exports = _filter_exports_by_job(exports, job_code)
    return _rank_pool(
        job_exports, model, word_lists, job_code, compute_job_parts(job_exports, model)
    )


def rank_pool_for_description(
    exports: Exports, model: Model, word_lists: WordLists, job: Mapping[str, str]
) -> DataFrame:
    """Rank the applicant pool for a job given as request fields; it need not be in the exports."""
    if missing_fields := [
        name for name in JOB.members if not isinstance(job.get(name), str)
    ]:
        raise ValueError(f"The job description lacks text for {missing_fields}")
    job_table = pa.table({name: [job[name]] for name in JOB.members})
    profile = exports.vacancies.sparkSession.createDataFrame(job_table).withColumn(
        JOB.text, collapse_whitespace(join_texts(JOB.text_members))
    )
    job_code = job[JOB_CODE]
    return _rank_pool(
        _filter_exports_by_job(exports, job_code),
        model,
        word_lists,
        job_code,
        _compute_parts(profile, model, JOB),
    )


def compute_selection_rates(
    exports: Exports,
    model: Model,
    word_lists: WordLists,
    attributes: Sequence[str] = ("sexo", "pcd"),
    threshold: float = HIRE_THRESHOLD,
) -> DataFrame:
    """Compute the selection rate for each value of attributes that are not model features.

    ``recall`` is the share of hired candidates that the model selects. ``impact_ratio`` divides a
    group's rate by the attribute's highest rate; applicants without a value are excluded from it.
    """
    hired = F.bool_or(pairs.classify_status(word_lists) == pairs.HIRED).alias("hired")
    candidacies = reusable(
        flatten_candidacies(exports.prospects).groupBy(*PAIR_KEY_COLUMNS).agg(hired)
    )
    attribute_fields = {
        f"attribute{index}": name for index, name in enumerate(attributes)
    }
    applicants = compute_applicant_parts(exports, model, attribute_fields)
    partial_logits = {
        APPLICANT_CODE: applicants,
        JOB_CODE: compute_job_parts(exports, model),
    }
    values = F.array(
        *[or_blank(F.col(column).cast("string")) for column in attribute_fields]
    )
    groups = F.explode(F.map_from_arrays(F.lit(list(attributes)), values))
    group_stats = materialize(
        pairs.join_export_tables(
            candidacies, partial_logits, PAIR_KEY_COLUMNS, how="inner"
        )
        .withColumn("probability", sigmoid(scoring.pair_logit(model)))
        .withColumn("selected", predicts_hire("probability", threshold))
        .select("selected", "hired", groups.alias("attribute", "group_value"))
        .groupBy("attribute", "group_value")
        .agg(
            F.count("*").alias("pairs"),
            F.count_if("selected").alias("selected"),
            F.count_if("hired").alias("hired"),
            F.expr("count_if(selected) / count(*)").alias("selection_rate"),
            F.expr("try_divide(count_if(selected AND hired), count_if(hired))").alias(
                "recall"
            ),
        )
    )
    known_group_rate = F.when(F.col("group_value") != "", F.col("selection_rate"))
    max_rates = group_stats.groupBy("attribute").agg(
        F.max(known_group_rate).alias("highest")
    )
    joined = group_stats.join(
        broadcast_if_small(max_rates, len(attributes)), "attribute"
    )
    return joined.withColumn(
        "impact_ratio", F.try_divide(known_group_rate, "highest")
    ).drop("highest")


def compute_skill_supply_demand(exports: Exports, word_lists: WordLists) -> DataFrame:
    """Count applicants, jobs, matched candidacies and hires per skill, and add the hire rate."""

    def extract_skills(profiles: DataFrame, side: PairSide) -> DataFrame:
        positions = skill_positions(F.lower(side.text), word_lists.skills)
        return materialize(profiles.select(side.code, positions.alias(f"{side.name}s")))

    applicants = extract_skills(pairs.build_applicant_profiles(exports), APPLICANT)
    jobs = extract_skills(pairs.build_job_profiles(exports), JOB)
    candidacies = flatten_candidacies(exports.prospects).select(
        *PAIR_KEY_COLUMNS, "list_position", STATUS
    )
    eligible_candidacies = reusable(
        candidacies.filter(pairs.classify_status(word_lists) != pairs.EXCLUDED)
    )
    skill_lookups = {APPLICANT_CODE: applicants, JOB_CODE: jobs}
    matches = pairs.join_export_tables(
        eligible_candidacies, skill_lookups, CANDIDACY_KEY
    )
    mentions = (
        matches.select(
            F.explode(F.array_intersect("applicants", "jobs")),
            pairs.classify_status(word_lists),
        )
        .union(applicants.select(F.explode("applicants"), F.lit(APPLICANT.name)))
        .union(jobs.select(F.explode("jobs"), F.lit(JOB.name)))
        .toDF("position", "source")
    )
    counts = mentions.groupBy("position").agg(
        F.count_if(mentions.source == APPLICANT.name).alias("applicants"),
        F.count_if(mentions.source == JOB.name).alias("jobs"),
        F.count_if(mentions.source.isin(pairs.HIRED, pairs.NOT_HIRED)).alias("matched"),
        F.count_if(mentions.source == pairs.HIRED).alias("hired"),
    )
    skills = create_indexed_df(
        counts.sparkSession, word_lists.skills, "position", "skill"
    )
    per_skill = skills.join(counts, "position", "left").drop("position").fillna(0)
    return per_skill.withColumn("hire_rate", F.try_divide("hired", "matched"))


def _filter_exports_by_job(exports: Exports, job_code: str | None) -> Exports:
    matches_job = F.col(JOB_CODE) == F.lit(job_code)
    return Exports(
        exports.applicants,
        exports.vacancies.filter(matches_job),
        exports.prospects.filter(matches_job),
    )


def _rank_pool(
    chosen: Exports,
    model: Model,
    word_lists: WordLists,
    job_code: str | None,
    job: DataFrame,
) -> DataFrame:
    job_logit_column = scoring.part_column(JOB)
    pool = (
        compute_applicant_parts(chosen, model)
        .join(hires(chosen, word_lists), APPLICANT_CODE, "left_anti")
        .withColumn(
            job_logit_column, materialize(job.select(job_logit_column)).scalar()
        )
        .filter(F.col(job_logit_column).isNotNull())
    )
    scored = pool.select(
        F.lit(job_code).cast("string").alias(JOB_CODE),
        APPLICANT_CODE,
        sigmoid(scoring.pair_logit(model)).alias("probability"),
    )
    return _rank_by_probability(scored)


def _compute_parts(
    profiles: DataFrame, model: Model, side: PairSide, source: DataFrame | None = None
) -> DataFrame:
    scored = scoring.with_part(
        repartition_small_input(profiles, source), model, side, side.text
    )
    return scored.select(side.code, scoring.part_column(side))


def _rank_by_probability(scored: DataFrame, *group_by: str) -> DataFrame:
    return with_rank(
        scored, group_by, [descending_score_key("probability"), APPLICANT_CODE]
    )
