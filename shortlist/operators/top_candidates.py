"""Find the exact top-N applicants for every job without scoring all pairs.

A pair's logit has an applicant part and a job part, which interact only through the number of
shared skills. Each pair is therefore assigned to one *bucket* (``_SHELF``), keyed by its first
shared skill and shared skill count. Within a bucket, an applicant has the same *partial logit*
(``merit``) for every job: their own logit plus the skill overlap term.

1. Among applicants with identical parts, only the first N by code are candidates. Each hire in
   such a group adds the group's next applicant as a replacement for that job only.
2. The top applicants of each bucket (its *leaders*) are scored for each job. The job's Nth best
   score is its cutoff (``bar``), which gives a lower bound (``floor``) on the partial logit of its
   true top N.
3. Each job is joined only to the candidates in its buckets that meet its lower bound.
4. A job whose lower bound falls in a large tie, e.g. when all its probabilities round to 0, would
   match every tied candidate. Instead, it scans candidates in code order, in batches of increasing
   size. Ties are broken by the lower code, so each batch only needs to supply candidates that
   strictly beat the current cutoff.

Pruning never drops a true top-N candidate, so a loose bound affects run time but not the result.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shortlist.domain import APPLICANT_CODE, PAIR_KEY_COLUMNS, JOB_CODE, RANK_DECIMALS
from shortlist.functions.measures import descending_score_key, sigmoid
from shortlist.model import Model
from shortlist.operators.joins import (
    broadcast_if_small,
    lookup_join,
    force_shuffle_join,
)
from shortlist.operators.ordered import top_n_per_group, with_rank
from shortlist.operators.scoring import pair_logit
from shortlist.session import materialize

_SHELF = ["first_shared", "shared"]
_NO_SKILL = -1
_MAX_BANDS = 64
_PAIRS_PER_TASK = 1_000_000
_STRETCH_GROWTH = 8

# Minimum offsets from a rounded probability needed to tie with it and to beat it, in rounding
# steps and with a margin for floating-point error.
_TYING, _BEATING = -0.51, 0.49
# A tie is large if it spans this logit range, or this many distinct applicant parts in the top N.
_WIDE_LOGITS, _WIDE_PARTS = 1e-4, 3


def find_top_candidates(
    applicants: DataFrame,
    jobs: DataFrame,
    hires: DataFrame,
    model: Model,
    count: int = 10,
) -> DataFrame:
    """Return each job's top ``count`` applicants not already hired for it, using precomputed parts."""
    jobs = materialize(jobs)
    hires = materialize(hires)
    hired = (
        hires.select(APPLICANT_CODE).distinct().withColumn("ever_hired", F.lit(True))
    )
    flagged = applicants.join(hired, APPLICANT_CODE, "left")
    ranked_applicants = materialize(
        with_rank(flagged, ["applicant_part"], [APPLICANT_CODE], "copy")
    )
    candidates = ranked_applicants.filter(F.col("copy") <= count).drop("copy")

    bounded_jobs = materialize(
        _with_lower_bounds(jobs, candidates, hires, model, count)
    )
    scored = _score_replacement_candidates(
        ranked_applicants, jobs, hires, model, count
    ).union(_search(bounded_jobs.filter("NOT tied"), candidates, model))
    if not (tied_jobs := bounded_jobs.filter("tied")).isEmpty():
        scored = scored.union(
            _search_in_code_order(tied_jobs, candidates, hires, model, count)
        )
    return _select_top_eligible(scored, hires, count).select(
        JOB_CODE, "rank", APPLICANT_CODE, "probability"
    )


def _score_replacement_candidates(
    ranked_applicants: DataFrame,
    jobs: DataFrame,
    hires: DataFrame,
    model: Model,
    count: int,
) -> DataFrame:
    """For each hire, score one more applicant with the same part, beyond the first ``count``."""
    replacement_rank = F.explode(
        F.sequence(F.lit(count + 1), count + F.col("count"))
    ).alias("copy")
    hire_counts = (
        hires.join(ranked_applicants, APPLICANT_CODE)
        .groupBy(JOB_CODE, "applicant_part")
        .count()
    )
    replacement_pool = ranked_applicants.filter(F.col("copy") > count)
    replacements = lookup_join(
        hire_counts.select("*", replacement_rank),
        replacement_pool,
        "applicant_part",
        "copy",
        how="inner",
    )
    return _score_pairs(replacements.join(jobs, JOB_CODE), model)


def _with_lower_bounds(
    jobs: DataFrame, candidates: DataFrame, hires: DataFrame, model: Model, count: int
) -> DataFrame:
    """Add each job's partial logit lower bound (``floor``) and a large-tie flag (``tied``)."""
    # Rank never-hired applicants separately so that every job has eligible leaders.
    order_by = [-F.col("merit"), APPLICANT_CODE]
    leaders = top_n_per_group(
        _bucket_applicants(candidates, model), [*_SHELF, "ever_hired"], order_by, count
    )
    leaders = broadcast_if_small(
        materialize(leaders), 2 * count * _count_buckets(model)
    )
    # Set the partition count explicitly, or Spark would size tasks for the unexploded job rows.
    jobs = jobs.repartition(_get_shuffle_partitions(jobs), JOB_CODE)
    cutoffs = materialize(
        _compute_score_cutoffs(
            _rank_bucket_leaders(jobs, leaders, hires, model, count), count
        )
    )
    jobs_with_cutoffs = jobs.join(force_shuffle_join(cutoffs), JOB_CODE, "left")
    lower_bound = _partial_logit_at_cutoff(_TYING, model)
    is_small_tie = (
        _partial_logit_at_cutoff(_BEATING, model) < lower_bound + _WIDE_LOGITS
    ) & (F.col("parts") < _WIDE_PARTS)
    return jobs_with_cutoffs.select(
        *jobs.columns, lower_bound.alias("floor"), (~is_small_tie).alias("tied")
    )


def _rank_bucket_leaders(
    jobs: DataFrame, leaders: DataFrame, hires: DataFrame, model: Model, count: int
) -> DataFrame:
    """Return each job's top eligible leaders. A leader of several buckets repeats at the same rank.

    If ``jobs`` is partitioned by code, its many pairs are ranked without a shuffle. To allow this,
    each job carries an array of the leaders it has hired, bounded in size by the bucket count.
    """
    hired_leaders = hires.join(leaders, APPLICANT_CODE, "left_semi")
    hired_by_job = hired_leaders.groupBy(JOB_CODE).agg(
        F.collect_list(APPLICANT_CODE).alias("taken")
    )
    job_buckets = _explode_skill_buckets(
        jobs.join(force_shuffle_join(hired_by_job), JOB_CODE, "left"), "job_part"
    )
    leader_pairs = job_buckets.join(leaders, _SHELF)
    is_hired = F.array_contains("taken", F.col(APPLICANT_CODE)).eqNullSafe(True)
    rank_window = Window.partitionBy(JOB_CODE).orderBy(
        descending_score_key("probability"), APPLICANT_CODE
    )
    scored = _score_pairs(leader_pairs.filter(~is_hired), model)
    return scored.withColumn("rank", F.dense_rank().over(rank_window)).filter(
        F.col("rank") <= count
    )


def _compute_score_cutoffs(top_candidates: DataFrame, count: int) -> DataFrame:
    """Return each job's rounded score at rank ``count``, if any, and how many parts share it."""
    score_groups = top_candidates.groupBy(
        JOB_CODE, (-descending_score_key("probability")).alias("bar")
    ).agg(F.max("rank").alias("rank"), F.size(F.collect_set("part")).alias("parts"))
    return score_groups.filter(F.col("rank") == count).drop("rank")


def _partial_logit_at_cutoff(rounding_steps: float, model: Model) -> Column:
    """Return the partial logit needed to reach a job's cutoff, offset by ``rounding_steps``."""
    target_probability = F.col("bar") + rounding_steps * 10**-RANK_DECIMALS
    partial_logit = (
        F.log(target_probability / (1 - target_probability))
        - F.col("job_part.logit")
        - model.intercept
    )
    return (
        F.when(target_probability >= 1, math.inf)
        .when(target_probability > 0, partial_logit)
        .otherwise(-math.inf)
    )


def _search_in_code_order(
    jobs: DataFrame, candidates: DataFrame, hires: DataFrame, model: Model, count: int
) -> DataFrame:
    """Search candidates in batches by code, tightening each job's lower bound after every batch."""
    ordered_candidates = materialize(
        with_rank(candidates, [], [APPLICANT_CODE], "place")
    )
    total = ordered_candidates.count()
    processed = 2 * count
    scored = _search(
        jobs, ordered_candidates.filter(F.col("place") <= processed), model
    )
    while processed < total:
        top_candidates = materialize(_select_top_eligible(scored, hires, count))
        jobs_with_cutoffs = jobs.join(
            _compute_score_cutoffs(top_candidates, count), JOB_CODE, "left"
        )
        bounded_jobs = jobs_with_cutoffs.withColumn(
            "floor", F.greatest("floor", _partial_logit_at_cutoff(_BEATING, model))
        )
        batch = ordered_candidates.filter(
            F.col("place").between(processed + 1, processed * _STRETCH_GROWTH)
        )
        scored = top_candidates.drop("rank").unionByName(
            _search(materialize(bounded_jobs), batch, model)
        )
        processed *= _STRETCH_GROWTH
    return scored


def _search(bounded_jobs: DataFrame, candidates: DataFrame, model: Model) -> DataFrame:
    job_buckets = _explode_skill_buckets(bounded_jobs, "job_part")
    applicant_buckets = _bucket_applicants(candidates, model)
    qualifying_pairs = _in_reach(
        job_buckets, applicant_buckets, _count_buckets(model)
    ).filter("merit >= floor")
    return _score_pairs(qualifying_pairs.filter(_is_canonical_bucket()), model)


def _in_reach(wanted: DataFrame, shelved: DataFrame, shelves: int) -> DataFrame:
    """Join bucketed jobs (``wanted``) to bucketed applicants (``shelved``) that may meet their bound.

    Each of the ``shelves`` buckets is split into rank bands that double in size. A job joins only
    the bands whose maximum partial logit meets its lower bound, so it matches at most twice the
    applicants it needs. The join is salted to spread a band's jobs over as many tasks as their
    pairs could fill.
    """
    bucket_stats = wanted.groupBy(*_SHELF).agg(
        F.min("floor").alias("lowest"), F.count("*").alias("jobs")
    )
    candidates = shelved.join(broadcast_if_small(bucket_stats, shelves), _SHELF).filter(
        "merit >= lowest"
    )
    ranked = with_rank(candidates, _SHELF, [-F.col("merit"), APPLICANT_CODE])
    band = F.floor(F.log2("rank"))
    max_tasks = _get_shuffle_partitions(wanted)
    num_tasks = F.ceil(F.col("jobs") * F.pow(2, band) / _PAIRS_PER_TASK)
    banded = ranked.withColumns(
        {"band": band, "salts": F.least(num_tasks, "jobs", F.lit(max_tasks))}
    )
    banded = materialize(banded.drop("rank", "lowest", "jobs"))

    bands = banded.groupBy(*_SHELF, "band", "salts").agg(
        F.max("merit").alias("best_merit")
    )
    job_bands = wanted.join(
        broadcast_if_small(bands, shelves * _MAX_BANDS), _SHELF
    ).filter("best_merit >= floor")
    salted_jobs = job_bands.withColumn(
        "salt", F.pmod(F.xxhash64(JOB_CODE), F.col("salts"))
    )
    replicated_applicants = banded.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
    )
    return salted_jobs.drop("salts").join(
        replicated_applicants, [*_SHELF, "band", "salt"]
    )


def _bucket_applicants(applicants: DataFrame, model: Model) -> DataFrame:
    partial_logit = F.col("applicant_part.logit") + model.overlap_coefficient * F.col(
        "shared"
    )
    return _explode_skill_buckets(applicants, "applicant_part").withColumn(
        "merit", partial_logit
    )


def _explode_skill_buckets(rows: DataFrame, part_col: str) -> DataFrame:
    """Explode each row into one per bucket that any of its pairs could be assigned to."""
    buckets_sql = f"""
        flatten(transform({part_col}.skills, (skill, earlier) ->
            transform(sequence(1, size({part_col}.skills) - earlier), shared ->
                named_struct('first_shared', skill, 'shared', shared))))
        || array(named_struct('first_shared', {_NO_SKILL}, 'shared', 0))
    """
    return rows.selectExpr("*", f"inline({buckets_sql})")


def _count_buckets(model: Model) -> int:
    return math.comb(len(model.space.skills) + 1, 2) + 1


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _is_canonical_bucket() -> Column:
    shared_skills = F.array_intersect("applicant_part.skills", "job_part.skills")
    first_shared = F.coalesce(F.array_min(shared_skills), F.lit(_NO_SKILL))
    return (F.size(shared_skills) == F.col("shared")) & (
        first_shared == F.col("first_shared")
    )


def _score_pairs(pairs: DataFrame, model: Model) -> DataFrame:
    part_hash = F.xxhash64("applicant_part").alias("part")
    return pairs.select(
        *PAIR_KEY_COLUMNS, sigmoid(pair_logit(model)).alias("probability"), part_hash
    )


def _select_top_eligible(scored: DataFrame, hires: DataFrame, count: int) -> DataFrame:
    eligible = scored.join(hires, list(PAIR_KEY_COLUMNS), "left_anti")
    return top_n_per_group(
        eligible,
        [JOB_CODE],
        [descending_score_key("probability"), APPLICANT_CODE],
        count,
    )
