"""Convert historical candidacies into the equivalent request and feedback traffic."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortlist.domain import (
    APPLICANT,
    PAIR_KEY_COLUMNS,
    JOB,
    JOB_CODE,
    LISTING_TITLE,
    PairSide,
    WordLists,
)
from shortlist.functions.text import join_texts, or_blank
from shortlist.model import Model
from shortlist.operators import exports as flat
from shortlist.operators import pairs, scoring
from shortlist.operators.exports import Exports
from shortlist.operators.joins import lookup_join, force_shuffle_join
from shortlist.operators.ordered import with_rank
from shortlist.session import materialize, repartition_small_input

# Candidacy key that stays stable when the job's prospect list changes.
_CANDIDACY_IDENTITY_KEY = [*PAIR_KEY_COLUMNS, "repeat"]


def get_historical_candidacies(exports: Exports, word_lists: WordLists) -> DataFrame:
    """Return each candidacy with its outcome and its occurrence number (``repeat``) in its pair."""
    candidacies = flat.flatten_candidacies(exports.prospects).select(
        *PAIR_KEY_COLUMNS,
        "list_position",
        (pairs.classify_status(word_lists) == pairs.HIRED).alias("was_hired"),
    )
    return materialize(
        with_rank(candidacies, PAIR_KEY_COLUMNS, ["list_position"], "repeat")
    )


def assign_request_ids(
    candidacies: DataFrame,
    assigned_ids: DataFrame | None,
    start: datetime,
    first_id: int,
) -> DataFrame:
    """Assign a ``request_id`` and ``ts`` to each new candidacy, ordered by job and list position.

    Timestamps are one microsecond apart, so the feedback for a duplicate candidacy still matches
    its own prediction.
    """
    if assigned_ids is not None:
        candidacies = lookup_join(
            candidacies,
            force_shuffle_join(assigned_ids),
            *_CANDIDACY_IDENTITY_KEY,
            how="left_anti",
        )
    return with_rank(candidacies, [], [JOB_CODE, "list_position"]).select(
        *_CANDIDACY_IDENTITY_KEY,
        (F.col("rank") + (first_id - 1)).alias("request_id"),
        F.timestamp_micros(F.unix_micros(F.lit(start)) + F.col("rank") - 1).alias("ts"),
    )


def build_historical_traffic(
    candidacies: DataFrame, assigned_ids: DataFrame, exports: Exports, model: Model
) -> DataFrame:
    """Build a single-applicant request per candidacy, with payloads, partial logits and outcome.

    ``applicant_found`` and ``job_found`` are false where a record is missing or empty.
    """
    requests = lookup_join(
        candidacies, force_shuffle_join(assigned_ids), *_CANDIDACY_IDENTITY_KEY
    )
    requests = requests.withColumn("applicant_index", F.lit(0))
    applicants = _build_payloads_and_parts(
        exports.applicants, APPLICANT, _applicant_payload_fields(), model
    )
    jobs = _build_payloads_and_parts(
        exports.vacancies, JOB, _job_payload_fields(), model
    )
    return pairs.join_applicants_and_jobs(materialize(requests), applicants, jobs)


def to_requests(traffic: DataFrame) -> DataFrame:
    """Convert the traffic to the request schema."""
    body = F.format_string(
        '{"job":%s,"applicants":[%s]}', JOB.payload, APPLICANT.payload
    )
    return traffic.select("request_id", "ts", body.alias("body_json"))


def to_feedback(traffic: DataFrame) -> DataFrame:
    """Return one feedback event per request, with the same timestamp as its prediction."""
    return traffic.selectExpr(
        "request_id AS feedback_id", "ts AS feedback_ts", *PAIR_KEY_COLUMNS, "was_hired"
    )


def _applicant_payload_fields() -> dict[str, Column]:
    basic_fields = flat.get_source_field_names(
        "objetivo_profissional", *APPLICANT.categories
    )
    return (
        flat.extract_section_fields(["infos_basicas"], basic_fields)
        | flat.extract_career_texts()
    )


def _job_payload_fields() -> dict[str, Column]:
    title_fields = {LISTING_TITLE: "titulo_vaga", "titulo_vaga": "titulo_vaga"}
    profile_fields = [
        name
        for name in (*JOB.text_members, *JOB.categories)
        if name not in title_fields
    ]
    return {
        **flat.extract_section_fields(["informacoes_basicas"], title_fields),
        **flat.extract_section_fields(
            ["perfil_vaga"], flat.get_source_field_names(*profile_fields)
        ),
    }


def _build_payloads_and_parts(
    entries: DataFrame, side: PairSide, payload_fields: dict[str, Column], model: Model
) -> DataFrame:
    """Build the JSON payload and partial logit for each non-empty applicant or job record."""
    values = {name: or_blank(value) for name, value in payload_fields.items()}
    records = flat.current(
        entries, side.code, {**values, "filled": F.size("record") > 0}
    )
    non_empty = repartition_small_input(records.filter("filled"))
    return scoring.with_part(
        non_empty, model, side, join_texts(side.text_members)
    ).select(
        side.code,
        F.to_json(F.struct(*side.members)).alias(side.payload),
        scoring.part_column(side),
    )
