"""Requests are logged and ranked exactly once, and feedback updates the correct prediction."""

import json

import pytest

from shortlist.domain import APPLICANT, JOB
from shortlist.operators import feedback
from shortlist.operators.exports import Exports
from shortlist.period import Period
from shortlist.plans.backfill import Backfill
from shortlist.plans.outcomes import FeedbackApplier
from shortlist.plans.rank import RequestRanker, log_requests, validate_requests
from shortlist.queries import exports_sql, scoring, scoring_sql
from shortlist.sources.inputs import (
    APPLICANTS,
    FEEDBACK,
    PREDICTIONS,
    REQUESTS,
    VACANCIES,
)
from shortlist.sources.prediction_log import PredictionLog
from shortlist.sources.table import Table
from tests.helpers import (
    assert_same_rows,
    at,
    create_df,
    interrupted_at,
    collect_dicts,
    collect_rows,
    run_sql,
)
from tests.traffic import call, members, prediction, request


@pytest.fixture
def log(spark, tmp_path):
    return PredictionLog(spark, str(tmp_path / "log"))


@pytest.fixture
def requests(spark):
    valid = request(1, "Dados", 'gestão "python"\n', "DADOS")
    return create_df(
        spark, REQUESTS.schema, [valid, valid, request(2, "ok", 7), request(3)]
    )


def test_requests_are_logged_once_with_input_features(
    spark, model, log, requests, tmp_path
):
    existing_rows = [prediction(41, at(-5))]
    log.start_from(create_df(spark, PREDICTIONS.schema, existing_rows))
    ranker = RequestRanker(spark, model, log, str(tmp_path))
    ranker.process(requests)
    ranker.process(requests)

    old_row, *new_rows = collect_rows(PREDICTIONS.read(spark, log.predictions.path))
    assert [old_row] == existing_rows
    assert [row[:4] for row in new_rows] == [
        (42 + index, at(0), "J", f"A{index}") for index in range(3)
    ]
    *_, outcome, applicant_json, job_json = new_rows[1]
    assert outcome is None
    assert json.loads(applicant_json) == members(
        APPLICANT, "A1", cv_completo='gestão "python"\n'
    )
    assert json.loads(job_json).keys() == set(JOB.members)

    ranks = dict(collect_rows(ranker.rankings.read().select("applicant_index", "rank")))
    assert sorted(ranks.values()) == [1, 2, 3]
    assert ranks[2] == ranks[0] + 1
    assert collect_rows(ranker.rejected.read()) == [
        (*request(2, "ok", 7), "bad_applicant")
    ]


def test_rankings_match_log_when_failed_run_is_retried_with_different_model(
    spark, awkward, log, requests, tmp_path
):
    with interrupted_at("rankings"):
        RequestRanker(spark, awkward.model("1.0"), log, str(tmp_path)).process(requests)
    ranker = RequestRanker(spark, awkward.model("2.0"), log, str(tmp_path))
    ranker.process(requests)

    assert collect_rows(log.read().groupBy("model_version").count()) == [("1.0", 3)]
    assert_same_rows(
        ranker.rankings.read().select("applicant_index", "probability"),
        log.read().select("applicant_index", "predicted_probability"),
    )


def test_valid_requests_are_stored_with_typed_schema(spark, requests, tmp_path):
    validate_requests(requests, str(tmp_path))
    valid = Table(spark, str(tmp_path / "valid")).read()
    assert collect_rows(
        valid.select("request_id", "job.codigo_vaga", "applicants.local")
    ) == [
        (1, "J", ["", "", ""]),
        (3, "J", []),
    ]
    assert Table(spark, str(tmp_path / "rejected")).read().count() == 1


def test_appended_ids_do_not_collide_with_sparse_existing_ids(
    spark, awkward, awkward_dir
):
    appended = scoring.prediction_log_append(spark, awkward_dir)
    ids = collect_rows(
        appended.select("id").union(awkward.read(PREDICTIONS).select("id"))
    )
    assert len(ids) == len(set(ids))
    expected = run_sql(scoring_sql.RANK_REQUESTS, awkward_dir).drop_columns("rank")
    renamed = appended.withColumnRenamed("predicted_probability", "probability")
    assert_same_rows(renamed.select(expected.column_names), expected)


def test_feedback_matches_latest_prediction_as_of_its_timestamp(spark):
    predictions = [prediction(9, at(1)), prediction(3, at(4)), prediction(2, at(4))]
    calls = [
        call(1, at(1, -1), True),
        call(3, at(2), True),
        call(2, at(3), False),
        call(4, at(4), True),
        call(5, at(4), None),
    ]
    joined = feedback.with_target_predictions(
        create_df(spark, FEEDBACK.schema, calls * 2),
        create_df(spark, PREDICTIONS.schema, predictions),
    )
    assert collect_rows(feedback.classify_feedback(joined)) == [
        (1, "orphan", None),
        (2, "applied", 9),
        (3, "superseded", 9),
        (4, "applied", 3),
        (5, "invalid", None),
    ]


def test_feedback_is_applied_atomically_and_updates_only_outcomes(spark, log, tmp_path):
    predictions = [
        prediction(1, at(0), 0.5, False),
        prediction(2, at(1), 0.5, True, "B"),
    ]
    log.start_from(create_df(spark, PREDICTIONS.schema, predictions))
    before = collect_rows(log.read())
    weeks_later = at(40_000)
    calls = create_df(
        spark, FEEDBACK.schema, [call(7, weeks_later, True), call(8, at(1), True, "C")]
    )
    applier = FeedbackApplier(spark, log, str(tmp_path))

    with interrupted_at("calls"):
        applier.process(calls)
    assert collect_rows(log.read()) == before

    applier.process(calls)
    applier.process(calls)
    updated = (*before[0][:5], True, *before[0][6:-1], 7)
    assert collect_rows(log.read()) == [updated, before[1]]
    assert collect_rows(log.read(Period(at(0), at(1)))) == [updated]
    assert log.calls.read().count() == 1
    assert collect_rows(applier.rejected.read()) == [
        (*call(8, at(1), True, "C"), "orphan")
    ]


def test_replayed_orphan_is_removed_from_rejects_once_prediction_is_logged(
    spark, model, log, tmp_path
):
    log.start_from(create_df(spark, PREDICTIONS.schema, []))
    applier = FeedbackApplier(spark, log, str(tmp_path))
    calls = [call(1, at(1), True, "A0"), call(2, at(1), True, "B")]
    applier.process(create_df(spark, FEEDBACK.schema, calls))
    log_requests(create_df(spark, REQUESTS.schema, [request(1, "cv")]), model, log)
    applier.process(FEEDBACK.read(spark, applier.rejected.path))
    assert collect_rows(log.read().select("feedback_id")) == [(1,)]
    assert collect_rows(applier.rejected.read()) == [(*calls[1], "orphan")]


def test_log_ids_are_unique_without_checkpoint(
    spark, model, log, monkeypatch, tmp_path
):
    batches = [
        [request(n, *"x" * (n % 4)) for n in range(start, start + 9)]
        for start in (0, 5)
    ]
    monkeypatch.setattr(type(spark.range(0)), "checkpoint", None)
    for batch in batches:
        ranker = RequestRanker(spark, model, log, str(tmp_path))
        ranker.process(create_df(spark, REQUESTS.schema, batch).repartition(3))
    assert log.read().select("id").distinct().count() == log.read().count() == 19


def test_backfill_matches_live_serving_output(
    spark, awkward, awkward_dir, model, log, tmp_path
):
    backfill = Backfill(spark, model, log, str(tmp_path / "backfill"))
    report = backfill.run(awkward.exports(), awkward.words, at(0), first_id=1000)
    assert (
        backfill.run(awkward.exports(), awkward.words, at(0), first_id=1000) == report
    )

    num_candidacies = run_sql(exports_sql.JOIN_CANDIDACIES, awkward_dir).num_rows
    assert (
        report.unknown_job + report.unknown_applicant + report.predictions
        == num_candidacies
    )
    assert report.hired + report.not_hired == report.predictions == log.read().count()

    live_log = PredictionLog(spark, str(tmp_path / "live"))
    RequestRanker(spark, model, live_log, str(tmp_path / "rank")).process(
        backfill.requests.read()
    )
    assert_same_rows(live_log.read().drop("id"), log.read().drop("id"))

    FeedbackApplier(spark, log, str(tmp_path / "feedback")).process(
        backfill.feedback.read()
    )
    labelled_rows = collect_dicts(log.read())
    assert all(row["feedback_id"] == row["request_id"] for row in labelled_rows)
    assert sum(row["actual_outcome"] for row in labelled_rows) == report.hired


def listing(spark, *codes):
    """Build exports with applicants A and B and a job J that lists the given applicant codes."""
    prospects_json = json.dumps({"prospects": [{"codigo": code} for code in codes]})
    return Exports(
        create_df(
            spark, APPLICANTS.schema, [(1, "A", '{"cv": "a"}'), (2, "B", '{"cv": "b"}')]
        ),
        create_df(spark, VACANCIES.schema, [(1, "J", '{"perfil_vaga": {}}')]),
        create_df(spark, VACANCIES.schema, [(1, "J", prospects_json)]),
    )


def test_backfill_of_changed_exports_appends_only_new_candidacies(
    spark, awkward, model, log, tmp_path
):
    log_requests(create_df(spark, REQUESTS.schema, [request(1, "live")]), model, log)
    backfill = Backfill(spark, model, log, str(tmp_path))
    with pytest.raises(ValueError, match="ids from 1"):
        backfill.run(listing(spark, "A"), awkward.words, at(0), first_id=1)
    with interrupted_at("feedback"):
        backfill.run(listing(spark, "A", "A"), awkward.words, at(0))
    backfill.run(listing(spark, "B", "A", "A"), awkward.words, at(-5))

    origins = backfill.origins.read().select(
        "request_id", APPLICANT.code, "list_position"
    )
    assert [row[1:] for row in collect_rows(origins)] == [("A", 1), ("A", 2), ("B", 0)]
    backfilled = (
        log.read().filter("request_id != 1").select("request_id", APPLICANT.code, "ts")
    )
    assert_same_rows(backfilled.drop("ts"), origins.drop("list_position"))
    assert_same_rows(
        backfilled.drop(APPLICANT.code), backfill.requests.read().drop("body_json")
    )
    calls = backfill.feedback.read().select(
        "feedback_id", APPLICANT.code, "feedback_ts"
    )
    assert_same_rows(backfilled, calls)
