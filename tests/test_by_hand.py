"""Check reports on small synthetic inputs against hand-computed values."""

import json
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from shortlist.domain import JOB, SIDES, WordLists
from shortlist.model import FeatureSpace, Model
from shortlist.operators import drift, matching, pairs
from shortlist.operators import exports as flat
from shortlist.operators.ticks import fill_missing_ticks
from shortlist.queries.catalog import all_queries
from shortlist.sources import inputs
from tests.helpers import assert_same_rows, at, create_df, collect_rows
from tests.traffic import call, event, members, prediction

ERRORS = "prediction_errors_total"
REQUESTS = "http_requests_total"
WORDS = WordLists(hired_statuses=("Aprovado",))
# Baseline odds are 1:1, rising to 3:1 for a pair that shares the model's only skill.
MODEL = Model(
    "by hand",
    FeatureSpace({side.term_block: {} for side in SIDES}, [], ["sql"], []),
    [0.0, 0.0, 1.0986122886681098],
    intercept=0.0,
)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, **tables):
        for table in inputs.ALL_INPUTS:
            if table.name in tables:
                arrow_table = create_df(
                    spark, table.schema, tables[table.name]
                ).toArrow()
                pq.write_table(arrow_table, tmp_path / f"{table.name}.parquet")
        return all_queries()[name](spark, str(tmp_path))

    return run_query


def entries(*records):
    return [
        (entry_no, code, json.dumps(record))
        for entry_no, (code, record) in enumerate(records)
    ]


@pytest.fixture(scope="module")
def exports(spark):
    applicants = {
        "a": ("F", "SQL"),
        "b": ("F", ""),
        "c": ("M", "mysql"),
        "d": (None, "sql"),
    }
    records = [
        (code, {"cv": cv, "informacoes_pessoais": {"sexo": sex}})
        for code, (sex, cv) in applicants.items()
    ]
    prospects = [{"codigo": code} for code in "abcdz"]
    prospects += [{"codigo": code, "situacao_candidado": "Aprovado"} for code in "ab"]
    listing = {"titulo": "SQL", "prospects": prospects}
    return flat.Exports(
        create_df(
            spark,
            inputs.APPLICANTS.schema,
            entries(("a", {}), *records, ("a", "unreadable")),
        ),
        create_df(spark, inputs.VACANCIES.schema, entries(("J", {}))),
        create_df(spark, inputs.PROSPECTS.schema, entries(("J", listing))),
    )


def test_counters_and_rates(run):
    events = [
        event(1, at(0), ERRORS),
        event(2, at(0.2), ERRORS),
        event(3, at(0.5), ERRORS),
    ] * 2
    counters = run("request_counters", telemetry=events).select(
        "tick", "increase", "total"
    )
    assert collect_rows(counters) == [(at(0.25), 2, 2), (at(0.75), 1, 3)]
    rates = run("request_rates").select("tick", "per_minute", "per_second")
    per_minute = enumerate([2, 2, 3, 3, 1, 1], 1)
    assert collect_rows(rates) == [
        (at(step / 4), count, count / 60) for step, count in per_minute
    ]


def test_gauges_are_forward_filled(run):
    readings = [(1, at(1), 1.0), (2, at(1), 1.5), (3, at(6), None), (4, at(10), 2.0)]
    events = [
        event(event_id, ts, "model_version", value) for event_id, ts, value in readings
    ]
    gauges = run("latest_gauges", telemetry=events).select("tick", "value", "set_at")
    assert collect_rows(gauges) == [
        (at(5), 1.5, at(1)),
        (at(10), 1.5, at(1)),
        (at(15), 2.0, at(10)),
    ]


def test_long_gap_is_filled_without_duplicate_ticks(spark):
    bounds_df = create_df(spark, "tick timestamp", [(at(0),), (at(9000),)])
    filled_df = fill_missing_ticks(bounds_df, timedelta(minutes=1))
    assert collect_rows(filled_df) == [(at(minute),) for minute in range(9001)]


def test_server_errors(run):
    responses = [
        (at(0), "500"),
        (at(1), "503"),
        (at(2), "200"),
        (at(3), "5000"),
        (at(10), "200"),
    ]
    events = [
        event(event_id, ts, REQUESTS, endpoint="/predict", status_code=status)
        for event_id, (ts, status) in enumerate(responses)
    ]
    errors = (
        run("server_errors", telemetry=events)
        .filter("endpoint = '/predict'")
        .drop("endpoint")
    )
    assert collect_rows(errors) == [
        (at(5), 4, 1 / 300, 50),
        (at(10), 0, 0, 0),
        (at(15), 1, 0, 0),
    ]


def test_ranking_quality_and_feedback_coverage(run):
    scores = [("A", 0.1), ("A", 0.8), ("B", 0.9), ("C", 0.8), ("D", 0.2)]
    log = [
        prediction(n, at(n), score, None, code)
        for n, (code, score) in enumerate(scores)
    ]
    feedback = [call(1, at(2), False), call(2, at(30), True), call(3, at(7), True, "D")]
    quality = run("ranking_quality", prediction_logs=log, hire_feedback=feedback * 2)
    assert collect_rows(quality) == [("J", 4, 2, 2, 2, (1 / 2 + 2 / 4) / 2)]
    assert collect_rows(run("feedback_coverage")) == [(at(0), 5, 2, 1, 1, 120, 180)]


def test_f1_drop_episodes_end_at_healthy_or_missing_tick(spark):
    drops = {0: 0.1, 5: 0.3, 10: 0.0, 15: 0.2, 25: 0.4}
    rows = [(at(tick), "concept_drift_f1_drop", drop) for tick, drop in drops.items()]
    metrics = create_df(
        spark, "tick timestamp, metric_name string, metric_value double", rows
    )
    assert_same_rows(
        drift.find_f1_drop_episodes(metrics, drift.DriftSettings()),
        [
            (at(0), at(5), 2, 0.3, 0.2),
            (at(15), at(15), 1, 0.2, 0.2),
            (at(25), at(25), 1, 0.4, 0.4),
        ],
    )


@pytest.mark.parametrize(
    "trained, figures", [("aabc", ("a", 0.25, 0.5, 0.25)), ("", (None, None, 1.0, 1.0))]
)
def test_training_serving_drift(run, trained, figures):
    drift_df = run(
        "training_serving_drift",
        training_pairs=[
            {"pair_id": n, "local": value} for n, value in enumerate(trained)
        ],
        prediction_logs=[
            prediction(n, at(0), local=value) for n, value in enumerate("abbz")
        ],
    )
    assert_same_rows(
        drift_df.filter("category = 'local'"), [(date(2025, 3, 11), "local", *figures)]
    )


def test_reconciliation_assigns_first_matching_finding(run):
    log = [
        prediction(1, at(0), cv_completo=" a\nb", local="Sul"),
        prediction(2, at(0), cv_completo="a b"),
        prediction(3, at(0), applicant="stranger"),
        (4, at(0), "J", "stranger", 0.5, None, "{", "{}"),
    ]
    findings = run(
        "reconcile_logged_inputs",
        prediction_logs=log,
        applicants=entries(("A", {"cv": "a  b", "infos_basicas": {"local": "Sul"}})),
        vacancies=[],
        prospects=entries(("J", {})),
    ).drop("day")
    assert collect_rows(
        findings.filter("input_name IN ('applicant_text', 'local', 'pais')")
    ) == [
        ("applicant_text", 1, 1, 0, 2, 0.0),
        ("local", 1, 1, 1, 1, 0.5),
        ("pais", 0, 4, 0, 0, None),
    ]


def test_selection_rates(exports):
    assert collect_rows(matching.compute_selection_rates(exports, MODEL, WORDS)) == [
        ("pcd", "", 4, 3, 2, 0.75, 0.5, None),
        ("sexo", "", 1, 1, 0, 1.0, None, None),
        ("sexo", "F", 2, 1, 2, 0.5, 0.5, 0.5),
        ("sexo", "M", 1, 1, 0, 1.0, None, 1.0),
    ]


def test_ranks_applicant_pool_for_job_description(exports):
    new_job = members(JOB, "new", areas_atuacao="SQL")
    assert_same_rows(
        matching.rank_pool_for_description(exports, MODEL, WORDS, new_job).drop(
            JOB.code
        ),
        [("a", 0.75, 1), ("c", 0.75, 2), ("d", 0.75, 3), ("b", 0.5, 4)],
    )
    existing_job_ranking = matching.rank_pool_for_description(
        exports, MODEL, WORDS, members(JOB, "J")
    )
    assert collect_rows(existing_job_ranking) == [
        ("J", "c", 0.5, 1),
        ("J", "d", 0.5, 2),
    ]
    with pytest.raises(ValueError, match="pais"):
        matching.rank_pool_for_description(
            exports, MODEL, WORDS, new_job | {"pais": None}
        )


def test_latest_record_skips_unreadable_entries(exports):
    ((*metadata, record),) = collect_rows(
        flat.get_latest_records(exports).filter("code = 'a'")
    )
    assert metadata == ["applicants", "a", 2, "cv,informacoes_pessoais"]
    assert json.loads(record)["cv"] == "SQL"


def test_preview_shows_first_five_pairs(spark, run, capsys):
    rows = [(pair_id, f"cv{pair_id}") for pair_id in (9, 3, 7, 1, 8, 2, 5)]
    preview_df = pairs.preview_pairs(
        create_df(spark, inputs.TRAINING_PAIRS.schema, rows)
    )
    assert [row.pair_id for row in preview_df.collect()] == [1, 2, 3, 5, 7]
    run("pair_table_profile", training_pairs=rows)
    stderr = capsys.readouterr().err
    assert "cv7" in stderr and "cv8" not in stderr
