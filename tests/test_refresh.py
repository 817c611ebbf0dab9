"""Tests for incremental pair table updates, using batches of synthetic export entries."""

import json
from dataclasses import replace

from shortlist.domain import APPLICANT, LABEL, WordLists
from shortlist.operators.exports import Exports
from shortlist.plans.refresh import PairTable
from shortlist.sources.inputs import APPLICANTS, PROSPECTS, VACANCIES
from tests.helpers import create_df, interrupted_at, collect_rows

WORDS = WordLists(excluded_statuses=("Inscrito",), hired_statuses=("Aprovado",))


def listing(*candidacies):
    prospects = [
        {"codigo": code, "situacao_candidado": status} for code, status in candidacies
    ]
    return json.dumps({"prospects": prospects})


def create_exports(spark, applicants=(), vacancies=(), prospects=()):
    tables = zip((APPLICANTS, VACANCIES, PROSPECTS), (applicants, vacancies, prospects))
    return Exports(
        *[create_df(spark, table.schema, entries) for table, entries in tables]
    )


def test_apply_is_atomic_idempotent_and_changes_only_affected_pairs(spark, tmp_path):
    table = PairTable(spark, str(tmp_path))
    first_batch = create_exports(
        spark,
        applicants=[(1, "A", '{"cv": "python"}'), (2, "B", '{"cv": "java"}')],
        prospects=[
            (1, "J", listing(("A", None), ("B", None), ("B", "Inscrito"))),
            (2, "K", listing(("A", "Aprovado"))),
            (3, "L", listing(*[("B", None)] * 30)),
        ],
    )
    assert table.apply(first_batch, WORDS).count() == 33
    rows_before = collect_rows(table.read())
    files_before = table.read().inputFiles()

    second_batch = create_exports(
        spark,
        applicants=[(3, "A", '{"cv": "Python"}'), (4, "B", '{"cv": "cut of')],
        vacancies=[(1, "K", '{"perfil_vaga": {"pais": "Brasil"}}')],
        prospects=[
            (4, "J", listing(("A", "Aprovado"), ("B", "Inscrito"), ("B", None)))
        ],
    )
    with interrupted_at("revisions"):
        table.apply(second_batch, WORDS)
    assert collect_rows(table.read()) == rows_before

    changes = table.apply(first_batch, WORDS)
    assert collect_rows(
        changes.select("pair_id", "action", "changed_columns", APPLICANT.text)
    ) == [
        ("J:0", "updated", "applicant_text_features,contratado", "Python"),
        ("J:1", "deleted", "", "java"),
        ("J:2", "inserted", "", "java"),
        ("K:0", "updated", "applicant_text_features,pais", "Python"),
    ], "the older delivery adds nothing, and the one that failed is completed"
    assert set(files_before) < set(
        table.read().inputFiles()
    ), "the other pairs were not rewritten"
    assert collect_rows(table.quarantine.read().select("export_name", "code")) == [
        ("applicants", "B")
    ]

    relabelled = table.apply(second_batch, replace(WORDS, hired_statuses=()))
    label_changes = relabelled.select("pair_id", "changed_columns")
    assert collect_rows(label_changes) == [("J:0", LABEL), ("K:0", LABEL)]
    assert collect_rows(table.read().groupBy(LABEL).count()) == [(0, 33)]
