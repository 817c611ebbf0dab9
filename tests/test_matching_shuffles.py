"""Matching shuffles codes and partial scores rather than full records, regardless of content."""

import json
import random

import pytest
from pyspark.sql import functions as F

from shortlist.domain import APPLICANT, APPLICANT_CODE, JOB_CODE, STATUS
from shortlist.operators import matching, pairs, scoring
from shortlist.operators.exports import Exports, flatten_candidacies
from shortlist.sources.inputs import APPLICANTS, PROSPECTS, VACANCIES
from tests.helpers import assert_same_rows, create_df, collect_rows, get_shuffle_metrics

# All records in this module are synthetic, including the malformed ones.
LONG_TEXT = "python e sql " * 400


def create_exports(spark, applicants=(), vacancies=(), prospects=()):
    tables = zip((APPLICANTS, VACANCIES, PROSPECTS), (applicants, vacancies, prospects))
    return Exports(
        *[create_df(spark, table.schema, entries) for table, entries in tables]
    )


def stored(exports, folder, num_files):
    def round_trip(name, entries):
        entries.repartition(num_files).write.parquet(str(folder / name))
        return entries.sparkSession.read.parquet(str(folder / name))

    return Exports(
        *[round_trip(name, entries) for name, entries in vars(exports).items()]
    )


def applicant(cv, sex="F"):
    return json.dumps(
        {"cv": cv, "informacoes_pessoais": {"sexo": sex, "local": "Recife"}}
    )


@pytest.mark.usefixtures("as_if_large")
def test_audit_does_not_shuffle_cvs_or_comments(spark, awkward, model, monkeypatch):
    shuffles, materialize = [], matching.materialize

    def materialize_spy(df):
        shuffles.extend(get_shuffle_metrics(df))
        return materialize(df)

    monkeypatch.setattr(matching, "materialize", materialize_spy)
    monkeypatch.setattr(matching, "reusable", materialize_spy)
    candidacies = [{"codigo": f"a{n}", "comentario": LONG_TEXT} for n in range(20)]
    exports = create_exports(
        spark,
        [(n, f"a{n}", applicant(LONG_TEXT)) for n in range(20)],
        [(1, "j", "{}")],
        [(1, "j", json.dumps({"prospects": candidacies}))],
    )
    audit = matching.compute_selection_rates(exports, model, awkward.words)
    assert collect_rows(audit.select("group_value", "pairs")) == [("", 20), ("F", 20)]
    assert max(shuffle.size for shuffle in shuffles) < len(LONG_TEXT)


def test_applicant_partial_score_uses_latest_profile(spark, model):
    entries = [
        (1, "revised", applicant("python")),
        (9, "revised", applicant("sql", "M")),
        (2, "damaged", applicant("java")),
        (8, "damaged", '{"cv": "sql'),
        (3, "emptied", applicant("python")),
        (7, "emptied", "{}"),
        (4, "no text", applicant(None, None)),
        (5, "no record", None),
        (6, None, applicant("python sql")),
        *[(10, "twice", applicant("java sql"))] * 2,
        (None, "unnumbered", applicant("python")),
        (None, "revised", applicant("java")),
    ]
    for rows in (entries, []):
        exports = create_exports(spark, rows)
        extra_fields = {"sex": "sexo"}
        profiles = pairs.build_applicant_profiles(exports, extra_fields)
        expected = scoring.with_part(profiles, model, APPLICANT, APPLICANT.text)
        actual = matching.compute_applicant_parts(exports, model, extra_fields)
        columns = APPLICANT_CODE, "sex", "applicant_part.*"
        assert_same_rows(actual.select(*columns), expected.select(*columns))
        assert actual.count() == (7 if rows else 0)


def test_pruning_list_fields_preserves_candidacies(spark):
    codes = ["a", " a", "", None, 7, 1.50, 1e30, True, ["a"], {"z": 1, "b": [None]}]
    candidacies = [{"codigo": code, STATUS: code, "nome": "n"} for code in codes]
    candidacies += [
        None,
        3,
        "a",
        [],
        {},
        [{"codigo": "a"}],
        {"Codigo": "a"},
        candidacies[0],
    ]
    prospect_values = [candidacies, [], None, "a", {"codigo": "a"}]
    entries = [
        (n, f"j{n}", json.dumps({"prospects": value}))
        for n, value in enumerate(prospect_values)
    ]
    entries += [
        (5, None, '{"prospects": [{"codigo": "first", "codigo": "last"}]}'),
        (6, "emptied", json.dumps({"prospects": candidacies})),
        (7, "emptied", "{}"),
        (8, "j0", '{"prospects": ['),
    ]
    prospects = create_exports(spark, prospects=entries).prospects
    pruned = flatten_candidacies(prospects)
    assert_same_rows(
        pruned, flatten_candidacies(prospects, {"nome": "nome"}).drop("nome")
    )
    assert pruned.filter(F.col(JOB_CODE) == "j0").count() == len(candidacies)


def test_multi_file_input_is_parsed_without_shuffling_records(spark, model, tmp_path):
    randbytes = random.Random(1).randbytes
    cores = spark.sparkContext.defaultParallelism
    applicants = [
        (n, f"a{n}", applicant(f"sql {randbytes(500).hex()}")) for n in range(200)
    ]
    applicants += [
        applicants[0],
        (200, "a1", applicant("python")),
        (201, "a2", '{"cv": "sql'),
        (202, "a3", applicant(None)),
        (203, "no record", None),
        (204, None, applicant("java")),
    ]
    codes = ["a0", "a0", "a1", "a2", "a3", "no record", "unknown", None]
    listing = json.dumps({"prospects": [{"codigo": code} for code in codes]})
    vacancies = [(1, "j", '{"perfil_vaga": {"areas_atuacao": "sql"}}'), (2, None, "{}")]
    prospects = [(1, "j", listing), (2, None, listing), (3, "empty", "{}")]
    exports = create_exports(spark, applicants, vacancies, prospects)

    def shuffles_records(source):
        shuffles = get_shuffle_metrics(matching.compute_applicant_parts(source, model))
        return any("record_json" in shuffle.columns for shuffle in shuffles)

    multi_file = stored(exports, tmp_path / "many", cores)
    single_file = stored(exports, tmp_path / "one", 1)
    assert not shuffles_records(multi_file)
    assert shuffles_records(single_file) == (cores > 1)

    ranked = collect_rows(matching.rank_candidacies(multi_file, model))
    assert len(ranked) == 10
    assert ranked == collect_rows(matching.rank_candidacies(single_file, model))

    empty = stored(create_exports(spark), tmp_path / "empty", cores)
    assert matching.rank_candidacies(empty, model).isEmpty()


def test_job_texts_with_enough_parallelism_are_shuffled_only_once(
    spark, model, tmp_path
):
    randbytes = random.Random(1).randbytes
    cores = spark.sparkContext.defaultParallelism
    records = [
        {"perfil_vaga": {"areas_atuacao": randbytes(5000).hex()}}
        for _ in range(60 * cores)
    ]
    vacancies = [(n, f"j{n}", json.dumps(record)) for n, record in enumerate(records)]
    exports = create_exports(
        spark, vacancies=vacancies, prospects=[(1, "j1", '{"titulo": "sql"}')]
    )
    parts = matching.compute_job_parts(stored(exports, tmp_path, cores), model)
    assert [shuffle.rows for shuffle in get_shuffle_metrics(parts)].count(
        len(vacancies)
    ) == 1
