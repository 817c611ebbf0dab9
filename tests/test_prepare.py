"""Tests for building the pair table from export files. All personal data is synthetic."""

import csv
import json
import random
from pathlib import Path

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from shortlist.domain import APPLICANT, CATEGORICAL_COLUMNS, JOB, WordLists
from shortlist.operators import exports as flat
from shortlist.operators import pairs
from shortlist.plans import prepare
from shortlist.queries import exports as queries
from shortlist.queries.dataset import Dataset
from shortlist.session import configured
from shortlist.sources.exports import ExportPaths
from shortlist.sources.inputs import APPLICANTS, TRAINING_PAIRS, read_word_lists
from shortlist.sources.keyed_json import MAX_WHOLE_FILE_BYTES, read_keyed_json
from shortlist.sources.pair_csv import read_pair_csv, write_pair_csv
from shortlist.sources.table import Table
from tests.helpers import assert_same_rows, create_df, collect_dicts, collect_rows

WORDS = WordLists(excluded_statuses=("Inscrito",), hired_statuses=("Aprovado",))

RECORDS = {
    "applicants": {
        "001": {
            "infos_basicas": {
                "nome": "Ana",
                "objetivo_profissional": " Dados ",
                "local": "Sul",
            },
            "informacoes_pessoais": {"idade": 30, "local": None, "idioma": "pt"},
            "cv": "Python\ne SQL",
            "historico_profissional": [
                {"descricao_atividades": "ETL"},
                {},
                {"descricao_atividades": "BI"},
            ],
        },
        "002": {},
        "003": "not a record",
    },
    "vacancies": {
        "V1": {
            "informacoes_basicas": {
                "titulo_vaga": "Analista",
                "cliente": "Acme",
                "idioma": "en",
            },
            "perfil_vaga": {"nivel profissional": "Pleno", "pais": "NA"},
        }
    },
    "prospects": {
        "V1": {
            "titulo": None,
            "prospects": [
                {
                    "codigo": "001",
                    "situacao_candidado": "Aprovado",
                    "nome": "Ana",
                    "nota": "boa",
                },
                {"codigo": "002", "situacao_candidado": "Inscrito"},
                {"codigo": "1"},
            ],
        },
        "V2": {
            "titulo": "Só título",
            "prospects": [{"codigo": "002", "situacao_candidado": "aprovado"}],
        },
    },
}


@pytest.fixture(scope="module")
def exports(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("exports")
    for name, records in RECORDS.items():
        (folder / f"{name}.json").write_text(json.dumps(records, indent=2))
    files = [str(folder / f"{name}.json") for name in RECORDS]
    return ExportPaths(*files, keyed_json=True).read(spark)


def test_prepare_labels_pairs_reports_counts_and_quarantines_bad_records(
    spark, exports, tmp_path
):
    report = prepare.prepare_pairs(exports, WORDS, str(tmp_path))

    assert report == prepare.PrepareReport(removed=1, kept=3, hired=1, not_hired=2)
    pairs_df = prepare.read_prepared_pairs(spark, str(tmp_path))
    assert pairs_df.columns == [
        "pair_id",
        APPLICANT.text,
        JOB.text,
        *CATEGORICAL_COLUMNS,
        "contratado",
    ]
    columns = [*pairs_df.columns[:4], "local", "pais", "contratado"]
    assert collect_rows(pairs_df.select(columns)) == [
        ("V1:0", "Dados ETL BI Python e SQL", "Analista", "Pleno", "", "NA", 1),
        ("V1:2", "", "Analista", "Pleno", "", "NA", 0),
        ("V2:0", "", "Só título", "", "", "", 0),
    ]
    quarantined = Table(spark, str(tmp_path / "quarantine")).read().drop("entry_no")
    assert collect_rows(quarantined) == [("applicants", "003", '"not a record"')]


def test_report_triggers_no_extra_spark_job_and_is_zero_for_empty_input(
    spark, exports, tmp_path, monkeypatch
):
    sc = spark.sparkContext

    def write_and_set_job_group(*args):
        write_pair_csv(*args)
        sc.setLocalProperty("spark.jobGroup.id", "after the pairs")

    monkeypatch.setattr(prepare, "write_pair_csv", write_and_set_job_group)
    no_prospects = flat.Exports(
        exports.applicants, exports.vacancies, exports.prospects.limit(0)
    )
    report = prepare.prepare_pairs(no_prospects, WORDS, str(tmp_path))
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert report == prepare.PrepareReport(0, 0, 0, 0)
    assert not sc.statusTracker().getJobIdsForGroup("after the pairs")


def test_pair_details_keep_extra_fields_and_suffix_conflicting_names(exports):
    (details,) = collect_dicts(
        pairs.build_pair_details(exports).filter("pair_id = 'V1:0'")
    )
    assert details["nota"] == "boa"
    assert (details["idioma_applicant"], details["idioma_job"]) == ("pt", "en")
    assert not {"Ana", "Acme", "001", "V1", 30} & set(details.values())


def test_wide_tables_have_one_row_per_candidacy(spark, awkward_dir):
    joined = queries.join_candidacies(spark, awkward_dir).withColumnRenamed(
        "nome_prospect", "nome"
    )
    candidacies = queries.flatten_candidacies(spark, awkward_dir).drop("comentario")
    assert_same_rows(candidacies, joined.select(candidacies.columns))
    assert_same_rows(
        queries.pair_details(spark, awkward_dir).select("pair_id", "titulo_vaga"),
        joined.selectExpr("codigo_vaga || ':' || list_position", "titulo_vaga"),
    )


def test_each_field_maps_to_unique_column(spark, tmp_path):
    fields = {
        "nome": "a",
        "Nome": "b",
        "e.mail": "c",
        "codigo_profissional": "d",
        "": "e",
    }
    entries = create_df(
        spark, APPLICANTS.schema, [(1, "007", json.dumps({"infos_basicas": fields}))]
    )
    (row,) = collect_dicts(prepare.publish_applicants(entries, str(tmp_path)).read())
    assert (row["codigo_profissional"], row["nome"], row["e_mail"]) == ("007", "a", "c")
    assert set(fields.values()) <= set(row.values())


def test_keeps_latest_valid_entry_per_code_across_and_within_files(spark, tmp_path):
    folder = tmp_path / "with space"
    folder.mkdir()
    (folder / "a.json").write_text(
        '{"07": {"cv": "old"}, "7": {"cv": "1"}, "7": {"cv": "2"}}'
    )
    (folder / "b.json").write_text('{"07": {"cv": "x", "cv": "nov\\u00e1"}, "7": null}')
    (folder / "c.json").write_text("{}")
    entries = read_keyed_json(spark, str(folder), APPLICANT.code)
    assert entries.count() == 5
    assert collect_rows(flat.flatten_applicants(entries, {})) == [
        ("07", "nová", ""),
        ("7", "2", ""),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_large_file_is_read_in_splits_despite_json_delimiters_in_strings(
    spark, tmp_path
):
    rng = random.Random(2)

    def random_text():
        return "".join(
            rng.choices(['"', "\\", "}", "{", "[", "]", ",", "ç", '}, "x": {'], k=4)
        )

    def random_record():
        nested = {
            random_text(): random_text(),
            "list": [{}, [{random_text(): None}], random_text()],
            "inner": {"a": {}},
        }
        return rng.choice([nested, nested, nested, {}, None, random_text(), [{}]])

    compact, small, indented = (
        {random_text(): random_record() for _ in range(count)}
        for count in (300, 2, 200)
    )
    (tmp_path / "a.json").write_text(
        json.dumps(compact, ensure_ascii=False), encoding="utf-8"
    )
    (tmp_path / "b.json").write_text(json.dumps(small))
    (tmp_path / "c.json").write_text(json.dumps(indented, indent=1) + "\n")

    with configured(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        entries = collect_rows(
            read_keyed_json(spark, str(tmp_path), "code", largest_whole_file=1000)
        )
    expected = [*compact.items(), *small.items(), *indented.items()]
    assert [(code, json.loads(record)) for _, code, record in entries] == expected


# The file contents are intentionally malformed.
@pytest.mark.parametrize("largest_whole_file", [MAX_WHOLE_FILE_BYTES, 0])
@pytest.mark.parametrize(
    "content",
    [
        *[
            b"",
            b"[{}]",
            b'{"1": {}',
            b'{"1": {} ',
            b'{"1": {} "2": {}}',
            b"{} {}",
            b'{"\xff": {}}',
        ],
        *[
            b'\xef\xbb\xbf{"1": {}',
            b'\xef\xbb\xbf{"1": {}}',
            b'{"1": {}}}',
            b'{"1": {},}',
        ],
    ],
)
def test_malformed_file_raises_with_file_name(
    spark, tmp_path, content, largest_whole_file
):
    (tmp_path / "fine.json").write_text('{"1": {}}')
    (tmp_path / "broken.json").write_bytes(content)
    with pytest.raises(
        (PySparkException, ValueError), match=r"Malformed export file: \S*/broken"
    ):
        read_keyed_json(spark, str(tmp_path), "code", largest_whole_file)


def test_missing_files_raise_with_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match=tmp_path.name):
        read_keyed_json(spark, str(tmp_path), "code")
    with pytest.raises(PySparkException, match="absent.json"):
        read_keyed_json(spark, str(tmp_path / "absent.json"), "code")
    with pytest.raises(PySparkException, match="absent.csv"):
        read_pair_csv(spark, str(tmp_path / "absent.csv"))


@settings(max_examples=4, deadline=None, derandomize=True, phases=[Phase.generate])
@given(st.lists(st.text(), min_size=30, max_size=30))
def test_csv_round_trips_arbitrary_text(spark, tmp_path_factory, generated_texts):
    chars = ["", '"', "\\", ",", "\n", "\r", " ", "\t", "\0", "\ufeff", "#", "a"]
    texts = [
        *generated_texts,
        *[a + b + c for a in chars for b in chars for c in chars],
        "x\r\n" * 10**6,
    ]
    rows = [
        (pair_id, text, text[::-1], *[text[:9]] * 9, 1)
        for pair_id, text in enumerate(texts)
    ]
    folder = str(tmp_path_factory.mktemp("csv"))
    write_pair_csv(create_df(spark, TRAINING_PAIRS.schema, rows), folder)
    assert_same_rows(
        read_pair_csv(spark, folder, "bigint", missing=()).fillna(""), rows
    )


def test_csv_uses_standard_quoting_and_overwrites_previous_output(spark, tmp_path):
    for rows in ([(1, "old")], [], [(2, 'say "hi",\nbye')]):
        write_pair_csv(
            create_df(spark, TRAINING_PAIRS.schema, rows).coalesce(1), str(tmp_path)
        )
        assert [
            row[:2]
            for row in collect_rows(read_pair_csv(spark, str(tmp_path), "bigint"))
        ] == rows
    (part_file,) = (tmp_path / "v00000003").glob("*.csv")
    with part_file.open(newline="") as csv_file:
        assert [row[APPLICANT.text] for row in csv.DictReader(csv_file)] == [
            'say "hi",\nbye'
        ]


def test_external_csv_columns_are_resolved_by_header(spark, tmp_path):
    path = tmp_path / "pairs.csv"
    header = f"contratado,extra,{JOB.text},{APPLICANT.text},nivel profissional"
    path.write_bytes(f"{header}\r\n1,x,vaga,None,Pleno\r\n".encode())
    (row,) = collect_rows(read_pair_csv(spark, str(path)))
    assert row == ("1", None, "vaga", "Pleno", *[None] * 8, 1)
    path.write_text("contratado\n1\n")
    with pytest.raises(ValueError, match=JOB.text):
        read_pair_csv(spark, str(path))


def test_word_lists_load_from_table_or_file(spark, sample_dir):
    example_path = Path(__file__).parents[1] / "examples" / "word_lists.toml"
    assert read_word_lists(spark, str(example_path)) == Dataset(spark, sample_dir).words


def test_empty_table_profile_has_zero_counts(spark):
    profile = pairs.profile_columns(create_df(spark, "id bigint, `a.b` string", []))
    assert collect_rows(profile) == [
        ("a.b", "string", 0, 0, 0),
        ("id", "bigint", 0, 0, 0),
    ]
