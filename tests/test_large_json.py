"""Large valid JSON is parsed in full, or fails with an error identifying it. Data is synthetic."""

import json

import pytest
from pyspark.errors import PySparkException

from shortlist.domain import APPLICANT
from shortlist.operators import exports as flat
from shortlist.operators import pairs, requests
from shortlist.operators.payloads import decode_payloads
from shortlist.plans import prepare
from shortlist.sources.inputs import (
    APPLICANTS,
    PREDICTIONS,
    PROSPECTS,
    REQUESTS,
    VACANCIES,
)
from shortlist.sources.keyed_json import MAX_WHOLE_FILE_BYTES, read_keyed_json
from tests.helpers import at, create_df, collect_dicts, collect_rows
from tests.traffic import prediction, request

# One character over the JSON parser's default maximum string length.
LARGE_STRING_LENGTH = 20_000_001


def test_large_cv_does_not_fall_back_to_older_entry(spark):
    large_record = json.dumps({"cv": "x" * LARGE_STRING_LENGTH})
    entries = create_df(
        spark, APPLICANTS.schema, [(1, "7", '{"cv": "old"}'), (2, "7", large_record)]
    )
    assert collect_rows(
        flat.flatten_applicants(entries, {}).selectExpr("length(cv_completo)")
    ) == [(LARGE_STRING_LENGTH,)]
    assert flat.unreadable_entries(entries).isEmpty()


def test_parses_requests_and_payloads_with_large_cv(spark):
    validated_df = requests.parse_and_validate_requests(
        create_df(spark, REQUESTS.schema, [request(1, "x" * LARGE_STRING_LENGTH)])
    )
    assert collect_rows(requests.summarize_validation(validated_df)) == [
        (1, True, None, 1, 0)
    ]
    log = create_df(
        spark,
        PREDICTIONS.schema,
        [prediction(1, at(0), cv_completo="x" * LARGE_STRING_LENGTH)],
    )
    assert collect_rows(
        decode_payloads(log).selectExpr(f"length({APPLICANT.text})")
    ) == [(LARGE_STRING_LENGTH + 2,)]


@pytest.mark.parametrize("largest_whole_file", [MAX_WHOLE_FILE_BYTES, 0])
def test_both_keyed_json_readers_accept_large_strings(
    spark, tmp_path, largest_whole_file
):
    (tmp_path / "a.json").write_text(
        json.dumps({"7": {"cv": "x" * LARGE_STRING_LENGTH}})
    )
    entries = read_keyed_json(spark, str(tmp_path), "code", largest_whole_file)
    assert collect_rows(entries.selectExpr("length(record_json)")) == [
        (LARGE_STRING_LENGTH + len('{"cv":""}'),)
    ]


def test_oversized_record_raises_error_with_entry_number(spark):
    record_expr = """'{"cv": "' || repeat('x', int(id) + 134217728) || '"}'"""
    entries = spark.range(42, 43).selectExpr(
        "id AS entry_no", "'7' AS codigo_profissional", f"{record_expr} AS record_json"
    )
    with pytest.raises(PySparkException, match="too large to read at entry_no 42"):
        flat.get_current_codes(entries, APPLICANT.code).collect()


def test_fields_beyond_max_columns_overflow_into_map_column(spark, tmp_path):
    fields = {f"f{i}": str(i) for i in range(2001)}
    record = {
        "infos_basicas": fields | {"f999": "loses"},
        "informacoes_pessoais": {"f999": "999"},
    }
    entries = create_df(spark, APPLICANTS.schema, [(1, "7", json.dumps(record))])
    (row,) = collect_dicts(
        prepare.publish_applicants(entries, str(tmp_path), max_columns=500).read()
    )
    overflow_fields = dict(row.pop(flat.OTHER_FIELDS))
    assert not overflow_fields.keys() & row.keys()
    assert fields.items() <= (row | overflow_fields).items()


def test_map_column_is_added_if_and_only_if_max_columns_is_set(spark):
    fields = {f"f{i}": "" for i in range(2001)}
    entries = create_df(
        spark, APPLICANTS.schema, [(1, "7", json.dumps({"infos_basicas": fields}))]
    )
    assert flat.discover_applicant_fields(entries).keys() == fields.keys()
    capped_fields = flat.discover_applicant_fields(entries, max_columns=5000)
    assert capped_fields.keys() - fields.keys() == {flat.OTHER_FIELDS}


def test_map_column_omits_excluded_fields(spark):
    fields = {"a": "1", "b": "2", "Nome": "Ana", "A": "0"}
    listing = {"prospects": [{"codigo": "7", **fields}, None]}
    exports = flat.Exports(
        create_df(
            spark, APPLICANTS.schema, [(1, "7", json.dumps({"infos_basicas": fields}))]
        ),
        create_df(spark, VACANCIES.schema, []),
        create_df(spark, PROSPECTS.schema, [(1, "J", json.dumps(listing))]),
    )
    (row,) = collect_dicts(
        pairs.build_pair_details(exports, max_columns=1).filter("pair_id = 'J:0'")
    )
    assert (
        row["other_fields_prospect"]
        == row["other_fields_applicant"]
        == [("a", "1"), ("b", "2")]
    )
