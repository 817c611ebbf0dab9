"""Tests that valid JSON exceeding the parser's limits is parsed and malformed JSON never fails a job.

All records and requests are synthetic, and many are deliberately malformed or adversarial.
"""

import json
import random

import pytest
from pyspark.sql import functions as F

from shortlist.domain import APPLICANT
from shortlist.functions.json_limits import MAX_NESTING_DEPTH
from shortlist.functions.json_values import (
    as_text,
    is_object,
    members_as_text,
    with_json_object,
)
from shortlist.operators import exports as flat
from shortlist.operators import requests
from shortlist.operators.payloads import decode_payloads
from shortlist.plans import prepare
from shortlist.plans.rank import RequestRanker
from shortlist.sources.inputs import (
    APPLICANTS,
    PREDICTIONS,
    PROSPECTS,
    REQUESTS,
    VACANCIES,
)
from shortlist.sources.keyed_json import MAX_WHOLE_FILE_BYTES, read_keyed_json
from shortlist.sources.prediction_log import PredictionLog
from shortlist.sources.table import Table
from shortlist.streaming import runner
from tests.helpers import at, create_df, collect_dicts, collect_rows
from tests.traffic import prediction, request

DEEP_LIST = "[" * 1100 + '"]\\\\", 1' + "]" * 1100
DEEP_OBJECT = '{"a":\n' * 1100 + '"\\"}"' + "}" * 1100
LONG_NAME = '"' + 'né\\"' * 20_000 + '"'

EXTRA_MEMBERS = (
    f'"extra": {DEEP_LIST}',
    f'"extra": {DEEP_OBJECT}',
    f'"extra": {"[" * 50_000}{"]" * 50_000}',
    f"{LONG_NAME} : 1",
    f'"extra": [{{{LONG_NAME}: {DEEP_OBJECT}}}]',
    f'"extra": -{"7" * 2_000_000}.5',
)
MALFORMED_EXTRA_MEMBERS = (
    f'"extra": {DEEP_LIST[:-1]}',
    f'"extra": {DEEP_LIST.replace("1]", "1}")}',
    f'"extra": {DEEP_LIST.replace(", 1", " 1")}',
    f'{LONG_NAME[:-1]}\\x": 1',
    f'{LONG_NAME[:-1]}\n": 1',
    f'"extra": 0{"7" * 2000}',
    '"cv": "' + "x" * 60_000 + ' 15\\": ok',
    '"cv": "' + "x" * 60_000 + ' 15": ok"',
)


def prepend_member(text, member):
    return f"{{{member}, {text[1:]}"


def reference_parse_object(text):
    try:
        parsed = json.loads(text, parse_constant=int)
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def test_publishes_latest_valid_record_and_quarantines_malformed_json(spark, tmp_path):
    updates = [
        prepend_member('{"cv": "new"}', member)
        for member in EXTRA_MEMBERS + MALFORMED_EXTRA_MEMBERS
    ]
    rows = [(n, f"{n:02}", '{"cv": "old"}') for n in range(len(updates))]
    rows += [(100 + n, f"{n:02}", record) for n, record in enumerate(updates)]
    table = prepare.publish_applicants(
        create_df(spark, APPLICANTS.schema, rows), str(tmp_path)
    )
    cvs = [
        cv
        for _, cv in collect_rows(table.read().select(APPLICANT.code, flat.CV_COLUMN))
    ]
    assert cvs == ["new"] * len(EXTRA_MEMBERS) + ["old"] * len(MALFORMED_EXTRA_MEMBERS)
    quarantined_df = Table(spark, str(tmp_path / "quarantine")).read()
    assert collect_rows(quarantined_df) == rows[-len(MALFORMED_EXTRA_MEMBERS) :]


def test_preserves_values_of_deeply_nested_and_long_named_fields(spark, tmp_path):
    similar_name = LONG_NAME[:-1] + '2"'
    profile = f'{{"pais": "Brasil", "tree": {DEEP_LIST}, {LONG_NAME}: "a", {similar_name}: "b"}}'
    entries_df = create_df(
        spark, VACANCIES.schema, [(1, "J", f'{{"perfil_vaga": {profile}}}')]
    )
    (job,) = collect_dicts(prepare.publish_jobs(entries_df, str(tmp_path)).read())
    assert job["pais"] == "Brasil"
    assert sorted(value for name, value in job.items() if name.startswith("né")) == [
        "a",
        "b",
    ]
    tree = json.loads(job["tree"])
    depth = MAX_NESTING_DEPTH - 2
    for _ in range(depth):
        (tree,) = tree
    assert tree == DEEP_LIST[depth:-depth]


def test_parses_candidacies_and_payloads_exceeding_parser_limits(spark):
    prospects_json = ", ".join(
        prepend_member(f'{{"codigo": "{n}"}}', extra)
        for n, extra in enumerate(EXTRA_MEMBERS)
    )
    entries_df = create_df(
        spark, PROSPECTS.schema, [(1, "J", f'{{"prospects": [{prospects_json}]}}')]
    )
    candidacies_df = flat.flatten_candidacies(entries_df).select(
        "list_position", APPLICANT.code
    )
    assert collect_rows(candidacies_df) == [
        (n, str(n)) for n in range(len(EXTRA_MEMBERS))
    ]

    payloads = [
        prepend_member('{"local": "Sul"}', extra)
        for extra in EXTRA_MEMBERS + MALFORMED_EXTRA_MEMBERS
    ]
    log_rows = [
        (*prediction(n, at(0))[:6], payload, "{}") for n, payload in enumerate(payloads)
    ]
    decoded_df = decode_payloads(create_df(spark, PREDICTIONS.schema, log_rows)).select(
        "id", "local"
    )
    locations = [location for _, location in collect_rows(decoded_df)]
    assert locations == ["Sul"] * len(EXTRA_MEMBERS) + [""] * len(
        MALFORMED_EXTRA_MEMBERS
    )


def test_fallback_parser_matches_python_json_on_fuzzed_input(spark):
    rng = random.Random(5)
    inner_json = '{"k": [1.5e3, "a\\\\", {"": null}], "s": "[{\\":,"}'
    parts = [
        '{"a": "x", "b" :',
        "[" * 1001,
        inner_json,
        "]" * 1001,
        f', "a": "y\\"", "c": {inner_json} }}',
    ]
    texts = []
    for _ in range(400):
        mutated = list(parts)
        part_index = rng.choice([0, 2, 4])
        offset = rng.randrange(len(parts[part_index]))
        replacement = rng.choice(['"', "\\", "", " ", *"[]{},:1e-"])
        mutated[part_index] = (
            parts[part_index][:offset]
            + replacement
            + parts[part_index][offset + rng.randrange(2) :]
        )
        texts.append("".join(mutated))
    parsed_df = with_json_object(
        create_df(spark, "n int, text string", enumerate(texts)), "text", "o", "n"
    )
    result_df = parsed_df.select(
        "n", is_object("text"), as_text(F.col("o")["a"]), members_as_text("text")
    )
    expected = [reference_parse_object(text) for text in texts]
    assert 50 < expected.count(None) < 350
    for (_, is_valid, a_value, members), parsed in zip(
        collect_rows(result_df), expected, strict=True
    ):
        assert is_valid == (parsed is not None) and a_value == (parsed or {}).get("a")
        assert (
            members and {m["name"]: json.loads(m["json"]) for m in members}
        ) == parsed


@pytest.mark.parametrize("largest_whole_file", [MAX_WHOLE_FILE_BYTES, 0])
def test_read_keyed_json_preserves_records_exceeding_parser_limits(
    spark, tmp_path, largest_whole_file
):
    records = [f"{{{extra}}}" for extra in EXTRA_MEMBERS]
    members = " ,\n".join(
        f'"\\u0030{n}" : {record}' for n, record in enumerate(records)
    )
    (tmp_path / "a.json").write_text(
        f'{{{members}, "x": "a\\": ,"}}\n', encoding="utf-8"
    )
    entries_df = read_keyed_json(spark, str(tmp_path), "code", largest_whole_file)
    expected = [
        *((f"0{n}", record) for n, record in enumerate(records)),
        ("x", '"a\\": ,"'),
    ]
    assert [row[1:] for row in collect_rows(entries_df)] == expected


def test_stream_rejects_invalid_requests_and_serves_valid_ones(
    spark, model, feeder, tmp_path
):
    body = request(0, "python")[2]
    near_depth_limit = '{"a":[' * 495 + "]}" * 495
    reason_by_body = {prepend_member(body, extra): None for extra in EXTRA_MEMBERS}
    reason_by_body |= {
        prepend_member(body, extra): "unreadable" for extra in MALFORMED_EXTRA_MEMBERS
    }
    reason_by_body |= {"[" * 1_000_000: "unreadable", '{"a":' * 100_000: "unreadable"}
    reason_by_body |= {
        body.replace('"python"', v): "bad_applicant"
        for v in (DEEP_LIST, near_depth_limit)
    }
    reason_by_body[
        prepend_member(body, f'"extra": {"[" * 1_100_000}{"]" * 1_100_000}')
    ] = "too_large"

    ranker = RequestRanker(
        spark, model, PredictionLog(spark, str(tmp_path / "log")), str(tmp_path)
    )
    feed = feeder(
        lambda stream: runner.start(stream, ranker.process, str(tmp_path)), REQUESTS
    )
    feed([(request_id, at(0), text) for request_id, text in enumerate(reason_by_body)])
    feed([request(99, "java")])
    reason_by_id = dict(enumerate(reason_by_body.values())) | {99: None}
    rejected_df = ranker.rejected.read().select("request_id", "reason")
    assert collect_rows(rejected_df) == [
        (n, reason) for n, reason in reason_by_id.items() if reason
    ]
    served_df = ranker.rankings.read().select("request_id")
    assert collect_rows(served_df) == [
        (n,) for n, reason in reason_by_id.items() if not reason
    ]


def test_request_exceeding_spark_size_limit_is_rejected_without_failing_batch(spark):
    oversized_body_expr = (
        """'{"cv": "' || repeat('x', int(id) + 134217728) || '"}' AS body_json"""
    )
    requests_df = spark.range(1).selectExpr(
        "id AS request_id", "now() AS ts", oversized_body_expr
    )
    validation_df = requests.summarize_validation(
        requests.parse_and_validate_requests(requests_df)
    )
    assert collect_rows(validation_df) == [(0, False, "too_large", None, None)]
