"""A job's candidacy list of any length is read in slices. All test files are synthetic."""

import json
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shortlist.domain import JOB_CODE
from shortlist.operators import exports as flat
from shortlist.sources.exports import read_prospects
from shortlist.sources.inputs import APPLICANTS, PROSPECTS, VACANCIES
from shortlist.sources.keyed_json import read_keyed_json, slice_long_entries
from tests.helpers import assert_same_rows, create_df, collect_rows


def make_candidacies_json(seed, count):
    """Return a JSON array containing values that could be mistaken for element boundaries."""
    rng = random.Random(seed)
    edge_cases = ["}, {", '"}, {"', "\\", "]", {"in": [{}, {}]}, [{}, {}], None]
    objects = [
        {"codigo": f"{seed}-{n}", f"f{n % 7}": rng.choice(edge_cases)}
        for n in range(count)
    ]
    return json.dumps(
        [rng.choice(edge_cases) if rng.random() < 0.2 else obj for obj in objects]
    )


ENTRIES = [
    (
        "first",
        f'{{"prospects": {make_candidacies_json(1, 60)}, "titulo": "after the list"}}',
    ),
    ("no object", f"[{make_candidacies_json(2, 30)}]"),
    ("null", "null"),
    (
        "other list",
        f'{{"old": {make_candidacies_json(3, 40)},\n"prospects" : {make_candidacies_json(4, 40)}}}',
    ),
    (
        "named twice",
        f'{{"prospects": {make_candidacies_json(5, 40)}, "prospects": {make_candidacies_json(6, 30)}}}',
    ),
    ("emptied", f'{{"prospects": {make_candidacies_json(7, 40)}, "prospects": null}}'),
    ("replaced", f'{{"prospects": {make_candidacies_json(8, 40)}}}'),
    ("replaced", f'{{"titulo": "short", "prospects": {make_candidacies_json(9, 2)}}}'),
    (
        "last",
        f'{{"titulo": "t", "": {{}}, "prospects": {make_candidacies_json(10, 50)}}}',
    ),
]


def to_keyed_json(entries):
    return "{" + ", ".join(f'"{code}": {record}' for code, record in entries) + "}"


@pytest.mark.parametrize("slice_bytes", [1, 300])
def test_sliced_records_match_unsliced_records(spark, tmp_path, slice_bytes):
    (tmp_path / "a.json").write_text(to_keyed_json(ENTRIES))
    sliced = read_keyed_json(spark, str(tmp_path), JOB_CODE, 0, slice_bytes)
    unsliced = create_df(
        spark, PROSPECTS.schema, [(n, *entry) for n, entry in enumerate(ENTRIES)]
    )
    assert sliced.filter(F.col(flat.FIRST_POSITION) > 0).count() > 20

    fields = flat.discover_candidacy_fields(sliced)
    assert fields == flat.discover_candidacy_fields(unsliced)
    assert_same_rows(
        *[flat.flatten_candidacies(entries, fields) for entries in (sliced, unsliced)]
    )
    assert collect_rows(flat.unreadable_entries(sliced).select(JOB_CODE)) == [
        ("no object",),
        ("null",),
    ]
    empty_dfs = create_df(spark, APPLICANTS.schema, []), create_df(
        spark, VACANCIES.schema, []
    )
    assert_same_rows(
        *[flat.profile_fields(flat.Exports(*empty_dfs, e)) for e in (sliced, unsliced)]
    )


def test_slicing_long_table_entries_preserves_results(spark):
    candidacies_json = make_candidacies_json(11, 40)
    edge_cases = [
        ("first", f'{{"prospects": {candidacies_json}'),
        ("junk", f'{{"prospects": {candidacies_json}}}, "more": {{}}'),
        ("padded é", f' {{"titulo": "🙂", "prospects": {candidacies_json}}}\n'),
        ("no list", f'{{"titulo": "{"é" * 900}"}}'),
        ("missing", None),
    ]
    rows = [((n - 5) * 2**59, *entry) for n, entry in enumerate(ENTRIES + edge_cases)]
    unsliced = create_df(spark, PROSPECTS.schema, rows)
    assert slice_long_entries(unsliced, JOB_CODE) is unsliced
    sliced = slice_long_entries(
        unsliced, JOB_CODE, largest_whole_entry=500, slice_bytes=300
    )
    assert sliced.filter(F.col(flat.FIRST_POSITION) > 0).count() > 20

    fields = flat.discover_candidacy_fields(unsliced)
    assert_same_rows(
        *[flat.flatten_candidacies(entries, fields) for entries in (sliced, unsliced)]
    )
    for transform in (flat.listing_titles, flat.unreadable_entries):
        assert_same_rows(transform(sliced), transform(unsliced))


@pytest.mark.parametrize(
    "damage", [("]}}", ""), ('"10-25"', "10-25")], ids=["cut", "middle"]
)
def test_malformed_later_slice_raises_with_file_name(spark, tmp_path, damage):
    candidacies_json = json.dumps([{"codigo": f"10-{n}"} for n in range(50)])
    (tmp_path / "a.json").write_text(
        f'{{"J": {{"prospects": {candidacies_json}}}}}'.replace(*damage)
    )
    with pytest.raises(PySparkException, match="Malformed export file: .*a.json"):
        read_keyed_json(spark, str(tmp_path), JOB_CODE, 0, slice_bytes=100)


def from_a_keyed_file(spark, folder, record):
    (folder / "a.json").write_text(to_keyed_json([("hot", record)]))
    return read_keyed_json(spark, str(folder), JOB_CODE, slice_bytes=4 * 1024 * 1024)


def from_a_table(spark, folder, record):
    entry = {"entry_no": [7], JOB_CODE: ["hot"], "record_json": [record]}
    pq.write_table(pa.table(entry), folder / "a.parquet")
    return read_prospects(spark, str(folder))


@pytest.mark.parametrize("read", [from_a_keyed_file, from_a_table])
def test_list_exceeding_value_size_limit_yields_all_candidacies(spark, tmp_path, read):
    count = 70_000
    randbytes = random.Random(1).randbytes
    items_json = ",".join(
        f'{{"codigo": "{n}", "nota": "{randbytes(960).hex()}"}}' for n in range(count)
    )
    assert len(items_json) > 128 * 1024 * 1024

    entries = read(spark, tmp_path, f'{{"prospects": [{items_json}], "titulo": "T"}}')
    partition_sizes = entries.groupBy(F.spark_partition_id()).agg(
        F.sum(F.length("record_json"))
    )
    assert max(size for _, size in partition_sizes.collect()) < len(items_json) / 3
    is_correct = (
        f"int(codigo_profissional) = list_position AND {flat.LISTING_TITLE} = 'T'"
    )
    candidacies = flat.flatten_candidacies(entries)
    totals = candidacies.selectExpr(
        "count(*)", f"count_if({is_correct})", "count(DISTINCT list_position)"
    )
    assert collect_rows(totals) == [(count, count, count)]
