"""Tests for secret detection and redaction. All credentials, users and hosts are fake."""

import hashlib
import random
import re

import pyarrow.parquet as pq

from shortlist.llm import queries
from shortlist.llm.credentials import (
    SECRET_PATTERNS,
    STRONG_KIND_NAMES,
    find_secrets,
    redact_secrets,
)
from tests.helpers import executed_plan, create_df, collect_dicts, collect_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    create_documents_df,
    with_conflicting_columns,
)

ACCESS = "AKIA" + "MADEUP00" * 2
OPAQUE = "madeUp/Key0" * 3
HEX = "0123abcd" * 4

LINKED_CREDENTIAL_CASES = {
    f"{ACCESS} and {OPAQUE}": [("access", ACCESS), ("opaque", OPAQUE)],
    f"{OPAQUE}\nclient_id: app7": [("opaque", OPAQUE), ("account", "client_id: app7")],
    "host=db.test:5432 user=ann pwd=x1!y": [
        ("host", "host=db.test:5432"),
        ("account", "user=ann"),
        ("password", "pwd=x1!y"),
    ],
    "🙂 sql://ann:pw@db.test/x": [
        ("userinfo", "://ann:pw"),
        ("url", "://ann:pw@db.test"),
    ],
    f"{ACCESS}{'é' * 200}{OPAQUE}": [("access", ACCESS), ("opaque", OPAQUE)],
    f"{ACCESS}{'é' * 201}{OPAQUE}": [("access", ACCESS)],
    f"{ACCESS}\n \n{OPAQUE}": [("access", ACCESS)],
    f"{OPAQUE} {OPAQUE} at https://site.test": [],
    f"login={OPAQUE}": [],
    "pwd=x1!y": [],
    "User: Ann forgot her password: please help at https://site.test": [],
}


def collect_spans(spark, texts):
    df = with_conflicting_columns(
        create_documents_df(spark, texts), "secrets", "start", "kind"
    )
    secrets_by_id = {
        row["doc_id"]: row["secrets"] for row in collect_dicts(find_secrets(df))
    }
    return [
        [(s["kind"], s["start"], s["end"]) for s in secrets_by_id[doc_id]]
        for doc_id in range(len(texts))
    ]


def test_weak_matches_require_nearby_complementary_match(spark):
    for text, spans in zip(
        LINKED_CREDENTIAL_CASES, collect_spans(spark, list(LINKED_CREDENTIAL_CASES))
    ):
        assert [
            (kind, text[start:end]) for kind, start, end in spans
        ] == LINKED_CREDENTIAL_CASES[text]


def test_strong_spans_match_brute_force(spark):
    rng = random.Random(0)
    fragments = [
        "Token",
        "api_key",
        "to\u212aen",
        "=",
        ": ",
        '"',
        " ",
        "🙂",
        "\n\n",
        "AKIA",
        "abcdef1",
    ]
    fragments += [
        "secret=",
        "password = '",
        HEX,
        HEX[1:],
        ACCESS,
        ACCESS[:15],
        "user=",
        OPAQUE,
    ]
    texts = [*EDGE_CASE_TEXTS, f"{VERY_LONG_TEXT} token={HEX}"]
    texts += ["".join(rng.choices(fragments, k=25)) for _ in range(300)]
    all_spans = collect_spans(spark, texts)
    strong_spans = [
        [span for span in spans if span[0] in STRONG_KIND_NAMES] for spans in all_spans
    ]
    assert strong_spans == list(map(brute_force.strong_spans, texts))


def test_linking_matches_pairwise_comparison(spark):
    def find_expected_spans(text):
        matches = [
            (match.start(), index, match.end(), kind)
            for index, kind in enumerate(SECRET_PATTERNS)
            for match in re.finditer(kind.pattern, text, re.ASCII)
            if re.search(kind.check, match[1])
        ]
        non_opaque_ranges = [
            range(start, end)
            for start, _, end, kind in matches
            if kind.name != "opaque"
        ]
        matches = [
            m
            for m in matches
            if m[3].name != "opaque" or all(m[0] not in r for r in non_opaque_ranges)
        ]
        paragraph_index = {
            start: len(re.findall(r"\n *\n", text[:start])) for start, *_ in matches
        }

        def get_nearby_roles(start, end):
            nearby = [m for m in matches if start <= m[2] + 200 and m[0] - 200 <= end]
            return {
                kind.role
                for other, _, _, kind in nearby
                if paragraph_index[other] == paragraph_index[start]
            }

        return [
            (kind.name, start, end)
            for start, _, end, kind in sorted(matches)
            if not kind.needs or get_nearby_roles(start, end) & set(kind.needs)
        ]

    rng = random.Random(1)
    fragments = [
        ACCESS,
        OPAQUE,
        HEX,
        "user=ann",
        "pwd=x1!y",
        "host=db.test",
        "s://a:b@c",
        "\n\n",
    ]
    texts = [
        " ".join(rng.choices(fragments + ["é" * 95] * 6, k=20)) for _ in range(200)
    ]
    assert collect_spans(spark, texts) == list(map(find_expected_spans, texts))


def test_finds_and_redacts_all_secrets_in_dense_text(spark):
    text = f"é {ACCESS} {OPAQUE}\n" * 10_000
    assert len(collect_spans(spark, [text])[0]) == 20_000
    assert (
        redact_secrets(create_documents_df(spark, [text])).first().text
        == "é [SECRET] [SECRET]\n" * 10_000
    )


def test_redaction_preserves_other_data_and_runs_in_jvm(spark):
    cases = [
        (1, f'\ufeff🙂 token = "{HEX}"\ufeff é', '\ufeff🙂 token = "[SECRET]"\ufeff é'),
        (1, f"{ACCESS}{HEX}", "[SECRET]"),
        (None, "user=ann pwd=x1!y", "user=[SECRET] pwd=[SECRET]"),
        (None, "user=ann pwd=x1!y", "user=[SECRET] pwd=[SECRET]"),
        (2, "user=ann", "user=ann"),
        (5, "password=abcdefgh!TAIL#9 next", "password=[SECRET] next"),
        (6, 'token=x,secret: "abcdefgh \\" tail", b', 'token=x,secret: "[SECRET]", b'),
        (
            7,
            "token=abcdefgh\nsee https://docs.test/a",
            "token=[SECRET]\nsee https://docs.test/a",
        ),
        (8, "sql://ann:pw@db.test/x", "sql://[SECRET]@db.test/x"),
        (3, None, None),
        (4, "", ""),
    ]
    df = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, text, expected) for doc_id, text, expected in cases],
    )
    df = with_conflicting_columns(df, "_secrets")
    redacted_df = redact_secrets(df)
    assert collect_rows(redacted_df) == collect_rows(df.withColumn("text", df.lang))
    assert find_secrets(redacted_df).filter("size(secrets) > 0").isEmpty()
    assert "Python" not in executed_plan(redacted_df)
    assert redact_secrets(df.limit(0)).count() == find_secrets(df.limit(0)).count() == 0


def test_secret_report_counts_and_hashes_strong_spans(spark, larger_sample_dir):
    expected = []
    for doc_id, text, *_ in collect_rows(
        pq.read_table(f"{larger_sample_dir}/documents.parquet")
    ):
        spans = brute_force.strong_spans(text)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert collect_rows(queries.secret_report(spark, larger_sample_dir)) == expected
