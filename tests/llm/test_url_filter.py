"""Tests for Bloom filter cascades and URL verdicts against exact lookups. All hosts are fictional."""

import itertools

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shortlist.llm import queries
from shortlist.llm.bloom_cascade import BloomCascade
from shortlist.llm.url_filter import (
    blocklist_by_host_name,
    blocklist_by_content,
    create_rules_df,
    with_url_verdicts,
)
from tests.helpers import executed_plan, create_df, collect_rows
from tests.llm import brute_force
from tests.llm.corpus import with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string"


def test_multi_level_cascade_is_exact(spark):
    universe_df = spark.range(30_000).selectExpr(
        "id % 20000 AS n", "string(id % 20000) AS key"
    )
    cascade = BloomCascade.build(
        universe_df.filter("n % 7 = 0"), universe_df, bits_per_key=5
    )
    assert len(cascade.levels) > 3
    assert universe_df.filter(
        cascade.contains(F.col("key")) != (F.col("n") % 7 == 0)
    ).isEmpty()


def test_cascade_is_exact_for_one_million_keys(spark):
    universe_df = spark.range(2_000_000).selectExpr(
        "id", "concat('h', id, '.test') AS key"
    )
    cascade = BloomCascade.build(universe_df.filter("id % 2 = 0"), universe_df)
    assert len(cascade.levels) > 1 and cascade.size < 2_100_000
    assert (
        universe_df.filter(
            cascade.contains(F.col("key")) != (F.col("id") % 2 == 0)
        ).count()
        == 0
    )


def test_build_raises_when_cascade_exceeds_max_bytes(spark):
    keys_df = spark.range(1000).toDF("key")
    with pytest.raises(ValueError, match="does not fit"):
        BloomCascade.build(keys_df, keys_df, max_bytes=1000)


def test_verdicts_match_brute_force(spark):
    rules = [
        *queries.URL_RULES,
        ("allow", "bad.net", "/ok"),
        ("block", "a.example.org", "/"),
    ]
    rules += [
        ("allow", "tie.net", ""),
        ("block", "tie.net", ""),
        ("allow", "net", "/en/"),
    ]
    hosts = [
        "org",
        "example.org",
        "a.EXAMPLE.org",
        "notexample.org",
        "example.org:80",
        "x.borg",
    ]
    hosts += [
        "É.com",
        "u@bad.net",
        "bad.net",
        "m.bad.net",
        "tie.net",
        "",
        ".org",
        "org.",
    ]
    hosts += ["a." * 9000 + "com"]
    paths = [
        "",
        "/",
        "/es",
        "/es/",
        "/ES/x",
        "/en/12?x",
        "?/es/",
        "#/de/",
        "/de/\n",
        "/fr/#",
    ]
    paths += ["/ok"]
    urls = [None, None, "", "example.org/es/", "x?y=http://example.org/es/://a.com/fr/"]
    urls += [f"https://{host}{path}" for host, path in itertools.product(hosts, paths)]
    pages_df = with_conflicting_columns(
        create_df(spark, PAGES_SCHEMA, enumerate(urls)), "HOST", "rule", "verdict"
    )
    blocklist_df = create_df(
        spark, "host string", [("Bad.net",), ("bad.net",), (None,)]
    )

    verdicts_df = with_url_verdicts(
        pages_df, create_rules_df(spark, [*rules, ("block", None, "/")]), blocklist_df
    )
    assert collect_rows(
        verdicts_df.select("page_id", "host", "path", "rule", "verdict")
    ) == [
        (page_id, *brute_force.url_verdict(url, rules, ["bad.net"]))
        for page_id, url in enumerate(urls)
    ]


def test_handles_empty_inputs(spark):
    pages_df = create_df(spark, PAGES_SCHEMA, [(1, "http://a.org/")] * 2)
    empty_blocklist_df = create_df(spark, "host string", [])
    rules_df = create_rules_df(spark, queries.URL_RULES)
    verdicts_df = with_url_verdicts(
        pages_df, create_rules_df(spark, []), empty_blocklist_df
    )
    assert collect_rows(verdicts_df.select("rule", "verdict")) == [(None, "allow")] * 2
    assert with_url_verdicts(pages_df.limit(0), rules_df, empty_blocklist_df).isEmpty()


def test_host_name_blocklist_matches_whole_words_only(spark):
    urls = ["http://m.Casino-win.test/", "http://roads.test/ads", None]
    blocklist_df = blocklist_by_host_name(
        create_df(spark, PAGES_SCHEMA, enumerate(urls)), ["casino", "ads"]
    )
    assert collect_rows(blocklist_df) == [("m.casino-win.test",)]


def test_content_blocklist_includes_host_when_most_pages_match(spark):
    spam_html = "<p>Casino, POKER and pills</p>"
    pages_by_host = {
        "mostly.test": [spam_html, "x " * 500_000 + spam_html, None, ""],
        "rarely.test": [spam_html] * 2 + ["news"] * 3,
        "once.test": [spam_html],
        "markup.test": ['<p class="casino poker pills">' + "a<b " * 100_000] * 2,
        "one-word.test": ["casino Casino CASINO pokers spills"] * 2,
        "": [spam_html] * 2,
    }
    rows = [
        (f"http://{host}/", html)
        for host, pages in pages_by_host.items()
        for html in pages
    ]
    pages_df = create_df(spark, "url string, html string", [*rows, (None, spam_html)])
    pages_df = with_conflicting_columns(pages_df, "host", "pages")
    keywords = ["casino", "poker", "pills"]
    assert collect_rows(blocklist_by_content(pages_df, keywords)) == [("mostly.test",)]
    assert blocklist_by_content(pages_df, [], min_words=1).isEmpty()
    assert blocklist_by_content(pages_df.limit(0), keywords).isEmpty()


def test_content_blocklist_matches_phrases_and_accented_words(spark):
    html = "FREE<br>Spins on the CaçA-níquel, 777 İ"
    pages_df = create_df(
        spark, "url string, html string", [("http://slots.test/", html)] * 2
    )
    keywords = ["free spins", "Caça-níquel", "777"]
    assert collect_rows(blocklist_by_content(pages_df, keywords)) == [("slots.test",)]


def test_explicit_blocklist_overrides_derived_blocklist(spark, tmp_path):
    rows = [(1, "http://casino.test/", ""), (2, "http://a.given.test/", "")]
    rows += [
        (page_id, "http://plain.test/", "casino poker pills") for page_id in (3, 4)
    ]
    create_df(spark, f"{PAGES_SCHEMA}, html string", rows).write.parquet(
        f"{tmp_path}/pages.parquet"
    )

    def get_blocked_page_ids():
        verdicts_df = queries.url_verdicts(spark, str(tmp_path))
        return [
            page_id
            for page_id, *_, verdict in collect_rows(verdicts_df)
            if verdict == "block"
        ]

    assert get_blocked_page_ids() == [1, 3, 4]
    create_df(spark, "host string", [("Given.test",)]).write.parquet(
        f"{tmp_path}/blocklist.parquet"
    )
    assert get_blocked_page_ids() == [2]


def test_query_runs_as_single_jvm_projection(spark, larger_sample_dir):
    pages_df = queries.read_table(spark, larger_sample_dir, "pages")
    blocked_hosts = [
        host
        for (host,) in collect_rows(
            blocklist_by_host_name(pages_df, queries.UNWANTED_HOST_WORDS)
        )
    ]
    verdicts_df = queries.url_verdicts(spark, larger_sample_dir)
    assert collect_rows(verdicts_df) == [
        (page_id, *brute_force.url_verdict(url, queries.URL_RULES, blocked_hosts))
        for page_id, url, _ in collect_rows(
            pq.read_table(f"{larger_sample_dir}/pages.parquet")
        )
    ]
    plan = executed_plan(verdicts_df)
    assert not any(
        fragment in plan for fragment in ("Join", "Exchange", "Python", "html")
    )
