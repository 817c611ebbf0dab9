"""Allow or block pages by URL rules and a host blocklist, in one projection that runs in the JVM.

Each URL has a few lookup keys: the domain suffixes of its host, each combined with the path
prefixes that a rule could match. A Bloom filter cascade built over all keys in the corpus gives
exact membership tests, so pages are never joined or shuffled and host skew adds no cost.
"""

import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shortlist.functions.arrays import array_literal, evaluate_once
from shortlist.llm.bloom_cascade import BloomCascade
from shortlist.llm.columns import sanitize_text

ALLOW, BLOCK = "allow", "block"

# Rules and blocklisted hosts share one cascade. These prefixes prevent key collisions.
_RULE, _HOST = "r", "h"


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a small collection of ``(verdict, host, path)`` rules."""
    rows = [dict(zip(("verdict", "host", "path"), rule)) for rule in rules]
    rules_array = array_literal(rows, "struct<verdict:string,host:string,path:string>")
    return spark.range(1, numPartitions=1).select(F.inline(rules_array))


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add or replace the ASCII-lowercased ``host`` and the ``path`` parsed from each ``url``.

    The host runs from the first :// to a /, ? or #, and the path from there to a ? or #. Both are
    empty if the URL is null or has no ://.
    """
    host, path = (
        F.regexp_extract(sanitize_text("url"), "://([^/?#]*)([^?#]*)", n)
        for n in (1, 2)
    )
    return pages.withColumns({"host": _ascii_lower(host), "path": path})


def blocklist_by_host_name(pages: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Return each distinct ``host`` that has a keyword as a dot- or hyphen-delimited token."""
    tokens = F.split("host", "[.-]")
    has_keyword = F.arrays_overlap(tokens, array_literal(keywords, "string"))
    return (
        with_host_and_path(pages.select("url"))
        .filter(has_keyword)
        .select("host")
        .distinct()
    )


def blocklist_by_content(
    pages: DataFrame,
    keywords: Sequence[str],
    min_words: int = 3,
    min_pages: int = 2,
    min_share: float = 0.5,
) -> DataFrame:
    """Return each ``host`` whose flagged pages meet both ``min_pages`` and ``min_share``.

    A page is flagged if its full ``html``, with tags stripped, contains at least ``min_words``
    distinct keywords, ignoring ASCII case. Null html matches no keywords, duplicate rows are all
    counted, and pages without a host are ignored. Partial aggregation means each task shuffles only
    two counts per host, regardless of skew.
    """
    alternatives = "|".join(map(re.escape, keywords)) or "(?!)"
    pattern = f"(?i)(?<![a-z])(?:{alternatives})(?![a-z])"
    visible_text = F.regexp_replace(sanitize_text("html"), "<[^<>]*+>", " ")
    matches = F.transform(
        F.regexp_extract_all(visible_text, F.lit(pattern), 0), _ascii_lower
    )
    # Prefilter with a cheap substring search so that most pages skip the much slower regexes.
    is_candidate = _word_match_upper_bound(sanitize_text("html"), keywords) >= min_words
    flagged_count = F.count_if(
        F.when(is_candidate, F.size(F.array_distinct(matches)) >= min_words)
    )
    return (
        with_host_and_path(pages.select("url", "html"))
        .filter(F.col("host") != "")
        .groupBy("host")
        .agg(flagged_count.alias("unwanted"), F.count("*").alias("pages"))
        .filter(
            F.col("unwanted")
            >= F.greatest(F.lit(min_pages), min_share * F.col("pages"))
        )
        .select("host")
    )


def with_url_verdicts(
    pages: DataFrame, rules: DataFrame, blocklist: DataFrame
) -> DataFrame:
    """Add or replace ``host``, ``path``, the best-matching ``rule`` and the ``verdict``.

    A rule matches its host and all subdomains when its path is a prefix of the page's path. The
    longest rule wins, with ties going to the longer host; a rule listed with both verdicts blocks.
    If no rule matches, a page is blocked when its host or a parent domain is a blocklist ``host``.
    Null and malformed URLs are therefore allowed. Rules and hosts with nulls are ignored. Every row
    gets a verdict, including duplicates and very long URLs, and empty input produces empty output.

    The URLs are scanned twice: once to build the cascade and once to compute the verdicts.
    """
    rules = rules.select(
        "verdict", _ascii_lower(F.col("host")).alias("host"), "path"
    ).dropna()
    blocked_hosts = blocklist.select(_ascii_lower(F.col("host")).alias("key"))
    rule_keys = rules.select("verdict", F.concat("host", "path").alias("key"))
    rule_depth, path_lengths = rules.agg(
        _max_domain_depth("host"), F.collect_set(F.length("path"))
    ).first()
    domains = _domain_suffixes(blocked_hosts.agg(_max_domain_depth("key")).first()[0])
    candidates = _rule_candidates(_domain_suffixes(rule_depth), path_lengths)

    parsed = with_host_and_path(pages)
    listed_keys = rule_keys.select(_prefix_key(_RULE, "key")).union(
        blocked_hosts.select(_prefix_key(_HOST, "key"))
    )
    page_keys = F.concat(
        F.transform(candidates, lambda key: _prefix_key(_RULE, key)),
        F.transform(domains, lambda domain: _prefix_key(_HOST, domain)),
    )
    universe = parsed.select(F.explode(page_keys).alias("key"))
    listed_filter = BloomCascade.build(listed_keys.toDF("key"), universe)
    block_rule_filter = BloomCascade.build(
        rule_keys.filter(F.col("verdict") == BLOCK), rule_keys
    )

    def rule_priority(key: Column, index: Column) -> Column:
        return F.struct(F.length(key), index, key.alias("key"))

    matching_rules = F.filter(
        candidates, lambda key: listed_filter.contains(_prefix_key(_RULE, key))
    )
    in_blocklist = F.exists(
        domains, lambda domain: listed_filter.contains(_prefix_key(_HOST, domain))
    )
    is_blocked = F.when(F.col("rule").isNull(), in_blocklist).otherwise(
        block_rule_filter.contains(F.col("rule"))
    )
    with_rule = parsed.withColumn(
        "rule", F.array_max(F.transform(matching_rules, rule_priority))["key"]
    )
    return with_rule.withColumn("verdict", F.when(is_blocked, BLOCK).otherwise(ALLOW))


def _word_match_upper_bound(text: Column, keywords: Sequence[str]) -> Column:
    """Return an upper bound on the number of keywords in a text.

    A keyword is counted if its longest run of ASCII letters occurs as a substring.
    """
    substrings = [
        max(re.split("[^A-Za-z]", keyword), key=len).lower() for keyword in keywords
    ]

    def count_matches(lowered: Column) -> Column:
        return F.size(
            F.filter(
                array_literal(substrings, "string"),
                lambda substring: lowered.contains(substring),
            )
        )

    return evaluate_once(F.lower(text), count_matches)


def _prefix_key(prefix: str, key: Column | str) -> Column:
    return F.concat(F.lit(prefix), key)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _max_domain_depth(host_col: str) -> Column:
    """Return the maximum label count of the listed hosts. Deeper domains cannot match."""
    return F.coalesce(F.max(F.size(F.split(host_col, r"\."))), F.lit(1))


def _domain_suffixes(depth: int) -> Column:
    """Return the domain suffixes of ``host`` with up to ``depth`` labels, shortest first."""
    max_labels = F.least(F.size(F.split("host", r"\.")), F.lit(max(depth, 1)))
    return F.transform(
        F.sequence(F.lit(1), max_labels),
        lambda count: F.call_function(
            "substring_index", F.col("host"), F.lit("."), -count
        ),
    )


def _rule_candidates(domains: Column, path_lengths: Sequence[int]) -> Column:
    lengths = array_literal(sorted(path_lengths), "int")

    def append_path_prefixes(domain: Column) -> Column:
        return F.transform(
            lengths, lambda length: F.concat(domain, F.left("path", length))
        )

    return F.flatten(F.transform(domains, append_path_prefixes))
