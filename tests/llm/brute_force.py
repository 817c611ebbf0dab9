"""Brute-force reference implementations of the operators, for small inputs."""

import itertools
import math
import re
import string
from collections import Counter
from collections.abc import Mapping, Sequence

import xxhash

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, word characters, symbols, duplicate lines and words in repeated 8-grams."""
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def simhash(text: str | None) -> int:
    """Return the unsigned SimHash fingerprint of a text's three-word shingles."""
    words = WORD_PATTERN.findall((text or "").translate(_ASCII_LOWERCASE_TABLE))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def components(
    nodes: Sequence[int], edges: Sequence[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    component = {node: {node} for node in nodes}
    for a, b in edges:
        if component[a] is not component[b]:
            component[a] |= component[b]
            component |= dict.fromkeys(component[b], component[a])
    return {node: min(members) for node, members in component.items()}


def hamming_components(
    fingerprints: Mapping[int, int], max_distance: int
) -> dict[int, int]:
    """Find connected components of ids by comparing all pairs of their unsigned fingerprints."""
    pairs = itertools.combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return components(list(fingerprints), edges)


def top_k(
    embeddings: Mapping[int, Sequence[float] | None], query_step: int, k: int
) -> list[tuple]:
    """Return (query id, rank, neighbor id, score) rows for the top k neighbors of each query.

    Every id divisible by ``query_step`` is a query and is scored against all other ids.
    """
    vectors = {
        key: [math.floor(64 * x) for x in vector]
        for key, vector in embeddings.items()
        if vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    rows = []
    for query in (key for key in vectors if key % query_step == 0):
        scores = {
            key: sum(map(math.prod, zip(vectors[query], v)))
            for key, v in vectors.items()
        }
        neighbors = sorted(
            scores.keys() - {query}, key=lambda key: (-scores[key], key)
        )[:k]
        rows += [
            (query, rank, key, scores[key]) for rank, key in enumerate(neighbors, 1)
        ]
    return rows


def strong_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Return the matches that count as secrets regardless of context, sorted by start offset."""
    keywords = "password|passwd|secret|token|api_?key"
    assignment = rf"""(?ai:{keywords})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    kinds = [
        ("assign", assignment, 8),
        ("access", "(AKIA[A-Z0-9]+)", 16),
        ("hex", "([0-9a-f]+)", 32),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, min_length in kinds
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def url_verdict(
    url: str | None, rules: Sequence[tuple[str, str, str]], blocklist: Sequence[str]
) -> tuple[str, str, str | None, str]:
    """Return a URL's host, path, longest matching rule and verdict by checking every rule."""
    address = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, rest = address.partition("/")
    host, path = host.translate(_ASCII_LOWERCASE_TABLE), slash + rest

    def matches_domain(domain: str) -> bool:
        return host == domain or host.endswith(f".{domain}")

    matches = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for verdict, domain, prefix in rules
        if matches_domain(domain) and path.startswith(prefix)
    ]
    if matches:
        return host, path, max(matches)[3], max(matches)[2]
    return host, path, None, "block" if any(map(matches_domain, blocklist)) else "allow"
