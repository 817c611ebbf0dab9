"""Detect and redact credentials, using nearby matches as context. Runs entirely in the JVM.

*Strong* matches are reported wherever they occur. A username, a short password, a random-looking
string or a server address is a *weak* match, and is reported only near a complementary match in the
same *scope*, which is a paragraph.
"""

import codecs
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shortlist.functions.arrays import evaluate_once
from shortlist.llm.columns import unique_column_name, sanitize_text
from shortlist.session import materialize

REDACTED = "[SECRET]"


@dataclass(frozen=True)
class SecretPattern:
    """A detection pattern: a prefix regex (``lead``), such as a key name, then a ``value`` regex.

    A match is valid if its value matches ``check``. A weak pattern also requires a nearby match
    with one of the roles in ``needs``.
    """

    name: str
    role: str
    lead: str
    value: str
    check: str = ""
    needs: tuple[str, ...] = ()

    @property
    def pattern(self) -> str:
        """The full regex, with the value as its only capture group."""
        return f"{self.lead}({self.value})"


def _assignment_regex(keys: str) -> str:
    return rf"""(?i:{keys})["']?\x20*[:=]\x20*["']?"""


_MIXED_CHARS_REGEX = "^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])"
_CONTEXT_ROLES = ("identifier", "endpoint")

# This order breaks ties between spans with the same start offset.
SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        "secret",
        _assignment_regex("password|passwd|secret|token|api_?key"),
        "[A-Za-z0-9+/_.=-]+",
        check="^.{8}",
    ),
    SecretPattern("access", "identifier", "", "AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", "opaque", "", "[0-9a-f]{32,}"),
    SecretPattern(
        "password",
        "secret",
        _assignment_regex("pass(?:word|wd|phrase)|pwd|secret(?:_access)?(?:_key)?"),
        r"""[^\s"',;\[\]]{4,}""",
        check="[^A-Za-z.]",
        needs=_CONTEXT_ROLES,
    ),
    SecretPattern(
        "userinfo", "secret", "://", r"[^\s/:@]++:[^\s/@]++(?=@)", needs=("endpoint",)
    ),
    SecretPattern(
        "opaque",
        "opaque",
        "",
        "[A-Za-z0-9+/_-]{20,}=*",
        check=_MIXED_CHARS_REGEX,
        needs=("identifier",),
    ),
    SecretPattern(
        "account",
        "identifier",
        _assignment_regex("user(?:_?name|_?id)?|login|account|(?:client|key)_?id"),
        "[A-Za-z0-9_.@-]{2,}",
        needs=("secret", "opaque"),
    ),
    SecretPattern(
        "url",
        "endpoint",
        r"://(?:[^\s/@]++@)?",
        "[A-Za-z0-9.-]+(?::[0-9]+)?",
        needs=("secret",),
    ),
    SecretPattern(
        "host",
        "endpoint",
        _assignment_regex("host(?:name)?|server|endpoint"),
        "[A-Za-z0-9.-]++(?!://)(?::[0-9]+)?",
        needs=("secret",),
    ),
)
STRONG_KIND_NAMES = tuple(kind.name for kind in SECRET_PATTERNS if not kind.needs)

# An 'assign' span stops at the first character outside its character class. This pattern matches
# the full value, up to the closing quote or else the next whitespace.
_FULL_VALUE_PATTERN = SecretPattern(
    "value",
    "redacted",
    SECRET_PATTERNS[0].lead,
    r"""(?=[A-Za-z0-9+/_.=-]{8})"""
    r"""(?:(?<=")(?:[^"\\\n]++|\\.)++(?=")|(?<=')[^'\n]++(?=')|\S++)""",
)
_SCOPE_BREAK_PATTERN = SecretPattern("break", "break", "", r"\n[\x20\t\r]*+\n")
_SPANS_TYPE = "array<struct<kind:string,start:bigint,value_start:bigint,end:bigint>>"


def find_secrets(documents_df: DataFrame, max_distance: int = 200) -> DataFrame:
    """Return each row's ``doc_id`` and ``secrets``, its sorted (kind, start, value_start, end) spans.

    Offsets are 0-based code points, and ends are exclusive. A span covers the full match, including
    any key name. Matches are leftmost and do not overlap within a kind. A weak match requires a
    complementary match within ``max_distance`` code points.

    Null or empty text has no spans. Every row gets the spans of its own full text, regardless of
    length, even if its id is null or duplicated. Other columns are ignored, no text is shuffled,
    and empty input produces empty output.
    """
    keys_df = documents_df.select("doc_id", _row_key().alias("row"))
    secrets = F.coalesce("secrets", F.array().cast(_SPANS_TYPE)).alias("secrets")
    spans_df = _spans_by_row(documents_df, max_distance, SECRET_PATTERNS)
    return keys_df.join(spans_df, "row", "left").select("doc_id", secrets)


def redact_secrets(
    documents_df: DataFrame, max_distance: int = 200, length: str | None = None
) -> DataFrame:
    """Replace the value of each span that ``find_secrets`` reports with ``REDACTED``.

    An assigned secret is redacted to the end of its value, and URL hosts are left unchanged.
    Overlapping or adjacent values merge into one placeholder. All rows, null texts and other
    columns are preserved, except that the column named by ``length`` is recomputed for redacted
    texts. Only texts with a strong match, a secret or an identifier are shuffled.
    """
    row_col = unique_column_name(documents_df, "row")
    secrets_col = unique_column_name(documents_df, "secrets")
    spans_to_redact = F.filter("secrets", lambda span: span["kind"] != "url").alias(
        secrets_col
    )
    spans_df = _spans_by_row(
        documents_df, max_distance, (*SECRET_PATTERNS, _FULL_VALUE_PATTERN)
    )
    spans_df = spans_df.select(F.col("row").alias(row_col), spans_to_redact)
    flagged_df = documents_df.filter(_may_contain_secret()).join(
        spans_df, _row_key() == F.col(row_col), "left"
    )
    text = F.when(F.col(secrets_col).isNull(), F.col("text")).otherwise(
        _redact_spans(F.col(secrets_col))
    )
    redacted_df = flagged_df.withColumn("text", text)
    if length:
        updated_length = F.when(F.col(secrets_col).isNull(), F.col(length)).otherwise(
            F.length("text")
        )
        redacted_df = redacted_df.withColumn(length, updated_length)
    return documents_df.filter(~_may_contain_secret()).union(
        redacted_df.drop(row_col, secrets_col)
    )


def _row_key() -> Column:
    return F.struct("doc_id", F.xxhash64(sanitize_text("text")).alias("text_hash"))


def _may_contain_secret() -> Column:
    """Cheaply filter out most texts: every span matches or requires one of these patterns."""
    anchors = [
        kind
        for kind in SECRET_PATTERNS
        if not kind.needs or kind.role in ("secret", "identifier")
    ]
    text = sanitize_text("text")
    prefixed_regex = "|".join(kind.pattern for kind in anchors if kind.lead)
    # Every prefix contains ':' or '=', which are much cheaper to search for than the regex.
    is_candidate = (text.contains(":") | text.contains("=")) & text.rlike(
        prefixed_regex
    )
    for kind in anchors:
        if not kind.lead:
            is_candidate |= text.rlike(kind.value)
    return is_candidate


def _spans_by_row(
    documents_df: DataFrame, max_distance: int, kinds: Sequence[SecretPattern]
) -> DataFrame:
    candidates_df = materialize(
        _find_candidates(documents_df.filter(_may_contain_secret()), kinds)
    )
    is_weak = F.size("needs") > 0
    span = F.struct("start", "place", "kind", "value_start", "end").alias("span")
    confirmed_df = _join_nearby_complements(
        candidates_df.filter(is_weak), candidates_df, max_distance
    )
    reported_df = (
        candidates_df.filter(~is_weak)
        .select("row", span)
        .union(confirmed_df.select("row", span))
    )
    sorted_spans = F.transform(
        F.array_sort(F.collect_set("span")),
        lambda span: F.struct(
            span["kind"], span["start"], span["value_start"], span["end"]
        ),
    )
    return reported_df.groupBy("row").agg(
        sorted_spans.cast(_SPANS_TYPE).alias("secrets")
    )


def _find_candidates(
    documents_df: DataFrame, kinds: Sequence[SecretPattern]
) -> DataFrame:
    """Return one row per candidate match, with its offsets and scope index."""
    matches_by_kind = F.array(
        *[
            _match_lengths(kind, index)
            for index, kind in enumerate([*kinds, _SCOPE_BREAK_PATTERN])
        ]
    )
    matches_df = (
        documents_df.select(
            _row_key().alias("row"), sanitize_text("text").alias("text")
        )
        .select("row", F.inline(matches_by_kind))
        .select("row", "place", "kind", "role", "needs", F.posexplode("matches"))
        .repartition("row")
        .distinct()
    )
    match = F.col("col")
    kind_window = Window.partitionBy("row", "place").orderBy("pos")
    text_window = Window.partitionBy("row").orderBy("start")
    is_opaque = F.col("kind") == "opaque"
    return (
        matches_df.withColumn(
            "end", F.sum(match["gap"] + match["length"]).over(kind_window)
        )
        .withColumn("start", F.col("end") - match["length"])
        .withColumn("value_start", F.col("end") - match["value_length"])
        .filter(match["counts"])
        .withColumn(
            "scope",
            F.count_if(F.col("kind") == _SCOPE_BREAK_PATTERN.name).over(text_window),
        )
        # An opaque string that is just the value of another match must not confirm that match.
        .withColumn(
            "claimed_to",
            F.max(F.when(~is_opaque, F.col("end")).otherwise(0)).over(text_window),
        )
        .filter(~is_opaque | (F.col("claimed_to") <= F.col("start")))
        .filter(F.col("kind") != _SCOPE_BREAK_PATTERN.name)
        .drop("pos", "col", "claimed_to")
    )


def _match_lengths(kind: SecretPattern, kind_index: int) -> Column:
    """Return a pattern's metadata with its match and gap lengths, used to derive offsets."""

    def extract_group(group_index: int) -> Column:
        return F.regexp_extract_all("text", F.lit(kind.pattern), group_index)

    def measure_match(match: Column) -> Column:
        return F.struct(
            F.length(match["gap"]).alias("gap"),
            F.length(match["whole"]).alias("length"),
            F.length(match["value"]).alias("value_length"),
            match["value"].rlike(kind.check).alias("counts"),
        )

    gaps = F.split("text", kind.pattern)
    segments = F.arrays_zip(
        gaps.alias("gap"),
        extract_group(0).alias("whole"),
        extract_group(1).alias("value"),
    )
    matches = F.transform(
        F.filter(segments, lambda segment: segment["whole"].isNotNull()), measure_match
    )
    return F.struct(
        F.lit(kind_index).alias("place"),
        F.lit(kind.name).alias("kind"),
        F.lit(kind.role).alias("role"),
        F.array(*map(F.lit, kind.needs)).cast("array<string>").alias("needs"),
        F.when(F.col("text").rlike(kind.pattern), matches).alias("matches"),
    )


def _join_nearby_complements(
    weak_df: DataFrame, candidates_df: DataFrame, max_distance: int
) -> DataFrame:
    """Range-join weak matches to nearby matches that have a required role and the same scope.

    Offsets are binned to turn the range join into an equi-join. Matches that start in the same bin
    merge into one interval, so a weak match joins only a few rows however dense the text is.
    """

    def bin_index(offset_col: str) -> Column:
        return F.floor(F.col(offset_col) / max(max_distance, 1))

    intervals_df = (
        candidates_df.groupBy(
            "row",
            "scope",
            F.col("role").alias("need"),
            bin_index("start").alias("cell"),
        )
        .agg(
            (F.min("start") - max_distance).alias("low"),
            (F.max("end") + max_distance).alias("high"),
        )
        .withColumn("cell", F.explode(F.sequence(bin_index("low"), bin_index("high"))))
    )
    return (
        weak_df.withColumn("need", F.explode("needs"))
        .withColumn("cell", F.explode(F.sequence(bin_index("start"), bin_index("end"))))
        .join(intervals_df, ["row", "scope", "need", "cell"])
        .filter((F.col("start") <= F.col("high")) & (F.col("low") <= F.col("end")))
    )


def _redact_spans(spans: Column) -> Column:
    """Replace the spans' values with ``REDACTED``, in time linear in the length of the text."""

    def extract_unredacted_segments(utf32_text: Column) -> Column:
        # With starts and ends sorted separately, text is kept where an end precedes the next start.
        gaps = F.arrays_zip(
            F.array_prepend(F.array_sort(spans["end"]), -1).alias("low"),
            F.array_append(
                F.array_sort(spans["value_start"]), F.length(text) + 1
            ).alias("high"),
        )
        return F.transform(
            F.filter(gaps, lambda gap: gap["low"] < gap["high"]),
            lambda gap: extract_segment(utf32_text, gap),
        )

    def extract_segment(utf32_text: Column, gap: Column) -> Column:
        low = F.greatest(gap["low"], F.lit(0))
        encoded = F.substring(utf32_text, 4 * low + 1, 4 * (gap["high"] - low))
        return F.decode(F.concat(bom, encoded), "UTF-32")

    # Fixed-width UTF-32 allows direct indexing, whereas UTF-8 would be scanned from the start.
    text = sanitize_text("text")
    bom = F.lit(codecs.BOM_UTF32_BE)
    return F.array_join(
        evaluate_once(F.encode(text, "UTF-32"), extract_unredacted_segments), REDACTED
    )
