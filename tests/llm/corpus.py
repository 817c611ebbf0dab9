"""Small synthetic test corpora. All insults and credentials are fake."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"

_SYLLABLES = (
    "ba",
    "ché",
    "do",
    "fin",
    "gar",
    "hu",
    "jo",
    "kel",
    "mi",
    "nö",
    "pra",
    "su",
    "tev",
)
INSULTS = ("zorgface", "blurtwit", "snarfhead")


def prose(seed: int, words: int = 120) -> str:
    """Generate multi-line text made of sentences of random synthetic words."""
    rng = random.Random(seed)
    separators = [" "] * 16 + [", ", ". ", ". ", ".\n"]
    random_words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(words)
    )
    return "".join(word + rng.choice(separators) for word in random_words).strip()


def make_toxic_text(seed: int, words: int = 120) -> str:
    """Generate prose with two insults inserted at random positions."""
    rng = random.Random(seed)
    tokens = prose(seed, words).split(" ")
    for insult in rng.choices(INSULTS, k=2):
        tokens.insert(rng.randrange(len(tokens)), insult)
    return " ".join(tokens)


# Exceeds the slice size that tasks use to process text.
VERY_LONG_TEXT = prose(-1, 400_000)
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "ÉÀ İ ß 漢字かな 🙂🙂\x00 nb\xa0sp \x1c\x85\u2003 é",
    "it's  I'LL they'll\n\n\n x \n 12 345,6 <|endoftext|>   ",
    "same line\nsame line\n\n \n \nsame line\r\nsame line",
    "a b c d e f g h " * 3 + "# * $ % & | < >",
    "z" * 5000,
    prose(1),
    prose(1),
    VERY_LONG_TEXT,
)


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from texts, with sequential ids starting at 0."""
    rows = [
        (doc_id, text, "xx", "made up", text and len(text) or 0)
        for doc_id, text in enumerate(texts)
    ]
    return create_df(spark, DOCUMENTS_SCHEMA, rows)


def with_conflicting_columns(rows: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's output or temporary columns."""
    common_names = ("_result", "_row", "_id", "row", "key", "label", "count", "a.b")
    return rows.withColumns({name: F.lit("theirs") for name in (*common_names, *names)})
