"""Small synthetic text corpora for tests."""

import random

from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]
_STOP_WORDS = "the of and to in a is that for it".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "salt salts score kept keep block epoch position origin n_tokens weight start end span digest file row bytes"
    " component hub size lot winner n_rows rejected_id drawn_id toxic item_id answer shard ranges"
).split()


def words(seed: int, count: int) -> list[str]:
    """Generate random words, of which about a third are stop words and the rest rarely repeat."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(_STOP_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(count)
    ]


def generate_text(seed: int, n_sentences: int = 8, sentence_words: int = 10) -> str:
    """Generate sentences with equal word counts, each followed by a space."""
    tokens = words(seed, n_sentences * sentence_words)
    return "".join(
        " ".join(tokens[start : start + sentence_words]).capitalize() + ". "
        for start in range(0, len(tokens), sentence_words)
    )


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a multi-partition DataFrame of the texts in reverse order, using each list index as the ``doc_id``."""
    return spark.createDataFrame(
        list(enumerate(texts))[::-1], "doc_id bigint, text string"
    ).coalesce(3)


def collect_sorted_by_id(df: DataFrame) -> list:
    """Collect the rows and sort them by ``doc_id``, nulls first."""
    return sorted(df.collect(), key=lambda row: (row.doc_id is not None, row.doc_id))


LONG_TEXT = generate_text(1, 12_000)
EDGE_CASE_ROWS = [
    (None, generate_text(2), "web"),
    (-5, generate_text(3), None),
    (1, None, "web"),
    (2, "", "web"),
    (3, LONG_TEXT, "books"),
    (4, generate_text(4), "web"),
    (4, generate_text(4), "web"),
    (2**62, generate_text(3), "web"),
]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create documents with nulls, empty and very long texts, duplicate rows and texts, and conflicting columns."""
    df = spark.createDataFrame(
        EDGE_CASE_ROWS, "doc_id bigint, text string, source string"
    ).coalesce(2)
    return df.selectExpr(
        "*", "'x' AS `odd.name`", *(f"'x' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )
