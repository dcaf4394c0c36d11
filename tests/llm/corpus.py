"""Small synthetic corpora for the tests."""

import random

from pyspark.sql import DataFrame, SparkSession

from curbcast.llm.tables import SCHEMAS
from curbcast.session import create_small_df

SYLLABLES = {
    "north": "ka ko ri ten sul vik na tor el mund ha be".split(),
    "south": "la mo ció pe dra güe so ña bi llo ar fu".split(),
    "east": "да ни ко ст ра ве лю жи мо ть че бы".split(),
}


def prose(seed: int, words: int = 80, language: str = "north") -> str:
    rng = random.Random(seed)
    random_words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(words)
    )
    return " ".join(
        word + rng.choice(["", "", "", "", "", "", ",", "."]) for word in random_words
    )


def edited(text: str, position: int, replacement: str = "edited") -> str:
    words = text.split(" ")
    words[position] = replacement
    return " ".join(words)


def documents(spark: SparkSession, texts, **columns) -> DataFrame:
    """Create a documents DataFrame with IDs starting at 0. `lang` and `source` may each be passed as a list."""
    nulls = [None] * len(texts)
    rows = zip(
        range(len(texts)),
        texts,
        columns.get("lang", nulls),
        columns.get("source", nulls),
        nulls,
        strict=True,
    )
    return create_small_df(spark, rows, SCHEMAS["documents"])


def collect_sorted_values(df: DataFrame, column: str, key: str = "doc_id") -> list:
    return [
        value
        for _, value in sorted(df.select(key, column).collect(), key=lambda row: row[0])
    ]
