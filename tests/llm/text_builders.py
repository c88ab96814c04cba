"""Made-up documents for the tests of the text operators."""

import random

DOCS = "doc_id long, text string, lang string, source string, ids string, score string"


def documents(spark, texts, lang=None, source="web"):
    """Rows with extra columns whose names clash with those the operators add."""
    langs = lang or ["en"] * len(texts)
    return spark.createDataFrame([(i, text, langs[i], source, "old", "old") for i, text in enumerate(texts)], DOCS)


def prose(chance, words, n):
    return " ".join(chance.choice(words) for _ in range(n))


def words_of(letters, n=80, seed=3):
    chance = random.Random(seed)
    return ["".join(chance.choices(letters, k=chance.randrange(3, 8))) for _ in range(n)]
