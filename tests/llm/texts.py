"""Small document tables, made up for the tests."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    rows = [(i, t, "en", "made up", None if t is None else len(t)) for i, t in zip(ids, texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(words: int, seed: int, vocabulary: int = 300) -> str:
    """Invented words, separated by changing white space."""
    rng = random.Random(seed)
    return "".join(f"w{rng.randrange(vocabulary)}{rng.choice([' ', ' ', chr(10), chr(9) + ' '])}" for _ in range(words))
