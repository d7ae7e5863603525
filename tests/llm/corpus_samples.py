"""Small documents that the tests of the corpus operators share. All texts are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row int, key string"


def document(doc_id, text, source="web", lang="en"):
    """One row; its last two columns have names that the operators use themselves."""
    return doc_id, text, lang, source, None if text is None else len(text), 7, "k"


def odd_texts() -> list[str | None]:
    """Null, empty, blank, repeated, very long and unusual texts."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgéß", k=rng.randint(1, 8))) for _ in range(300)]
    long = " ".join(rng.choices(words, k=6_000))
    return [None, None, "", " \t\n", "one", "One", "one ", "ÉTÉ", "éTÉ", "été", "\x1c\x85  x", "a.b 😀 c", long, long.upper(), long + "!", "x" * 5_000]


def odd_documents(spark, repeat: int = 1):
    rows = [document(i, t, source=[None, "a", "b", "ü"][i % 4]) for i, t in enumerate(odd_texts())]
    rows += [document(None, "no id"), document(None, None, source=None), document(3, "same id, other text")]
    return spark.createDataFrame(rows * repeat, SCHEMA)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
