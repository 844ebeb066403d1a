"""Small made-up documents, with the cases that real tables have too."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, key string, first string"
WORDS = "river stone lamp green under window paper seven quiet morning bread table winter yellow engine letter".split()


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + r.choice("abcdefgh") for _ in range(n))


def documents() -> list[tuple]:
    """Copies, near copies, shared passages, repeated rows, nulls, empty and long texts.
    Two columns have the names of columns that the operators use inside."""
    base, passage = prose(1, 120), prose(2, 40)
    words = base.split()
    texts = [
        base, base, " ".join([*words[:60], "changed", *words[61:]]), prose(3, 50) + "\n" + passage, passage + "\t" + prose(4, 30),
        "", None, "two words", "two words", "a " * 60, "a " * 60 + "b", prose(5, 3000), prose(5, 3000) + " end", "Éa ça\x0bîs 東京 " * 8,
        " \n ", passage[3:], "x" * 200, "y" + "x" * 200, base.upper(),
    ]
    rows = [(i * 3 % 19, t, "en", "k", "f") for i, t in enumerate(texts)]
    return [*rows, rows[0], (None, base, None, None, None), (None, None, None, None, None)]


def frame(spark, rows=None, parts: int = 3):
    return spark.createDataFrame(documents() if rows is None else rows, SCHEMA).repartition(parts)
