"""Small corpora for the tests, made up from invented words."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, position string, spans string"


def words(seed: int, n: int, kinds: int = 300) -> list[str]:
    rng = random.Random(seed)
    return ["w%x" % rng.randrange(kinds) for _ in range(n)]


def odd_texts() -> list:
    """Texts at the edges: null, empty, white space, signs only, one word, a very long one, repeats."""
    return [None, "", "  \n\t ", "?!. -- 12", "Word", "two words", "é ß ñ", " ".join(words(5, 60_000)), "a\n" * 50, "x y z " * 400]


def documents(spark, texts: list, repeat: int = 1):
    """A table of documents with further columns whose names jobs also use."""
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}" if i % 5 else None, len(t or ""), "own", "own", "own") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows * repeat, SCHEMA)


def near_copies(seed: int = 1) -> list[str]:
    """Families of texts with edits of growing size, exact copies among them."""
    rng, out = random.Random(seed), []
    for family in range(12):
        base = words(100 + family, rng.choice([2, 3, 9, 30, 80, 200]), 5000)
        for copy in range(rng.randrange(1, 9)):
            own = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) * copy // 80)):
                own[rng.randrange(len(own))] = "new%d" % rng.randrange(10**6)
            out.append(" ".join(own))
    return out + out[:5]
