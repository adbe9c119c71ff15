"""Small corpora for the tests, made up of random words, and a plain way to group linked rows."""

import random

WORDS = [a + b + c for a in ("ba", "Ko", "mi", "tu") for b in ("n", "ré", "st", "l")
         for c in ("a", "o", "er", "ing", "en", "y")]
CLASHING = "digest string, keep_id long, chunk int, document string, score double, fingerprint long"
EXTRA = ("x", 1, None, "y", 0.5, 7)


def sentence(rnd: random.Random, n: int) -> str:
    return " ".join(rnd.choice(WORDS) for _ in range(n))


def odd_texts(rnd: random.Random) -> list[str | None]:
    """Null, empty, blank, very short and long texts, ties and other white space."""
    return [None, "", " ", "\n\t", "a", "a", "A", "a b", "a\x0bb", "a b", "日本語 текст 🙂",
            "x\x1fabc !\x1c\x1d? \x1e abc\x1f", sentence(rnd, 5000), "x" * 5000]


def documents(spark, rows):
    """``doc_id`` and ``text`` beside columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, *EXTRA) for i, t in rows],
                                 f"doc_id long, text string, {CLASHING}").repartition(3)


def grouped(nodes, links) -> dict:
    """The least node that each one reaches."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}
