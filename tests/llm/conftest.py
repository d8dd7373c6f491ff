"""Builders of the small made-up tables that the text operators are tested on."""

import random

import pytest


@pytest.fixture(scope="session")
def prose():
    """``prose(seed, n)``: ``n`` invented words, the same for the same seed."""
    parts = ["ka", "lo", "mi", "ter", "sun", "vé", "dro", "pel", "an", "ish"]

    def make(seed: int, n: int) -> str:
        rng = random.Random(seed)
        return " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n))

    return make


@pytest.fixture(scope="session")
def corpus(spark, prose):
    """Documents with copies, near copies, shared passages, odd texts and a column named like an operator's own."""
    base, shared = prose(1, 120).split(), prose(2, 40)
    texts = [" ".join(base), " ".join(base), " ".join(base[:60] + ["changed"] + base[60:]), " ".join(base[::-1])]
    texts += [None, "", " \t\n", "one two", "One  TWO", "!", "é" * 300, "x" * 500, prose(3, 50) + "\n" + shared, shared + "\n" + prose(4, 50), prose(5, 4000)]
    texts += [" ".join(base[k:] + prose(100 + k, k).split()) for k in range(0, 30, 3)]
    rows = [(k * 3 + 1, text, k) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, score int").repartition(3)
