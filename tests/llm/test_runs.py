"""Periodic runs against a search of every lag, word by word."""

import random

import numpy as np

from tablewright.llm import runs


def every_run(words, shortest=2):
    """Start, end and smallest period of all runs, by comparing every pair of words."""
    found = {}
    for lag in range(1, len(words) // 2 + 1):
        k = 0
        while k + lag < len(words):
            start = k
            while k + lag < len(words) and words[k] == words[k + lag]:
                k += 1
            if k - start >= lag and k + lag - start >= shortest:
                found.setdefault((start, k + lag), lag)
            k += 1
    return sorted(((start, end, lag) for (start, end), lag in found.items()), key=lambda r: (r[0], r[2]))


def word_lists():
    rng = random.Random(5)
    for k in range(900):
        n, kinds = rng.randint(1, 260), rng.choice([1, 2, 3, 50])
        if k % 6 == 0:
            yield [rng.randrange(kinds) for _ in range(n)]
        elif k % 6 == 1:
            block = [rng.randrange(kinds) for _ in range(rng.randint(1, 80))]
            yield [*range(90, 90 + rng.randint(0, 9)), *(block * 4)[:rng.randint(len(block), 4 * len(block))], *range(70, 75)]
        elif k % 6 == 2:
            # Two stretches of one short period that meet out of step.
            block = [rng.randrange(3) for _ in range(rng.randint(1, 6))]
            a, b = (block * 90)[:rng.randint(1, 90)], (block * 90)[rng.randint(0, len(block)):][:rng.randint(1, 90)]
            yield a + b + a * rng.randint(0, 1) + b * rng.randint(0, 1)
        elif k % 6 == 3:
            a, b = [0], [0, 1]
            while len(b) < n:
                a, b = b, b + a
            yield b[:n]
        elif k % 6 == 4:
            yield [i.bit_count() % 2 for i in range(n)]
        else:
            block = [0] * rng.randint(1, 60) + [1] * rng.randint(0, 2)
            yield (block * 4)[:n] + [7] + (block * 4)[:n][::-1]


def test_runs_equal_brute_force():
    for words in word_lists():
        assert [tuple(r) for r in runs.find_runs(np.array(words), len(words)).tolist()] == every_run(words), words


def test_one_word_very_often():
    assert runs.find_runs(np.zeros(300_000, np.int64), 300_000).tolist() == [[0, 300_000, 1]]


def test_texts_without_their_repeats(spark, corpus, prose):
    block = prose(40, 70)
    # Made-up odd texts: a chorus, white space of all kinds, one word again and again.
    odd = [f"a {block} {block}\t{block} b", "x\x0b\x0cx\r\n" * 40, " la" * 11, " la" * 12, "é\x1c " * 13, "  " * 14]
    df = corpus.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(odd, 1000)), "doc_id bigint, text string")).selectExpr("doc_id", "text", "1 as runs", "2 as starts")
    rows = runs.periodic_runs(df).collect()
    assert len(rows) == df.count() and all(r.starts == 2 for r in rows)
    for r in rows:
        words = (r.text or "").encode().split()
        want = every_run(words, runs.SHORTEST) if len(words) < 1000 else []
        assert [(x.start, x.start + x.length, x.period) for x in r.runs] == want
        gone = {k for start, end, period in want for k in range(start + period, end)}
        assert r.collapsed == b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
    assert {r.doc_id: len(r.runs) for r in rows if r.doc_id >= 1000} == {1000: 1, 1001: 1, 1002: 0, 1003: 1, 1004: 1, 1005: 1}
    assert runs.run_summary(df.limit(0)).count() == 0
