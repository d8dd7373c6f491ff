"""Near terms, copies as plain files and guitars owned together, against brute force."""

import random
from collections import Counter
from itertools import combinations

from tablewright.operators.spelling import near_terms
from tablewright.plans.music import sets_owned_together
from tablewright.plans.relevance import copy_as_files


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_near_terms(spark):
    rng = random.Random(4)
    word = lambda n: "".join(rng.choices("abé🙂", k=rng.randint(0, n)))
    terms = {word(9) for _ in range(700)} | {"", "a", "ab", "wind,", "window"}
    asked = {word(9) for _ in range(60)} | {"", "b", "wind", "windwo", "x" * 40}
    want = {(a, t, edits(a, t), len(t)) for a in asked for t in terms if edits(a, t) <= 2}
    df = spark.createDataFrame([(t, len(t)) for t in terms], "term string, df int")
    got = near_terms(spark.createDataFrame([(a,) for a in asked], "term string"), df).collect()
    assert len(got) == len(want) and {(r.asked, r.term, r.edits, r.df) for r in got} == want


def test_files_hold_exactly_their_text(spark, tmp_path):
    texts = {"a/b.txt": "one\r\ntwo\rthree\n", "..": "", "c:\n*?": "\n\n", "é": "🙂 no end", "same": "🙂 no end"}
    df = spark.createDataFrame(list(texts.items()), "path string, content string").repartition(3)
    got = {r.path: (r.n_lines, r.n_bytes) for r in copy_as_files(df, f"{tmp_path}/copy").collect()}
    assert got == {path: (lines, len(texts[path].encode())) for path, lines in zip(texts, (3, 0, 2, 1, 1))}
    written = sorted(p.read_bytes() for p in (tmp_path / "copy").iterdir() if not p.name.startswith("."))
    assert written == sorted(t.encode() for t in texts.values())


def test_guitars_owned_together(spark):
    # Made-up players: repeated and missing ids, and nine who own the same seven guitars.
    rng = random.Random(6)
    owned = [[g if rng.random() < 0.95 else None for g in rng.choices(range(12), k=rng.randint(0, 6))] for _ in range(300)]
    owned += [list(range(20, 27))] * 9 + [None, [], [1], [30, 31]] + [[40, 41]] * 4 + [[50, 51]] * 5
    counts = Counter(s for own in owned for n in range(2, 9) for s in combinations(sorted({g for g in own or [] if g is not None}), n))
    df = spark.createDataFrame([(own,) for own in owned], "guitars array<bigint>")
    got = sets_owned_together(df, 5).collect()
    want = {s: n for s, n in counts.items() if n >= 5}
    assert len(got) == len(want) and {tuple(r.guitars): r.n_players for r in got} == want
    assert sets_owned_together(df.limit(3), 5).count() == 0 and sets_owned_together(df.limit(0), 5).count() == 0
