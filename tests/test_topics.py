"""Main topics against the exact singular vectors of small corpora."""

import random

import numpy as np
import pytest

from tablewright.operators import topics
from tablewright.plans import relevance
from tablewright.sources.tables import materialize, read_table
from tablewright.workspace import fresh_dir


def check_topics(spark, weights, docs, folder, n_topics=10):
    found = relevance.place_on_topics(weights, docs, folder, n_topics).collect()
    entries = weights.collect()
    paths, terms = sorted(r.path for r in docs.collect()), sorted({e.term for e in entries})
    row, column = {p: i for i, p in enumerate(paths)}, {t: i for i, t in enumerate(terms)}
    matrix = np.zeros((len(paths), len(terms)))
    for e in entries:
        matrix[row[e.path], column[e.term]] = e.weight
    n = min(n_topics, len(terms))
    directions, strengths = np.zeros((len(terms), n)), np.full((len(paths), n), np.nan)
    for t in spark.read.parquet(f"{folder}/topics").collect():
        directions[column[t.term], t.topic - 1] = t.weight
    for f in found:
        strengths[row[f.path], f.topic - 1] = f.strength
    assert len(found) == len(paths) * n
    assert np.allclose(directions.T @ directions, np.eye(n), atol=1e-9)
    assert np.allclose(matrix @ directions, strengths, atol=1e-9)
    kept = (strengths**2).sum(axis=0)
    best = np.linalg.svd(matrix, compute_uv=False)[:n] ** 2
    assert kept.sum() >= 0.98 * best.sum(), kept.sum() / best.sum()
    assert (np.diff(kept) <= 1e-9).all()
    return kept.sum() / best.sum() if best.sum() else 1.0


def test_topics_of_the_corpus(spark, sf001, tmp_path):
    corpus = relevance.Corpus(read_table(spark, sf001, "text_files"))
    weights = corpus.normalized().selectExpr("path", "term", "nweight as weight")
    print(check_topics(spark, weights, corpus.docs, f"{tmp_path}/topics"))


@pytest.mark.parametrize("rows", [
    [("a", "x", 1.0), ("b", "x", 0.6), ("b", "y", 0.8)],
    [("a", f"t{i}", 0.25) for i in range(16)] + [("b", f"t{i}", 0.25) for i in range(16)],
    [("a", "x", 0.0), ("b", "y", 0.0), ("b", "z", 0.0)],
], ids=["fewer terms than topics", "one direction only", "no weight at all"])
def test_few_directions(spark, tmp_path, rows):
    docs = spark.createDataFrame([("a",), ("b",), ("empty",)], "path string")
    check_topics(spark, spark.createDataFrame(rows, "path string, term string, weight double"), docs, f"{tmp_path}/topics")


def test_no_terms(spark, tmp_path):
    docs = spark.createDataFrame([("empty",)], "path string")
    check_topics(spark, spark.createDataFrame([], "path string, term string, weight double"), docs, f"{tmp_path}/topics")


def test_rows_stay_in_their_blocks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(topics, "BLOCK_ENTRIES", 50)
    rng = random.Random(2)
    rows = [(f"d{d}", f"t{t}", rng.random()) for d in range(40) for t in rng.sample(range(60), 10)]
    weights = spark.createDataFrame(rows, "path string, term string, weight double")
    check_topics(spark, weights, weights.select("path").distinct(), f"{tmp_path}/topics")

    matrix = topics.BlockedMatrix(weights, "path", "term", "weight", lambda df: materialize(df, fresh_dir(spark, "blocks")))
    assert matrix.rows.rdd.getNumPartitions() == 9
    ones = spark.createDataFrame([(f"t{t}", [1.0]) for t in range(60)], "term string, v array<double>")
    product = matrix.multiply_and_back(ones, 1)
    # Only the vectors are sent to the blocks, not the rows once more.
    plan = product._jdf.queryExecution().executedPlan().toString()
    assert sum("hashpartitioning(block" in line and "ENSURE_REQUIREMENTS" in line for line in plan.splitlines()) == 1
    sums, back = {}, {}
    for d, t, w in rows:
        sums[d] = sums.get(d, 0.0) + w
    for d, t, w in rows:
        back[t] = back.get(t, 0.0) + w * sums[d]
    assert {r.term: r.v[0] for r in product.collect()} == pytest.approx(back)
    matrix.release()
