"""The corpus pipeline and the text operators on rows whose ids do not tell them apart."""

import pytest

import corpus_pipeline
from tablewright.llm import phrases, repeats, shingles, vectors


@pytest.fixture(scope="module")
def folder(spark, prose, tmp_path_factory):
    """A made-up table folder: copies, near copies, a shared passage, a test passage, missing and repeated ids, empty texts."""
    root = str(tmp_path_factory.mktemp("tables"))
    near = prose(1, 200).split()
    passage, question = prose(2, 60), prose(3, 30)
    rows = [
        (1, " ".join(near)), (2, " ".join(near)), (3, " ".join([*near[:150], "changed", *near[150:]])),
        (4, prose(4, 50) + " " + passage), (5, passage + " " + prose(5, 50)), (6, prose(6, 40) + " " + question + " " + prose(7, 40)),
        (None, prose(8, 80)), (None, prose(9, 80)), (None, question), (None, None), (None, ""), (None, " ".join(near)),
        (7, prose(10, 80)), (7, prose(10, 80)), (7, prose(11, 80)), (8, None), (8, None), (9, ""), (10, prose(12, 30000)),
    ]
    docs = [(k, text, "xx", None, len(text) if text is not None else None) for k, text in rows]
    spark.createDataFrame(docs, "doc_id bigint, text string, lang string, source string, n_chars bigint").repartition(3).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([("q", question), ("none", None)], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    spark.createDataFrame([(4, None, 0), (None, 1, 1), (5, 1, None)], "doc_id bigint, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


def stage_texts(spark, folder, name):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = dict(corpus_pipeline.STAGES)[name](spark, docs, folder)
    assert kept.columns == docs.columns
    return sorted((r.doc_id or 0, r.text or "") for r in kept.collect()), sorted((r.doc_id or 0, r.text or "") for r in docs.collect())


def test_one_document_of_each_group_stays(spark, folder, prose):
    kept, docs = stage_texts(spark, folder, "near_copies")
    near = prose(1, 200)
    gone = [(0, near), (2, near), (3, next(text for k, text in docs if k == 3)), (7, prose(10, 80))]
    assert sorted(kept + gone) == docs


def test_documents_with_test_passages_go(spark, folder, prose):
    kept, docs = stage_texts(spark, folder, "benchmark_passages")
    assert kept == [row for row in docs if prose(3, 30) not in row[1]] and len(docs) - len(kept) == 2


def test_repeated_rows_keep_their_text(spark, folder, prose):
    kept, docs = stage_texts(spark, folder, "repeated_passages")
    assert [row for row in kept if row[0] == 7] == [row for row in docs if row[0] == 7]
    assert (0, prose(8, 80)) in kept and (0, prose(1, 200)) not in kept and len(kept) == len(docs)
    assert prose(2, 60) not in dict(kept)[5]


def test_whole_pipeline(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    # The test passage without an id repeats one of document 6, so it is cut to nothing before that document goes.
    assert sorted(r.doc_id or 0 for r in rows) == [0, 0, 0, 0, 0, 1, 4, 5, 7, 7, 8, 8, 9, 10]
    assert sum(r.n_tokens == 0 for r in rows) == 6
    assert all(r.round_trip and r.n_tokens == len(r.token_ids) for r in rows)


def test_pipeline_on_empty_tables(spark, folder, tmp_path):
    for name in ("documents", "benchmark", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_rows_without_own_id_have_their_own_results(spark, folder, prose):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    groups = sorted((r.doc_id or 0, r.component_id or 0) for r in shingles.similarity_groups(docs).collect())
    assert groups == sorted([(0, 0)] * 5 + [(0, 1), (1, 1), (2, 1), (3, 1), (4, 4), (5, 5), (6, 6)] + [(7, 7)] * 3 + [(8, 8)] * 2 + [(9, 9), (10, 10)])
    found = phrases.contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    assert found.count() == docs.count()
    assert sorted((r.doc_id or 0, r.n_words, r.n_hit) for r in found.where("contaminated").collect()) == [(0, 30, 30), (6, 110, 30)]
    assert repeats.remove_repeats(docs).where("doc_id = 7 and n_removed > 0").count() == 0
    rows = [(None, [1.0, 0.0], 1), (3, [1.0, 0.0], 1), (3, [0.0, 1.0], 1), (None, [0.0, -1.0], 1), (5, [0.0, 1.0], 1)]
    got = vectors.similar_vectors(spark.createDataFrame(rows, "vec_id int, embedding array<float>, label int")).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id or 0, r.kept) for r in got) == [(0, 0, 0, False), (0, 1, 3, False), (3, 1, 3, True), (3, 1, 3, True), (5, 1, 3, False)]


def test_stages_keep_columns_of_any_name(spark, folder):
    names = ["_id", "_n", "_key", "starts", "kept", "n_removed", "toxicity", "others", "score"]
    docs = spark.read.parquet(f"{folder}/documents.parquet").selectExpr("*", *[f"concat('{name} ', doc_id) as {name}" for name in names])
    for stage, apply in corpus_pipeline.STAGES[:-1]:
        kept = apply(spark, docs, folder)
        assert kept.columns == docs.columns
        rows = kept.collect()
        assert len(rows) > 5, stage
        for r in rows:
            assert all(r[name] == (None if r.doc_id is None else f"{name} {r.doc_id}") for name in names), stage
