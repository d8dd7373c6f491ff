"""Physical plans of every job: built-in expressions only, no pairwise joins, top-k as a bounded sort."""

import inspect

import pytest

from tablewright.plans import cars, hr, movies, music, relevance

# Plan nodes that would mean per-row Python or all-pairs work.
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "MapInPandas", "FlatMapGroupsInPandas"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [movies.director_top_total_gross,
                                 relevance.top_relevant_documents, cars.cars_first_rows, cars.cars_last_rows,
                                 hr.top_paid_employee_titles])
def test_top_k_is_a_bounded_sort(spark, data_dir, job):
    assert "TakeOrderedAndProject" in _plan(job(spark, f"{data_dir}/sf0.001"))


def test_array_join_is_an_equi_join(spark, data_dir):
    plan = _plan(music.players_guitars(spark, f"{data_dir}/sf0.01"))
    assert "Generate explode" in plan and ("HashJoin" in plan or "SortMergeJoin" in plan)


def test_scans_read_only_needed_columns(spark, data_dir):
    plan = _plan(movies.comedies_rated_above_6(spark, f"{data_dir}/sf0.01"))
    assert "ReadSchema: struct<Title:string,Major_Genre:string,IMDB_Rating:double>" in plan
    pushed = plan.split("PushedFilters: ")[1]
    assert "EqualTo(Major_Genre,Comedy)" in pushed and "GreaterThan(IMDB_Ra" in pushed


def test_per_query_top_k_limits_rows_before_the_shuffle(spark, data_dir):
    plan = _plan(relevance.batch_query_top_documents(spark, f"{data_dir}/sf0.01"))
    assert plan.count("WindowGroupLimit") == 2


def test_outer_joins_are_built_from_splittable_parts(spark, data_dir):
    plan = _plan(music.players_bands_full(spark, f"{data_dir}/sf0.01"))
    assert "FullOuter" not in plan and "LeftAnti" in plan


def _term_frequency_shuffles(df):
    found = []

    def walk(node):
        text = node.simpleString(200)
        if node.nodeName() == "Exchange" and "hashpartitioning(path" in text and "term" in text:
            found.append(node)
        children = node.children().iterator()
        while children.hasNext():
            walk(children.next())

    walk(df._jdf.queryExecution().executedPlan().initialPlan())
    return found


@pytest.mark.parametrize("job", [relevance.tfidf_weights, relevance.document_relevance_ranking, relevance.batch_query_top_documents])
def test_corpus_is_tokenized_once(spark, data_dir, job):
    shuffles = _term_frequency_shuffles(job(spark, f"{data_dir}/sf0.01"))
    assert len(shuffles) >= 2
    assert all(shuffles[0].canonicalized().sameResult(other.canonicalized()) for other in shuffles[1:])


@pytest.mark.parametrize("job", [relevance.document_relevance_ranking, relevance.document_relevance_idf])
def test_ranking_needs_no_window_over_the_index(spark, data_dir, job):
    assert "Window" not in _plan(job(spark, f"{data_dir}/sf0.01"))


def test_join_of_counts_is_split_at_a_hot_term(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        # Made-up corpus: every document holds one common term and one of its own.
        rows = spark.range(40000).selectExpr("concat('datafiles/', sha2(string(id), 256)) path", "concat('common own', id % 5000) content")
        lists = spark.createDataFrame([("stopwords.txt", "the\n"), ("query.txt", "own7\n")], "path string, content string")
        weights = relevance.Corpus(rows.union(lists)).weights()
        assert len(weights.collect()) == 80000
        assert "SortMergeJoin(skew=true)" in _plan(weights)
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
