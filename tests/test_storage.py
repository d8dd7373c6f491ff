"""Landing, replacing and merging stored tables."""

import uuid

import pytest
from pyspark.sql import functions as F

from tablewright.plans import relevance
from tablewright.sources.tables import land_split, replace_table
from tablewright.streaming.partials import merge_partials
from tablewright.workspace import fresh_dir


def test_merge_partials_ignores_a_replayed_batch(spark):
    out = fresh_dir(spark, "partials-test")
    schema = "rating string, count bigint, batch_id bigint"
    spark.createDataFrame([("4", 3, 0), (None, 1, 0)], schema).write.parquet(out)
    # Batch 1 is written twice, as after a failure between its write and its commit.
    spark.createDataFrame([("4", 2, 1), ("5", 7, 1)], schema).write.mode("append").parquet(out)
    spark.createDataFrame([("4", 2, 1), ("5", 7, 1)], schema).write.mode("append").parquet(out)
    merged = {r.rating: r["count"] for r in merge_partials(spark, out, ["rating"], ["count"], schema).collect()}
    assert merged == {"4": 5, "5": 7, None: 1}


def test_land_split_writes_both_sides_once(spark):
    rows = spark.createDataFrame([(1, "a", True), (2, "b", False), (3, "c", True)], "k int, v string, ok boolean")
    good, bad = land_split(rows, F.col("ok"), ["k", "v"], ["v"], fresh_dir(spark, "land-test"))
    assert sorted(tuple(r) for r in good.collect()) == [(1, "a"), (3, "c")]
    assert [tuple(r) for r in bad.collect()] == [("b",)]


def test_rebuilt_index_replaces_the_table(spark):
    # Made-up corpus files.
    files = spark.createDataFrame(
        [("datafiles/a", "red fox"), ("datafiles/b", "blue fox"), ("stopwords.txt", "the\n"), ("query.txt", "fox\n")],
        "path string, content string",
    )
    name = "index_" + uuid.uuid4().hex[:8]
    first = relevance.build_index(files, fresh_dir(spark, "index-test"), name)
    assert first.count() == 4
    smaller = files.where(F.col("path") != "datafiles/b")
    second = relevance.build_index(smaller, fresh_dir(spark, "index-test"), name)
    assert sorted((r.path, r.term) for r in spark.table(name).collect()) == sorted((r.path, r.term) for r in second.collect())
    assert spark.table(name).count() == 2


def test_replace_table_without_a_name_reads_the_folder(spark):
    df = spark.range(5).withColumnRenamed("id", "x")
    assert replace_table(df, fresh_dir(spark, "plain-test")).count() == 5


def test_replace_table_refuses_a_managed_table(spark):
    name = "managed_" + uuid.uuid4().hex[:8]
    spark.range(3).write.saveAsTable(name)
    with pytest.raises(ValueError, match="managed"):
        replace_table(spark.range(2), fresh_dir(spark, "refuse-test"), name)
    assert spark.table(name).count() == 3
