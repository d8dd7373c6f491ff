"""Odd values in raw feeds, on small made-up lines."""

from pyspark.sql import functions as F

from tablewright.operators.tfidf import query_terms_of
from tablewright.plans.movies import release_date, release_year_stats
from tablewright.plans.relevance import QUERY_TERMS_SQL, query_terms
from tablewright.sources.json_lines import parse_records, read_records


def test_a_line_holds_one_object_and_text_fields_hold_text(spark):
    lines = {
        '{"Name":"a"}': ("a", None), "{'Name':'b]'}": ("b]", None), '{"Name":null,"Size":3}': (None, None),
        '{"Name":"a"}{"Name":"b"}': (None, "malformed"), '{"Name":"a"},{"Name":"b"}': (None, "malformed"),
        '{"Name":"a"} trailing': (None, "malformed"), '{"Name":"a"}] x': (None, "malformed"), '{"Name":"a"}} x': (None, "malformed"),
        '[{"Name":"a"}]': (None, "malformed"), '{"Name":{"x":1},"Size":1}': (None, "type"), '{"Name":["x"]}': (None, "type"), '{"Name":5}': (None, "type"),
    }
    df = spark.createDataFrame([(line,) for line in lines], "value string")
    got = {r.value: (r.Name, r._reason) for r in parse_records(df, "Name string, Size bigint").collect()}
    assert got == lines
    assert [r.Name for r in read_records(df, "Name string, Size bigint").collect()] == [name for name, _ in lines.values()]


def test_release_dates(spark):
    dates = {
        "5-Feb-67": "1967-02-05", "05-feb-29": "2029-02-05", "1-JAN-30": "1930-01-01", "1967-02-05": "1967-02-05", " February 5, 1967 ": "1967-02-05",
        "31-Feb-67": None, "Feb 5, 1967": None, "5-Fbr-67": None, "1967": None, "": None, None: None, "February 30, 1999": None, "1967-13-01": None,
        "5-Feb-67\n": None, "1967-02-05\n": None, "February 5, 1967\n": None,
    }
    df = spark.createDataFrame([(d,) for d in dates], "d string")
    assert {r.d: r.x and str(r.x) for r in df.select("d", release_date(F.col("d")).alias("x")).collect()} == dates


def test_query_lines(spark, same_rows, tmp_path):
    contents = {"query.txt": "Alpha\n\nbeta,  b", "queries/1": "\n", "queries/2": " x\r\n \t \n", "queries/3": "", "datafiles/1": "alpha", "stopwords.txt": "the"}
    files = spark.createDataFrame(list(contents.items()), "path string, content string")
    got = {(r.path, r.term) for r in query_terms_of(files.where("path like 'quer%'"), key="path").collect()}
    assert got == {("query.txt", t) for t in ("alpha", "", "beta,", "b")} | {("queries/1", ""), ("queries/2", ""), ("queries/2", "x")}
    files.coalesce(1).write.parquet(f"{tmp_path}/files")
    next((tmp_path / "files").glob("part-*.parquet")).rename(tmp_path / "text_files.parquet")
    same_rows(query_terms(spark, str(tmp_path)), QUERY_TERMS_SQL, str(tmp_path))


def test_release_year_stats(spark):
    rows = [("5-Feb-67", 6.0, 1, 2), ("1967-12-31", None, 5, None), ("June 1, 1967", 8.0, 10, 20), ("soon", None, None, 1)]
    df = spark.createDataFrame(rows, "Release_Date string, IMDB_Rating double, US_Gross bigint, Worldwide_Gross bigint")
    assert {tuple(r) for r in release_year_stats(df).collect()} == {(1967, 3, 7.0, 33), (None, 1, None, None)}
