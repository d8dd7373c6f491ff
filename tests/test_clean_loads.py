"""The movie catalogue and the job history on small made-up rows."""

import datetime as dt

from tablewright.plans import hr, movies
from tablewright.workspace import fresh_dir


def test_movie_catalogue(spark):
    rows = [
        ("A", "5-Feb-67", "Drama"), ("A", "1967-02-05", " drama "), ("A", "February 5, 1967", "DRAMA"), ("B", None, "Drama"),
        ("C", "31-Feb-67", "drama"), ("C", "31-Feb-67", "drama"), ("D", "soon", None), ("E", "", "Jazz"), ("F", None, "jazz"), ("G", None, None),
    ]
    clean, bad = movies.load_movies(spark.createDataFrame(rows, "Title string, Release_Date string, Major_Genre string"), fresh_dir(spark, "movies-test"))
    assert {tuple(r) for r in clean.collect()} == {("A", dt.date(1967, 2, 5), "drama"), ("B", None, "drama"), ("F", None, "Jazz"), ("G", None, None)}
    assert clean.count() == 4
    assert sorted((tuple(r) for r in bad.collect()), key=str) == sorted([rows[4], rows[5], rows[6], rows[7]], key=str)


def test_job_history(spark):
    day = lambda n: dt.date(2020, 1, n)
    salaries = [(1, 10, day(1), day(9)), (1, 20, day(3), day(5)), (1, 10, day(9), day(12)), (1, 99, day(7), day(7)), (2, 5, day(1), None)]
    titles = [(1, "clerk", day(2), day(12)), (1, "chief", day(14), day(15)), (1, "boss", day(14), day(16))]
    got = hr.job_history(
        spark.createDataFrame(salaries, "emp_no bigint, salary int, from_date date, to_date date"),
        spark.createDataFrame(titles, "emp_no bigint, title string, from_date date, to_date date"),
    )
    assert {tuple(r) for r in got.collect()} == {
        (1, day(1), day(2), None, 10), (1, day(2), day(3), "clerk", 10), (1, day(3), day(5), "clerk", 20),
        (1, day(5), day(12), "clerk", 10), (1, day(14), day(16), "boss", None), (2, day(1), dt.date(9999, 1, 1), None, 5),
    }
