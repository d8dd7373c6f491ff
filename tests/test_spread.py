"""Work per key is dealt to more tasks when there are more rows."""

import datetime as dt

from tablewright.plans import hr
from tablewright.sources import tables


def test_job_history(spark, monkeypatch):
    monkeypatch.setattr(tables, "TASK_ROWS", 10)
    day = dt.date(2000, 1, 1)
    salaries = spark.createDataFrame([(e, 100, day, None) for e in range(200)], "emp_no bigint, salary int, from_date date, to_date date")
    titles = spark.createDataFrame([(e, "Clerk", day, None) for e in range(200)], "emp_no bigint, title string, from_date date, to_date date")
    history = hr.job_history(salaries, titles)
    assert history.rdd.getNumPartitions() == 41 and history.count() == 200
