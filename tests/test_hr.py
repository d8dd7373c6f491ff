"""Plans and small worked cases of the HR jobs."""

import datetime as dt

from tablewright.plans import hr


def test_top_paid_uses_take_ordered(spark, sf001):
    plan = hr.top_paid_employee_titles(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_peak_salary_drops_employees_without_salary(spark):
    d = dt.date(2000, 1, 1)
    emps = spark.createDataFrame(
        [(1, d, "A", "B", "M", d), (2, d, "C", "D", "F", d)],
        "emp_no bigint, birth_date date, first_name string, last_name string, gender string, hire_date date",
    )
    sal = spark.createDataFrame([(1, 10, d, d), (1, 30, d, d), (3, 99, d, d)], "emp_no bigint, salary int, from_date date, to_date date")
    rows = hr.peak_salary(emps, sal).collect()
    assert [(r.emp_no, r.maxSalary) for r in rows] == [(1, 30)]
