"""HR jobs over employees, salaries, titles and department managers.

Salary facts are reduced per employee before any join (``groupBy`` plans a
map-side partial aggregate), and the aggregate's output is already hashed on
``emp_no``, so the following join on ``emp_no`` reuses that partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.operators.joins import exists_join
from tablewright.operators.ranking import top_k
from tablewright.sources.jdbc import extract_tables
from tablewright.sources.tables import read_table, spread

# End date that marks a current salary or title period.
CURRENT_PERIOD_END = dt.date(9999, 1, 1)

EMPLOYEE_COLUMNS = ["emp_no", "birth_date", "first_name", "last_name", "gender", "hire_date"]


def max_salary(salaries: DataFrame) -> DataFrame:
    """Highest salary ever paid, per employee."""
    return salaries.groupBy("emp_no").agg(F.max("salary").alias("maxSalary"))


def peak_salary(employees: DataFrame, salaries: DataFrame) -> DataFrame:
    """Employees with their highest salary; employees without salary rows drop out."""
    return employees.select(*EMPLOYEE_COLUMNS).join(max_salary(salaries), "emp_no", "inner")


def title_latest_date(titles: DataFrame) -> DataFrame:
    """Latest end date of every (employee, title) held."""
    return titles.groupBy("emp_no", "title").agg(F.max("to_date").alias("latest_to_date"))


def employee_max_salary(spark: SparkSession, root: str) -> DataFrame:
    return max_salary(read_table(spark, root, "salaries"))


EMPLOYEE_MAX_SALARY_SQL = """
SELECT emp_no, max(salary) AS maxSalary FROM salaries GROUP BY emp_no
"""


def employee_peak_salary(spark: SparkSession, root: str) -> DataFrame:
    return peak_salary(read_table(spark, root, "employees"), read_table(spark, root, "salaries"))


EMPLOYEE_PEAK_SALARY_SQL = """
SELECT e.emp_no, e.birth_date, e.first_name, e.last_name, e.gender, e.hire_date, m.maxSalary
FROM employees e JOIN (SELECT emp_no, max(salary) AS maxSalary FROM salaries GROUP BY emp_no) m
  ON e.emp_no = m.emp_no
"""


def employees_never_managers(spark: SparkSession, root: str) -> DataFrame:
    employees = read_table(spark, root, "employees").select(*EMPLOYEE_COLUMNS)
    return exists_join(employees, read_table(spark, root, "dept_manager"), "emp_no", "emp_no", negate=True)


EMPLOYEES_NEVER_MANAGERS_SQL = """
SELECT e.emp_no, e.birth_date, e.first_name, e.last_name, e.gender, e.hire_date
FROM employees e
WHERE NOT EXISTS (SELECT 1 FROM dept_manager d WHERE d.emp_no = e.emp_no)
"""


def employee_title_latest_date(spark: SparkSession, root: str) -> DataFrame:
    return title_latest_date(read_table(spark, root, "titles"))


EMPLOYEE_TITLE_LATEST_DATE_SQL = """
SELECT emp_no, title, max(to_date) AS latest_to_date FROM titles GROUP BY emp_no, title
"""


def top_paid_employee_titles(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Titles ever held by the ``k`` best-paid employees, with each title's latest end date.

    The top-k runs as a per-task top-k plus a final merge of at most
    ``k * tasks`` rows.  Its ``k`` rows (a size bound by construction) are
    broadcast to the titles before they are aggregated, so only the
    winners' titles are grouped and shuffled.
    """
    peak = peak_salary(read_table(spark, root, "employees"), read_table(spark, root, "salaries"))
    best = top_k(peak, k, [F.desc("maxSalary"), F.asc("emp_no")], rank_col=None)
    best = best.select("emp_no", "first_name", "last_name", "maxSalary")
    titles = read_table(spark, root, "titles").join(F.broadcast(best), "emp_no", "inner")
    latest = titles.groupBy("emp_no", "first_name", "last_name", "maxSalary", "title").agg(
        F.max("to_date").alias("latest_to_date")
    )
    return latest.select("emp_no", "first_name", "last_name", "maxSalary", "title", "latest_to_date")


TOP_PAID_EMPLOYEE_TITLES_SQL = """
WITH peak AS (
  SELECT e.emp_no, e.first_name, e.last_name, m.maxSalary
  FROM employees e JOIN (SELECT emp_no, max(salary) AS maxSalary FROM salaries GROUP BY emp_no) m
    ON e.emp_no = m.emp_no
), best AS (
  SELECT * FROM peak ORDER BY maxSalary DESC, emp_no ASC LIMIT 10
), latest AS (
  SELECT emp_no, title, max(to_date) AS latest_to_date FROM titles GROUP BY emp_no, title
)
SELECT b.emp_no, b.first_name, b.last_name, b.maxSalary, l.title, l.latest_to_date
FROM best b JOIN latest l ON b.emp_no = l.emp_no
"""


def managers_peak_salary(spark: SparkSession, root: str) -> DataFrame:
    """Every employee who ever managed a department, with their peak salary.

    Managers are a small share of employees, so the salary facts are first
    reduced to managers with a semi join on the manager key set, and only
    those are aggregated and joined.
    """
    managed = (
        read_table(spark, root, "dept_manager")
        .groupBy("emp_no")
        .agg(F.count_distinct("dept_no").alias("n_departments"))
    )
    salaries = read_table(spark, root, "salaries").join(managed.select("emp_no"), "emp_no", "left_semi")
    peak = peak_salary(read_table(spark, root, "employees"), salaries)
    return peak.join(managed, "emp_no", "inner").select("emp_no", "first_name", "last_name", "maxSalary", "n_departments")


MANAGERS_PEAK_SALARY_SQL = """
WITH peak AS (
  SELECT e.emp_no, e.first_name, e.last_name, m.maxSalary
  FROM employees e JOIN (SELECT emp_no, max(salary) AS maxSalary FROM salaries GROUP BY emp_no) m
    ON e.emp_no = m.emp_no
)
SELECT p.emp_no, p.first_name, p.last_name, p.maxSalary, d.n_departments
FROM peak p JOIN (SELECT emp_no, count(DISTINCT dept_no) AS n_departments FROM dept_manager GROUP BY emp_no) d
  ON p.emp_no = d.emp_no
"""


def current_title_salary_stats(spark: SparkSession, root: str) -> DataFrame:
    """Headcount, mean and sample deviation of current salary per current title."""
    end = F.lit(CURRENT_PERIOD_END)
    titles = read_table(spark, root, "titles").where(F.col("to_date") == end).select("emp_no", "title")
    salaries = read_table(spark, root, "salaries").where(F.col("to_date") == end).select("emp_no", "salary")
    pairs = titles.join(salaries, "emp_no", "inner")
    return pairs.groupBy("title").agg(
        F.count_distinct("emp_no").alias("n_employees"),
        F.avg("salary").alias("avg_salary"),
        F.stddev_samp("salary").alias("stddev_salary"),
    )


CURRENT_TITLE_SALARY_STATS_SQL = """
SELECT t.title, count(DISTINCT t.emp_no) AS n_employees,
       avg(s.salary) AS avg_salary, stddev_samp(s.salary) AS stddev_salary
FROM titles t JOIN salaries s ON t.emp_no = s.emp_no
WHERE t.to_date = DATE '9999-01-01' AND s.to_date = DATE '9999-01-01'
GROUP BY t.title
"""


HR_TABLES = ["employees", "salaries", "titles", "dept_manager"]


def hr_jdbc_extract(spark: SparkSession, conn: dict, lake_root: str, partitions: int = 16) -> DataFrame:
    """Copy the four HR tables out of the HR database into ``lake_root``.

    Each table is read in ``partitions`` parallel ranges of ``emp_no`` and
    lands once, columns and types unchanged; returns ``(table_name, n_rows)``.
    ``conn`` comes from :func:`tablewright.sources.jdbc.connection`.
    """
    return extract_tables(spark, conn, HR_TABLES, "emp_no", partitions, lake_root)


def salary_growth(salaries: DataFrame) -> DataFrame:
    """First and latest salary per employee (by period start) and their ratio.

    ``min_by`` / ``max_by`` keep one (value, start) pair per employee in the
    aggregation buffer, so this is a single hash aggregate with map-side
    combine.  The ratio is null when the first salary is 0.
    """
    per_emp = salaries.groupBy("emp_no").agg(
        F.min_by("salary", "from_date").alias("first_salary"),
        F.max_by("salary", "from_date").alias("latest_salary"),
    )
    growth = F.try_divide(F.col("latest_salary").cast("double"), F.col("first_salary").cast("double"))
    return per_emp.select("emp_no", "first_salary", "latest_salary", growth.alias("growth"))


def employee_salary_growth(spark: SparkSession, root: str) -> DataFrame:
    return salary_growth(read_table(spark, root, "salaries"))


EMPLOYEE_SALARY_GROWTH_SQL = """
SELECT emp_no, arg_min(salary, from_date) AS first_salary, arg_max(salary, from_date) AS latest_salary,
       CASE WHEN arg_min(salary, from_date) <> 0
            THEN CAST(arg_max(salary, from_date) AS DOUBLE) / arg_min(salary, from_date) END AS growth
FROM salaries GROUP BY emp_no
"""


def job_history(salaries: DataFrame, titles: DataFrame) -> DataFrame:
    """What every employee was and earned, from when (inclusive) to when (exclusive).

    Of several salaries or titles in force on a day, the one that started
    last applies (then the higher salary, and the title first in code-point
    order).  All period bounds of an employee cut time into spans; each span
    takes what is in force in it, and adjacent equal spans are merged.  Days
    with neither a salary nor a title give no row.
    """
    to_date = F.coalesce("to_date", F.lit(CURRENT_PERIOD_END)).alias("to_date")
    none = lambda kind, name: F.lit(None).cast(kind).alias(name)
    periods = salaries.select("emp_no", "from_date", to_date, F.struct("from_date", "salary").alias("pay"), none("struct<started: int, title: string>", "role")).union(
        titles.select("emp_no", "from_date", to_date, none("struct<from_date: date, salary: int>", "pay"), F.struct((-F.unix_date("from_date")).alias("started"), "title").alias("role"))
    ).where("from_date < to_date")
    periods = spread(periods, salaries.count() + titles.count(), "emp_no")

    by_start = Window.partitionBy("emp_no").orderBy("valid_from")
    bounds = periods.select("emp_no", F.explode(F.array("from_date", "to_date")).alias("valid_from")).distinct()
    spans = bounds.withColumn("valid_to", F.lead("valid_from").over(by_start)).where("valid_to is not null")
    in_force = spans.join(periods, "emp_no").where("from_date <= valid_from and valid_from < to_date")
    held = in_force.groupBy("emp_no", "valid_from", "valid_to").agg(F.min("role")["title"].alias("title"), F.max("pay")["salary"].alias("salary"))

    before = lambda name: F.lag(name).over(by_start)
    goes_on = before("valid_to").eqNullSafe(F.col("valid_from")) & before("title").eqNullSafe(F.col("title")) & before("salary").eqNullSafe(F.col("salary"))
    runs = held.withColumn("starts", (~goes_on).cast("int")).withColumn("run", F.sum("starts").over(by_start))
    merged = runs.groupBy("emp_no", "run", "title", "salary").agg(F.min("valid_from").alias("valid_from"), F.max("valid_to").alias("valid_to"))
    return merged.select("emp_no", "valid_from", "valid_to", "title", "salary")


def employee_job_history(spark: SparkSession, root: str) -> DataFrame:
    return job_history(read_table(spark, root, "salaries"), read_table(spark, root, "titles"))


EMPLOYEE_JOB_HISTORY_SQL = """
WITH s AS (
  SELECT emp_no, from_date AS f, coalesce(to_date, DATE '9999-01-01') AS t, salary FROM salaries
), r AS (
  SELECT emp_no, from_date AS f, coalesce(to_date, DATE '9999-01-01') AS t, title FROM titles
), b AS (
  SELECT emp_no, f AS d FROM s UNION SELECT emp_no, t FROM s UNION SELECT emp_no, f FROM r UNION SELECT emp_no, t FROM r
), i AS (
  SELECT emp_no, d, lead(d) OVER (PARTITION BY emp_no ORDER BY d) AS e FROM b
), pay AS (
  SELECT i.emp_no, d, list(salary ORDER BY f DESC, salary DESC)[1] AS salary
  FROM i JOIN s ON s.emp_no = i.emp_no AND f <= d AND d < t GROUP BY 1, 2
), role AS (
  SELECT i.emp_no, d, list(title ORDER BY f DESC, title)[1] AS title
  FROM i JOIN r ON r.emp_no = i.emp_no AND f <= d AND d < t GROUP BY 1, 2
), v AS (
  SELECT i.emp_no, i.d, i.e, title, salary FROM i LEFT JOIN pay USING (emp_no, d) LEFT JOIN role USING (emp_no, d)
), k AS (
  SELECT *, row_number() OVER (PARTITION BY emp_no ORDER BY d)
          - row_number() OVER (PARTITION BY emp_no, title, salary ORDER BY d) AS run FROM v
)
SELECT emp_no, min(d) AS valid_from, max(e) AS valid_to, title, salary
FROM k WHERE title IS NOT NULL OR salary IS NOT NULL GROUP BY emp_no, title, salary, run
"""


def payroll_cost(salaries: DataFrame, titles: DataFrame) -> DataFrame:
    """Salaries earned and people employed per calendar year and title.

    A salary is earned evenly over the days of a year.  Time ends with the
    year in which the latest salary starts, so open periods end there.  Sums
    per employee come first; they need no shuffle beyond the job history's.
    """
    year_start = lambda year: F.make_date(year, F.lit(1), F.lit(1))
    end = salaries.select(F.make_date(F.year(F.max("from_date")) + 1, F.lit(1), F.lit(1))).scalar()
    held = job_history(salaries, titles).where("salary is not null").withColumn("end", F.least("valid_to", end)).where("valid_from < end")
    years = held.withColumn("year", F.explode(F.sequence(F.year("valid_from"), F.year(F.date_sub("end", 1)))))
    first, after = year_start(F.col("year")), year_start(F.col("year") + 1)
    days = F.datediff(F.least("end", after), F.greatest("valid_from", first))
    cost = F.sum(F.col("salary").cast("double") * days / F.datediff(after, first))
    per_employee = years.groupBy("emp_no", "year", "title").agg(cost.alias("cost"))
    return per_employee.groupBy("year", "title").agg(F.count("emp_no").alias("n_employees"), F.sum("cost").alias("payroll_cost"))


def payroll_cost_per_year(spark: SparkSession, root: str) -> DataFrame:
    return payroll_cost(read_table(spark, root, "salaries"), read_table(spark, root, "titles"))


PAYROLL_COST_PER_YEAR_SQL = f"""
WITH h AS ({EMPLOYEE_JOB_HISTORY_SQL}),
y AS (
  SELECT CAST(year AS INTEGER) AS year, make_date(year, 1, 1) AS first, make_date(year + 1, 1, 1) AS after
  FROM (SELECT unnest(range((SELECT min(year(from_date)) FROM salaries), (SELECT max(year(from_date)) + 1 FROM salaries))) AS year)
)
SELECT year, title, count(DISTINCT emp_no) AS n_employees,
       sum(CAST(salary AS DOUBLE) * date_diff('day', greatest(valid_from, first), least(valid_to, after)) / date_diff('day', first, after)) AS payroll_cost
FROM h JOIN y ON valid_from < after AND first < valid_to WHERE salary IS NOT NULL GROUP BY year, title
"""
