"""Car record jobs over ``car_json``: a feed of raw JSON lines with their file and line number.

Every job parses the lines with the declared car schema (see
:mod:`tablewright.sources.json_lines` for the rules) and then projects,
filters, de-duplicates, aggregates or previews the typed rows.  Parsing is a
per-row JVM expression; filters on parsed fields run right after it in the
same code-generated stage, and only the projected fields are extracted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tablewright.operators.ranking import first_rows, last_rows
from tablewright.sources.jdbc import read_table_back, write_new_table
from tablewright.sources.json_lines import infer_schema, parse_records, read_records, read_records_failfast
from tablewright.sources.tables import land_split, read_table
from tablewright.workspace import fresh_dir

# The declared car schema, fields in name order.
CAR_SCHEMA = StructType([
    StructField("Acceleration", DoubleType()),
    StructField("Cylinders", LongType()),
    StructField("Displacement", DoubleType()),
    StructField("Horsepower", LongType()),
    StructField("Miles_per_Gallon", DoubleType()),
    StructField("Name", StringType()),
    StructField("Origin", StringType()),
    StructField("Weight_in_lbs", LongType()),
    StructField("Year", StringType()),
])
CAR_COLUMNS = [f.name for f in CAR_SCHEMA.fields]

# Columns of the file-order previews.
PREVIEW_COLUMNS = ["path", "line_no", "Name", "Miles_per_Gallon", "Cylinders", "Horsepower", "Weight_in_lbs", "Origin", "Year"]

# Origin lookup given as literal rows: (origin, market).
ORIGIN_MARKETS = [("USA", "domestic"), ("Europe", "import"), ("Japan", "import"), ("Italy", "import"), ("UK", "import")]

# A schema none of whose fields occurs in the records.
MISMATCHED_SCHEMA = "f1 string, f2 bigint"

POSITION = ["path", "line_no"]


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "car_json")


def load_cars(lines: DataFrame) -> DataFrame:
    """Typed car rows, one per non-blank line, nulls where a value does not fit."""
    return read_records(lines, CAR_SCHEMA)


def validated_cars(lines: DataFrame) -> DataFrame:
    """Every non-blank line with its position, typed fields, ``_bad`` flag and ``_reason``."""
    return parse_records(lines, CAR_SCHEMA, keep=POSITION)


def good_cars(lines: DataFrame) -> DataFrame:
    """Good lines only, typed, with path and line number."""
    return validated_cars(lines).where(~F.col("_bad")).select(*POSITION, *CAR_COLUMNS)


def car_json_load_declared(spark: SparkSession, root: str) -> DataFrame:
    return load_cars(_lines(spark, root))


def car_json_mismatched_schema(spark: SparkSession, root: str) -> DataFrame:
    return read_records(_lines(spark, root), MISMATCHED_SCHEMA)


def car_json_load_failfast(spark: SparkSession, root: str, table: str = "car_json_clean") -> DataFrame:
    """The car records of a table that must hold no bad line; the first one aborts the load and is named in the error."""
    return read_records_failfast(read_table(spark, root, table), CAR_SCHEMA, position=("path", "line_no"))


def car_json_validate_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Land good records and a quarantine of bad lines (position, line, reason); return the good records."""
    checked = validated_cars(_lines(spark, root)).withColumnRenamed("value", "line").withColumnRenamed("_reason", "reason")
    good, _quarantine = land_split(
        checked, ~F.col("_bad"), POSITION + CAR_COLUMNS, POSITION + ["line", "reason"], fresh_dir(spark, "cars")
    )
    return good


def car_json_load_inferred(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Read every line with a schema inferred from all of them; preview the first and last ``n`` rows.

    The preview keeps each row's file position and a ``preview`` column
    ('first' or 'last'); the inferred fields follow in the inferred order.
    """
    lines = _lines(spark, root)
    schema = infer_schema(spark, lines.where(F.col("value").isNotNull()), fresh_dir(spark, "car-lines"))
    rows = read_records(lines, schema, keep=POSITION)
    head = first_rows(rows, n, [F.asc("path"), F.asc("line_no")]).select(F.lit("first").alias("preview"), "*")
    tail = last_rows(rows, n, [F.asc("path"), F.asc("line_no")], [F.desc("path"), F.desc("line_no")])
    return head.unionByName(tail.select(F.lit("last").alias("preview"), "*"))


def cars_names(spark: SparkSession, root: str) -> DataFrame:
    return load_cars(_lines(spark, root)).select("Name", "Year")


def cars_weight_in_kg(spark: SparkSession, root: str) -> DataFrame:
    cars = load_cars(_lines(spark, root))
    return cars.select("Name", "Weight_in_lbs", (F.col("Weight_in_lbs") / F.lit(2.2)).alias("Weight_in_kg"))


def cars_not_usa(spark: SparkSession, root: str) -> DataFrame:
    return load_cars(_lines(spark, root)).where(F.col("Origin") != "USA")


def cars_usa(spark: SparkSession, root: str) -> DataFrame:
    return load_cars(_lines(spark, root)).where(F.col("Origin") == "USA")


def cars_usa_powerful(spark: SparkSession, root: str) -> DataFrame:
    return load_cars(_lines(spark, root)).where((F.col("Origin") == "USA") & (F.col("Horsepower") > 150))


def cars_origin_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Left join to a five-row literal lookup; its size is fixed, so it is broadcast."""
    lookup = spark.createDataFrame(ORIGIN_MARKETS, "Origin string, market string")
    cars = load_cars(_lines(spark, root)).select("Name", "Origin")
    return cars.join(F.broadcast(lookup), "Origin", "left_outer").select("Name", "Origin", "market")


def cars_origin_stats(spark: SparkSession, root: str) -> DataFrame:
    return load_cars(_lines(spark, root)).groupBy("Origin").agg(
        F.count(F.lit(1)).alias("n_cars"),
        F.avg("Miles_per_Gallon").alias("avg_mpg"),
        F.avg("Horsepower").alias("avg_horsepower"),
    )


def cars_distinct_records(spark: SparkSession, root: str) -> DataFrame:
    return load_cars(_lines(spark, root)).distinct()


def car_origins_distinct(spark: SparkSession, root: str) -> DataFrame:
    return load_cars(_lines(spark, root)).select("Origin").distinct()


def cars_first_rows(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The first ``n`` good records in file order; a per-task top-n, never a full sort."""
    return first_rows(good_cars(_lines(spark, root)), n, [F.asc("path"), F.asc("line_no")]).select(*PREVIEW_COLUMNS)


def cars_last_rows(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    good = good_cars(_lines(spark, root))
    tail = last_rows(good, n, [F.asc("path"), F.asc("line_no")], [F.desc("path"), F.desc("line_no")])
    return tail.select(*PREVIEW_COLUMNS)


def cars_union_more(spark: SparkSession, root: str) -> DataFrame:
    """Main and extra car records, appended by position with duplicates kept."""
    lines = _lines(spark, root)
    main = load_cars(lines.where(F.col("path").startswith("cars/"))).select(F.lit("cars").alias("source"), *CAR_COLUMNS)
    extra = load_cars(lines.where(F.col("path").startswith("more_cars/"))).select(F.lit("more_cars").alias("source"), *CAR_COLUMNS)
    return main.union(extra)


def cars_jdbc_export(spark: SparkSession, root: str, conn: dict, table: str) -> DataFrame:
    """Create ``table`` over JDBC and fill it with the parsed cars; return the table read back.

    Fails before writing anything if the table already exists.
    """
    write_new_table(load_cars(_lines(spark, root)), conn, table)
    return read_table_back(spark, conn, table)
