"""Relational database tables over JDBC: parallel range reads and create-only writes.

Connection URL, driver class and credentials are always parameters; nothing
here names a database.  A read without partition options runs as a single
task, so :func:`read_partitioned` always splits the table into ranges of a
numeric key: Spark issues one ``SELECT ... WHERE key >= lo AND key < hi``
per range, in parallel, and every row falls in exactly one range (the first
and last ranges are open-ended, and rows with a null key go to the first).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.sources.tables import replace_table


def connection(url: str, user: str | None = None, password: str | None = None, driver: str | None = None) -> dict:
    """JDBC connection properties."""
    props = {"url": url}
    if user is not None:
        props["user"] = user
    if password is not None:
        props["password"] = password
    if driver is not None:
        props["driver"] = driver
    return props


def key_bounds(spark: SparkSession, conn: dict, table: str, key: str) -> tuple[int, int] | None:
    """Smallest and largest key, computed by the database (one row comes back)."""
    bounds = (
        spark.read.format("jdbc").options(**conn)
        .option("query", f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}")
        .load()
        .first()
    )
    if bounds is None or bounds["lo"] is None:
        return None
    return int(bounds["lo"]), int(bounds["hi"])


def read_partitioned(spark: SparkSession, conn: dict, table: str, key: str, partitions: int,
                     fetch_size: int = 10000) -> DataFrame:
    """Read a whole table in ``partitions`` parallel ranges of ``key``."""
    reader = spark.read.format("jdbc").options(**conn).option("dbtable", table).option("fetchsize", fetch_size)
    bounds = key_bounds(spark, conn, table, key)
    if bounds is None:
        return reader.load()
    lo, hi = bounds
    return (
        reader.option("partitionColumn", key)
        .option("lowerBound", lo)
        .option("upperBound", hi + 1)
        .option("numPartitions", max(1, min(partitions, hi - lo + 1)))
        .load()
    )


def write_new_table(df: DataFrame, conn: dict, table: str, batch_size: int = 10000) -> None:
    """Create ``table`` and insert every row of ``df``; fail before writing if it exists.

    Each task inserts its partition in batches; with ``errorifexists`` the
    existence check runs on the driver before any task starts.
    """
    df.write.format("jdbc").options(**conn).option("dbtable", table).option("batchsize", batch_size).mode(
        "errorifexists"
    ).save()


def read_table_back(spark: SparkSession, conn: dict, table: str) -> DataFrame:
    return spark.read.format("jdbc").options(**conn).option("dbtable", table).load()


def extract_tables(spark: SparkSession, conn: dict, tables: list[str], key: str, partitions: int,
                   lake_root: str) -> DataFrame:
    """Copy whole tables out of the database in parallel key ranges into the lake.

    Each table is read with :func:`read_partitioned` and written once to a
    new folder ``<lake_root>/<table>``; the row count of what landed is
    reported per table as ``(table_name, n_rows)``.
    """
    counts = []
    for table in tables:
        landed = replace_table(read_partitioned(spark, conn, table, key, partitions), f"{lake_root}/{table}")
        counts.append(landed.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(table).alias("table_name"), "n_rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
