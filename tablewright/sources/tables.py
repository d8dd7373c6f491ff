"""Loading the project's Parquet tables from a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


#: Rows that one task gets of a table dealt by :func:`spread`.
TASK_ROWS = 200_000


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; filters and projections reach the scan."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def land_split(rows: DataFrame, is_good: Column, good_cols: list[str], bad_cols: list[str], folder: str) -> tuple[DataFrame, DataFrame]:
    """Write ``rows`` once, split into a clean table and a quarantine table.

    One pass over the input writes both tables as the two values of a
    ``kind`` partition column under ``folder`` (``kind=good`` and
    ``kind=quarantine``); a column that only one side needs is written as
    null on the other side's rows, so the raw line of a good row is not
    stored again.  Returns the two landed tables as read back, the good one
    with ``good_cols`` and the quarantine with ``bad_cols``.  The folder must
    be new; nothing in it is replaced.
    """
    columns = []
    for name in dict.fromkeys(good_cols + bad_cols):
        if name in good_cols and name in bad_cols:
            columns.append(F.col(name))
        elif name in good_cols:
            columns.append(F.when(is_good, F.col(name)).alias(name))
        else:
            columns.append(F.when(~is_good, F.col(name)).alias(name))
    tagged = rows.select(*columns, F.when(is_good, F.lit("good")).otherwise(F.lit("quarantine")).alias("kind"))
    tagged.write.mode("errorifexists").partitionBy("kind").parquet(folder)
    landed = rows.sparkSession.read.schema(tagged.schema).parquet(folder)
    good = landed.where(F.col("kind") == "good").select(*good_cols)
    bad = landed.where(F.col("kind") == "quarantine").select(*bad_cols)
    return good, bad


def replace_table(df: DataFrame, location: str, table: str | None = None) -> DataFrame:
    """Write ``df`` to the new folder ``location`` and return the stored rows.

    With ``table``, the catalog table of that name is re-pointed at the new
    folder by changing its location, so readers of the name see either the
    old rows or the new ones.  A managed table of that name is refused.
    """
    spark = df.sparkSession
    df.write.mode("errorifexists").parquet(location)
    if table is None:
        return spark.read.parquet(location)
    if spark.catalog.tableExists(table):
        kind = spark.catalog.getTable(table).tableType
        if kind != "EXTERNAL":
            raise ValueError(f"{table} is a {kind.lower()} table; only an external table is re-pointed")
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path=location, source="parquet")
    return spark.table(table)


def materialize(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` once to the new folder ``folder`` and return the stored rows.

    This cuts the lineage like ``checkpoint()`` but runs the plan a single
    time (a reliable checkpoint of an uncached plan computes it twice), and
    the stored table is plain Parquet in shared storage, so a lost executor
    costs nothing already written.
    """
    df.write.mode("errorifexists").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def spread(df: DataFrame, n_rows: int, *keys: str | Column) -> DataFrame:
    """``df`` of about ``n_rows`` rows dealt by ``keys``, to more tasks the more rows there are.

    Spark merges the parts of its own shuffles until there is one per core, so
    what sorts and aggregates after them hold in memory grows with the table.
    Later steps by the same keys need no further shuffle.
    """
    return df.repartition(1 + n_rows // TASK_ROWS, *keys)
