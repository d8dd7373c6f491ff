"""Intermediate tables in shared storage, and bounded slices of Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.sources.tables import materialize
from tablewright.workspace import fresh_dir

#: Text handled at once inside a task, in bytes; a longer single text is a slice of its own.
SLICE_BYTES = 2 << 20


class Scratch:
    """Tables that one run stores on the way to its result.

    They lie in a new folder below the session's shared folder, so any
    executor can read them and a lost executor costs nothing already written.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.folder = fresh_dir(spark, label)
        self.made: list[str] = []

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once under ``name`` and return the stored rows."""
        path = f"{self.folder}/{name}"
        stored = materialize(df, path)
        self.made.append(path)
        return stored

    def drop(self, *names: str) -> None:
        """Remove tables of this run that nothing will read again."""
        for name in names:
            path = f"{self.folder}/{name}"
            self.made.remove(path)
            target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)


def slices(batches: Iterator[pa.RecordBatch], text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of rows with about ``limit`` bytes of ``text`` each."""
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text))
        sizes = column.cast(pa.large_binary()) if not pa.types.is_large_binary(column.type) else column
        start = held = 0
        for row, size in enumerate(pc.binary_length(sizes).to_pylist()):
            if row > start and held + (size or 0) > limit:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += size or 0
        if batch.num_rows > start:
            yield batch.slice(start)


def task_count(spark: SparkSession, rows: int, rows_per_task: int) -> int:
    """Tasks for ``rows`` rows at ``rows_per_task`` each; at least the session's shuffle partitions."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // rows_per_task))


def deal_blocks(texts: DataFrame, size: Column, limit: int, groups: int = 256) -> tuple[DataFrame, int]:
    """Deal distinct rows to numbered blocks, in the column ``block``, and tell how many there are.

    The sizes of a block's rows add up to at most ``limit`` and one row more,
    whatever their number, so a block can be sent to every task.
    """
    texts = texts.withColumns({"_size": size.cast("long"), "_group": F.pmod(F.xxhash64(*texts.columns), F.lit(groups))})
    sums = dict(texts.groupBy("_group").agg(F.sum("_size")).collect())
    before, total = {}, 0
    for group, own in sums.items():
        before[group] = total
        total += own
    start = F.create_map(*[F.lit(x) for pair in (before or {0: 0}).items() for x in pair])[F.col("_group")]
    running = F.sum("_size").over(Window.partitionBy("_group").orderBy(*texts.columns).rowsBetween(Window.unboundedPreceding, -1))
    block = ((start + F.coalesce(running, F.lit(0))) / F.lit(limit)).cast("int")
    return texts.withColumn("block", block).drop("_size", "_group"), 1 + total // limit
