"""Running aggregates kept as per-batch partials, merged when read.

``start_partials`` runs a streaming query whose ``foreachBatch`` reduces each
micro-batch to one row per key with a batch-local aggregate and appends
those rows, tagged with the batch id, to a Parquet folder.  ``merge_partials``
reads the folder, keeps one copy of each (batch id, key) - a replayed batch
writes identical rows - and sums the partial measures per key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablewright.sources.tables import spread

BATCH = "batch_id"


def trigger_options(available_now: bool, processing_time: str) -> dict:
    """``trigger`` keyword arguments: drain what is there and stop, or run on a timer."""
    return {"availableNow": True} if available_now else {"processingTime": processing_time}


def start_partials(
    stream: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    out_dir: str,
    checkpoint: str,
    name: str,
    available_now: bool = False,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Append ``aggregate(batch)`` with the batch id to ``out_dir`` for every micro-batch."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        aggregate(batch).withColumn(BATCH, F.lit(batch_id).cast("bigint")).write.mode("append").parquet(out_dir)

    return (
        stream.writeStream.queryName(name)
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(available_now, processing_time))
        .start()
    )


def read_partials(spark: SparkSession, out_dir: str, keys: Sequence[str], schema: str) -> DataFrame:
    """The distinct (batch id, key) partial rows.

    ``schema`` is the DDL of the partial rows (keys, measures and
    ``batch_id``), so an empty folder reads as an empty table.  The rows are
    dealt by the first key.
    """
    stored = spark.read.schema(schema).parquet(out_dir)
    return spread(stored, stored.count(), keys[0]).dropDuplicates([BATCH, *keys])


def merge_partials(spark: SparkSession, out_dir: str, keys: Sequence[str], measures: Sequence[str], schema: str) -> DataFrame:
    """Sum each measure per key over the partial rows."""
    once = read_partials(spark, out_dir, keys, schema)
    return once.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])
