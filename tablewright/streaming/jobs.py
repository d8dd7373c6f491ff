"""Streaming jobs: car line ingest, the rating histogram, per-movie ratings and bursts of them, document frequency.

Each ``start_*`` function reads a landing folder of Parquet files as a stream
and starts the queries that keep its outputs; each ``read_*`` function reads
the current result.  Folders for outputs and checkpoints are parameters and
must be in storage every executor and the driver can reach.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablewright.operators import tfidf
from tablewright.plans.cars import CAR_COLUMNS, CAR_SCHEMA, POSITION
from tablewright.plans.ratings import bursts_of, good_ratings, parse_rating_lines, rating_field, rating_spans
from tablewright.plans.relevance import CORPUS_PREFIX
from tablewright.sources.json_lines import parse_records
from tablewright.streaming.partials import merge_partials, read_partials, start_partials, trigger_options

# Schemas of the landed source files.
CAR_LINE_SCHEMA = "path string, line_no bigint, value string"
RATING_LINE_SCHEMA = "value string"
TEXT_FILE_SCHEMA = "path string, content string"


def _file_sink(df: DataFrame, out_dir: str, checkpoint: str, name: str, available_now: bool, processing_time: str,
               partition_by: list[str] | None = None) -> StreamingQuery:
    writer = df.writeStream.queryName(name).format("parquet").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.trigger(**trigger_options(available_now, processing_time)).start(out_dir)


def start_car_ingest(spark: SparkSession, landing: str, out_dir: str, checkpoint: str,
                     available_now: bool = False, processing_time: str = "1 minute") -> StreamingQuery:
    """Parse arriving car line files; good rows and bad lines go to one file sink.

    Rows are written under ``out_dir`` in ``kind=good`` (path, line_no and
    the typed fields) and ``kind=quarantine`` (path, line_no, line, reason),
    by one query, so each file is read once per batch and both outputs
    commit together.  Columns of the other side are null, so good rows do
    not store their raw line again.
    """
    lines = spark.readStream.schema(CAR_LINE_SCHEMA).parquet(landing)
    checked = parse_records(lines, CAR_SCHEMA, keep=POSITION)
    bad = F.col("_bad")
    tagged = checked.select(
        *POSITION,
        *[F.when(~bad, F.col(c)).alias(c) for c in CAR_COLUMNS],
        F.when(bad, F.col("value")).alias("line"),
        F.col("_reason").alias("reason"),
        F.when(bad, F.lit("quarantine")).otherwise(F.lit("good")).alias("kind"),
    )
    return _file_sink(tagged, out_dir, checkpoint, "car_ingest", available_now, processing_time, ["kind"])


def read_car_table(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """The ingested (car table, quarantine) as committed so far."""
    landed = spark.read.parquet(out_dir)
    good = landed.where(F.col("kind") == "good").select(*POSITION, *CAR_COLUMNS)
    bad = landed.where(F.col("kind") == "quarantine").select(*POSITION, "line", "reason")
    return good, bad


RATING_HISTOGRAM_PARTIALS = "rating string, count bigint, batch_id bigint"


def start_rating_histogram(spark: SparkSession, landing: str, out_dir: str, checkpoint: str,
                           available_now: bool = False, processing_time: str = "1 minute") -> StreamingQuery:
    """Count rating-field values of arriving rating lines, one partial row per value and batch."""
    lines = spark.readStream.schema(RATING_LINE_SCHEMA).parquet(landing)

    def per_batch(batch: DataFrame) -> DataFrame:
        return batch.groupBy(rating_field("value").alias("rating")).agg(F.count(F.lit(1)).alias("count"))

    return start_partials(lines, per_batch, out_dir, checkpoint, "rating_histogram", available_now, processing_time)


def read_rating_histogram(spark: SparkSession, out_dir: str) -> DataFrame:
    merged = merge_partials(spark, out_dir, ["rating"], ["count"], RATING_HISTOGRAM_PARTIALS)
    return merged.orderBy(F.asc("count"), F.asc_nulls_first("rating"))


MOVIE_PARTIALS = "movie_id bigint, n_ratings bigint, rating_sum bigint, batch_id bigint"


def start_movie_ratings(spark: SparkSession, landing: str, out_dir: str, quarantine_dir: str, checkpoint: str,
                        available_now: bool = False, processing_time: str = "1 minute") -> list[StreamingQuery]:
    """Per-movie rating counts and sums from good lines; bad lines, unchanged, to a quarantine.

    Two queries over the same landing folder, each with its own checkpoint:
    per-batch partial counts, and a file sink for the quarantine.
    """
    lines = spark.readStream.schema(RATING_LINE_SCHEMA).parquet(landing)
    parsed = parse_rating_lines(lines)

    def per_batch(batch: DataFrame) -> DataFrame:
        return batch.where("is_good").groupBy("movie_id").agg(
            F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").cast("bigint").alias("rating_sum")
        )

    counts = start_partials(parsed, per_batch, out_dir, checkpoint + "/counts", "movie_ratings", available_now, processing_time)
    bad = parsed.where(~F.col("is_good")).select("value")
    quarantine = _file_sink(bad, quarantine_dir, checkpoint + "/quarantine", "rating_quarantine", available_now, processing_time)
    return [counts, quarantine]


def read_movie_ratings(spark: SparkSession, out_dir: str) -> DataFrame:
    merged = merge_partials(spark, out_dir, ["movie_id"], ["n_ratings", "rating_sum"], MOVIE_PARTIALS)
    return merged.select("movie_id", "n_ratings", (F.col("rating_sum") / F.col("n_ratings")).alias("avg_rating"))


RATING_SPAN_PARTIALS = "movie_id bigint, span bigint, started_at bigint, ended_at bigint, n_ratings bigint, rating_sum bigint, batch_id bigint"


def start_rating_bursts(spark: SparkSession, landing: str, out_dir: str, checkpoint: str,
                        available_now: bool = False, processing_time: str = "1 minute") -> StreamingQuery:
    """Sum up arriving ratings by movie and day, which is all that bursts depend on.

    Nothing is ever final, so a rating may arrive years late and still
    lengthen a burst, join two or complete one.
    """
    lines = spark.readStream.schema(RATING_LINE_SCHEMA).parquet(landing)
    return start_partials(lines, lambda batch: rating_spans(good_ratings(batch), batch.count()), out_dir, checkpoint, "rating_bursts", available_now, processing_time)


def read_rating_bursts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The bursts in all ratings that have arrived so far."""
    return bursts_of(read_partials(spark, out_dir, ["movie_id", "span"], RATING_SPAN_PARTIALS))


DOCUMENT_FREQUENCY_PARTIALS = "term string, df bigint, batch_id bigint"


def start_document_frequency(spark: SparkSession, landing: str, stop_words: DataFrame, out_dir: str, checkpoint: str,
                             available_now: bool = False, processing_time: str = "1 minute") -> StreamingQuery:
    """Document frequencies of arriving corpus files, as per-batch partial counts.

    ``stop_words`` is a static ``(term)`` table read before the stream
    starts.  Every file arrives whole in one batch, so the distinct terms of
    a document are complete within its batch and it adds one to each.
    """
    files = spark.readStream.schema(TEXT_FILE_SCHEMA).parquet(landing)
    docs = files.where(F.col("path").startswith(CORPUS_PREFIX))

    def per_batch(batch: DataFrame) -> DataFrame:
        kept = tfidf.remove_words(tfidf.tokenize(batch), stop_words)
        return kept.select("path", "term").distinct().groupBy("term").agg(F.count(F.lit(1)).alias("df"))

    return start_partials(docs, per_batch, out_dir, checkpoint, "document_frequency", available_now, processing_time)


def read_document_frequency(spark: SparkSession, out_dir: str) -> DataFrame:
    return merge_partials(spark, out_dir, ["term"], ["df"], DOCUMENT_FREQUENCY_PARTIALS)
