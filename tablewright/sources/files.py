"""Readers for files on shared storage: JSON Lines files, text lines and whole text files.

These are the file-based counterparts of the column readers in
:mod:`tablewright.sources.json_lines`: the same rules, with Spark's file
sources doing the splitting, so large folders are read in parallel splits.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_JSON_OPTIONS = {"allowSingleQuotes": "true", "allowNonNumericNumbers": "false"}


def read_json_files(spark: SparkSession, path: str, schema: StructType | str | None = None,
                    failfast: bool = False) -> DataFrame:
    """JSON Lines files as a table.

    Without ``schema`` the reader infers one from every record (an extra
    distributed pass).  With ``failfast`` the first malformed record or value
    of the wrong type aborts the read; otherwise such values are null.
    """
    reader = spark.read.options(**_JSON_OPTIONS).option("mode", "FAILFAST" if failfast else "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(value)``: one row per line of the text files under ``path``."""
    return spark.read.text(path)


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """``(path, content)``: one row per file; a zero-byte file gives no row."""
    files = spark.read.text(path, wholetext=True)
    return files.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("content"))


def read_file_bytes(spark: SparkSession, path: str) -> DataFrame:
    """``(name, n_bytes, content)``: one row per file of any content; Spark passes over empty files."""
    files = spark.read.format("binaryFile").load(path)
    name = F.element_at(F.split("path", "/"), -1)
    return files.select(name.alias("name"), F.col("length").alias("n_bytes"), "content")


def write_files(files: DataFrame, folder: str) -> int:
    """Write each row of ``(name, content)`` as a plain file of exactly that text in UTF-8; return their number.

    ``folder`` is a path or an address that pyarrow's file systems know, and
    must be one that all executors share.  Names must differ.  A task that
    runs again writes the same files once more.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1)):
                with system.open_output_stream(f"{root}/{name.as_py()}", compression=None) as file:
                    file.write((content.as_py() or "").encode())
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], names=["written"])

    return files.select("name", "content").mapInArrow(write, "written long").agg(F.sum("written")).first()[0] or 0
