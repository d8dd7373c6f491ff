"""Telling documents apart where their ids do not.

Tables may hold rows without an id, repeated rows, and ids that stand at
several texts.  Operators that join by id would mix such rows up, so they
work on keys instead, and only where ids fail.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.storage import Scratch

KEY = "_key"


def pack(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all other columns in one, ``others``, so that their names clash with nothing."""
    others = [F.col(f"`{c}`") for c in documents.columns if c != "text"]
    return documents.select(F.struct(*others).alias("others"), "doc_id", "text")


def unpack(columns: list[str]) -> list[Column]:
    """The original ``columns`` of packed documents, with the text that they have now."""
    return [F.col("text") if c == "text" else F.col(f"others.`{c}`").alias(c) for c in columns]


def add_keys(rows: DataFrame, id_: str, *content: str) -> tuple[DataFrame, bool]:
    """Add the column ``_key``, a long that only rows of equal id and ``content`` share, and tell whether all ids are unique.

    The key is the id itself where no other row has it.  Rows without an id
    and rows whose id occurs again get a hash above all usual ids, so they
    come last wherever the order of ids counts.
    """
    counts = rows.groupBy(F.col(id_).alias("_id")).agg(F.count("*").alias("_n")).where("_id is null or _n > 1")
    own = F.col(id_).cast("long")
    if counts.isEmpty():
        return rows.withColumn(KEY, own), True
    # Stored, so that the join can broadcast a short list of ids and split an id that very many rows share.
    counts = Scratch(rows.sparkSession, "repeated-ids").store(counts.where("_id is not null"), "ids")
    high = F.xxhash64(id_, *content).bitwiseAND(F.lit((1 << 62) - 1)) + F.lit(1 << 62)
    marked = rows.join(counts, F.col(id_) == F.col("_id"), "left")
    return marked.withColumn(KEY, F.when(F.col(id_).isNull() | F.col("_n").isNotNull(), high).otherwise(own)).drop("_id", "_n"), False


def apply_by_key(operate: Callable[[DataFrame], DataFrame], rows: DataFrame, id_: str, *content: str, group: str | None = None) -> DataFrame:
    """``operate(rows)``, which gives a row per id, with ids that tell all texts apart.

    The result has one row for every row of ``rows``, under its own id.  The
    column ``group`` holds ids too: each becomes the smallest id of its group,
    or null if no row of the group has one.
    """
    keyed, unique = add_keys(rows.select(id_, *content), id_, *content)
    if unique:
        return operate(rows)
    found = operate(keyed.select(F.col(KEY).alias(id_), *content))
    columns = found.columns
    found = keyed.select(KEY, F.col(id_).alias("_id")).join(found.dropDuplicates([id_]).withColumnRenamed(id_, KEY), KEY).withColumnRenamed("_id", id_)
    if group:
        smallest = found.groupBy(group).agg(F.min(id_).alias("_smallest"))
        found = found.join(smallest, group).drop(group).withColumnRenamed("_smallest", group)
    return found.select(columns)
