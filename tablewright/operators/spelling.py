"""Terms that differ by a few typing errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def part(length: Column, k: int, parts: int) -> tuple[Column, Column]:
    """Start (from 0) and length of the ``k``-th of ``parts`` nearly equal parts of a term."""
    start, end = F.floor(length * k / parts), F.floor(length * (k + 1) / parts)
    return start.cast("int"), (end - start).cast("int")


def near_terms(asked: DataFrame, terms: DataFrame, edits: int = 2) -> DataFrame:
    """All pairs of an asked term and a known one that few edits turn into each other.

    An edit inserts, deletes or replaces a character.  ``asked`` has distinct
    ``term``s, and so has ``terms``, whose other columns are kept; the result adds
    ``asked`` and ``edits``.  A known term is cut into one part more than there
    are edits, so at least one part stands unchanged in a near term, and moved
    by no more places than there are edits.  Only terms that share such a part
    are compared.
    """
    parts, length = edits + 1, F.length("term")
    own = [F.struct(length.alias("length"), F.lit(k).alias("k"), F.substring("term", part(length, k, parts)[0] + 1, part(length, k, parts)[1]).alias("part")) for k in range(parts)]
    known = terms.withColumn("key", F.explode(F.array(*own)))
    keys = []
    for change in range(-edits, edits + 1):
        other = length + change
        for k in range(parts):
            start, size = part(other, k, parts)
            keys += [F.when((other >= 0) & (start + shift >= 0) & (start + shift + size <= length), F.struct(other.alias("length"), F.lit(k).alias("k"), F.substring("term", start + shift + 1, size).alias("part"))) for shift in range(-edits, edits + 1)]
    wanted = asked.select(F.col("term").alias("asked"), F.explode(F.array_distinct(F.array_compact(F.array(*keys)))).alias("key"))
    met = wanted.join(known, "key").withColumn("edits", F.levenshtein("asked", "term", edits)).where("edits >= 0")
    return met.drop("key").dropDuplicates(["asked", "term"])
