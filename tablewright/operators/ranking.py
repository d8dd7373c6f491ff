"""Ordered previews and ranked top-k reports.

``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: every task keeps
its own k best rows and only those reach the final merge, so a top-k over a
huge table never sorts or shuffles the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str | None = "rank") -> DataFrame:
    """The first ``k`` rows under ``order``, with a 1-based rank column first.

    ``order`` must end in a unique tie-breaker so that the result is stable.
    The rank is numbered after the limit, over at most ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    if rank_col is None:
        return top
    ranked = top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return ranked.select(rank_col, *[c for c in top.columns]).orderBy(rank_col)


def first_rows(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """The first ``n`` rows in ``order``: what a console preview shows, as a table."""
    return df.orderBy(*order).limit(n)


def last_rows(df: DataFrame, n: int, ascending: Sequence[Column], descending: Sequence[Column]) -> DataFrame:
    """The last ``n`` rows of an ordering, listed in ascending order.

    ``descending`` is the reverse of ``ascending``; the tail is taken as a
    top-k under the reversed order, so no full sort happens.
    """
    return df.orderBy(*descending).limit(n).orderBy(*ascending)


def top_k_per_group(df: DataFrame, k: int, group: Sequence[str], order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The ``k`` best rows of every group, with their 1-based rank.

    A ``row_number() <= k`` filter lets Spark insert a partial per-partition
    group limit before the shuffle, so a large group sends at most ``k`` rows
    per task to its final partition.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
