"""Joins with unique output names, and the array-membership join.

Join strategy is left to Catalyst and adaptive execution: a side whose
measured size is under the broadcast threshold is broadcast, anything larger
is shuffled, and adaptive skew handling splits hot keys.  Nothing here forces
a broadcast of data whose size is not bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def prefixed(df: DataFrame, prefix: str, rename: dict[str, str] | None = None) -> DataFrame:
    """Rename every column to ``prefix + name`` unless ``rename`` names it."""
    rename = rename or {}
    return df.select(*[F.col(c).alias(rename.get(c, prefix + c)) for c in df.columns])


def join_prefixed(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    how: str = "inner",
    prefix: str = "right_",
    rename: dict[str, str] | None = None,
) -> DataFrame:
    """Equi-join ``left[left_key] = right[right_key]`` keeping every column of both.

    The right side's columns are renamed with ``prefix`` (or by ``rename``) so
    the result has unique, writable names.  Null keys never match.
    """
    rename = rename or {}
    r = prefixed(right, prefix, rename)
    rk = rename.get(right_key, prefix + right_key)
    if how in ("right_outer", "full_outer"):
        return _outer_by_parts(left, r, left_key, rk, how)
    return left.join(r, left[left_key] == r[rk], how)


def _outer_by_parts(left: DataFrame, right: DataFrame, left_key: str, right_key: str, how: str) -> DataFrame:
    """A right or full outer join as (inner or left join) plus the unmatched right rows.

    Adaptive skew handling can split a hot key only on a side whose rows the
    join keeps, so a hot key on the left of a right or full outer join would
    stay in one task.  Here the matched (and, for a full join, unmatched left)
    rows come from an inner or left outer join, where the left side can be
    split, and the unmatched right rows from an anti join against the left
    side's distinct keys.
    """
    matched = left.join(right, left[left_key] == right[right_key], "inner" if how == "right_outer" else "left_outer")
    left_keys = key_set(left, left_key, "__left_key")
    unmatched = right.join(left_keys, right[right_key] == left_keys["__left_key"], "left_anti")
    padded = unmatched.select(*[F.lit(None).cast(t).alias(c) for c, t in left.dtypes], *right.columns)
    return matched.unionByName(padded)


def key_set(df: DataFrame, key: str, alias: str | None = None) -> DataFrame:
    """Distinct non-null values of ``key``; the map-side partial aggregate
    shrinks a skewed side to one row per key before it is shuffled."""
    out = df.select(F.col(key).alias(alias or key)).where(F.col(alias or key).isNotNull())
    return out.distinct()


def exists_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, negate: bool = False, reduce_keys: bool = True) -> DataFrame:
    """Rows of ``left`` whose key does (or, with ``negate``, does not) occur in ``right``.

    With ``reduce_keys`` the right side is reduced to its distinct keys first,
    which suits a large right side with many rows per key.  Without it both
    sides of the join are plain shuffles, so adaptive execution can split a
    key that holds a large share of ``left``.  With ``negate`` a null left key is kept, since no
    row can match it (NOT EXISTS, not NOT IN).
    """
    keys = key_set(right, right_key, "__key") if reduce_keys else right.select(F.col(right_key).alias("__key"))
    return left.join(keys, left[left_key] == keys["__key"], "left_anti" if negate else "left_semi")


def array_membership_join(
    left: DataFrame,
    array_col: str,
    right: DataFrame,
    right_key: str,
) -> DataFrame:
    """Pair each left row with each right row whose key is an element of the left array.

    A pair is produced once however often the key repeats in the array; null
    or empty arrays and null elements match nothing.  The array is exploded
    into an equi-join key, so the join is a hash or sort-merge join rather
    than a nested loop over ``array_contains``.  The key column appears once,
    named ``right_key``, after the left columns.
    """
    exploded = left.withColumn(right_key, F.explode(F.array_distinct(F.col(array_col)))).where(F.col(right_key).isNotNull())
    joined = exploded.join(right, right_key, "inner")
    right_rest = [c for c in right.columns if c != right_key]
    return joined.select(*left.columns, right_key, *right_rest)
