"""Dense-vector expressions over array columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dot(x: Column | str, y: Column | str) -> Column:
    """Dot product over the common length of two arrays (shorter one wins)."""
    products = F.zip_with(_col(x), _col(y), lambda a, b: F.coalesce(a.cast("double") * b.cast("double"), F.lit(0.0)))
    return F.aggregate(products, F.lit(0.0), lambda acc, v: acc + v)


def norm(x: Column | str) -> Column:
    """Euclidean norm of the whole array."""
    return F.sqrt(F.aggregate(_col(x), F.lit(0.0), lambda acc, v: acc + F.coalesce(v.cast("double") * v.cast("double"), F.lit(0.0))))


def cosine(x: Column | str, y: Column | str) -> Column:
    """Cosine similarity of two arrays; 0 when either norm is 0."""
    nx, ny = norm(x), norm(y)
    return F.when((nx == 0) | (ny == 0), F.lit(0.0)).otherwise(dot(x, y) / (nx * ny))
