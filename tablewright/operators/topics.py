"""Main directions of a large sparse matrix: its leading right singular vectors.

The matrix is a table with a row per entry; ``n`` vectors are a table with an
array of ``n`` numbers per column of the matrix.  From a pseudo-random block of
vectors, each step multiplies by the matrix and by its transpose, and the best
directions are picked from the space of all blocks (a block Krylov method).

The rows of the matrix are dealt to blocks once and stay there.  A product
brings every block the vectors of its own columns and takes back one sum per
column and block, so neither entries nor sums per row are moved again.  Only
inner products of the few vectors reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Vectors in a block beyond the directions asked for.
SPARE = 10
#: Blocks that the directions are picked from.
BLOCKS = 5
#: Share of the largest squared length below which a vector counts as dependent on the others.
DEPENDENT = 1e-10
#: Entries of the matrix that one task multiplies at once.
BLOCK_ENTRIES = 4_000_000


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The arrays in the last column of a batch as the rows of a matrix."""
    arrays = batch.column(batch.num_columns - 1)
    return arrays.flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _arrays(rows: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as arrays."""
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())


class BlockedMatrix:
    """A sparse matrix with its rows dealt to blocks, to be multiplied with several vectors.

    ``entries`` has ``row, column, value``, none of them null and no entry twice.
    ``store`` writes a table and returns it as stored.  The blocks are kept on
    the executors' disks until :meth:`release`.
    """

    def __init__(self, entries: DataFrame, row: str, column: str, value: str, store: Callable[[DataFrame], DataFrame]):
        self.row, self.column = row, column
        whole = entries.groupBy(row).agg(F.collect_list(F.struct(F.col(column).alias("c"), F.col(value).alias("x"))).alias("e"))
        rows = store(whole.select(row, F.col("e.c").alias("columns"), F.col("e.x").alias("values")))
        n_blocks = 1 + (rows.agg(F.sum(F.size("columns"))).first()[0] or 0) // BLOCK_ENTRIES
        block = F.pmod(F.xxhash64(row), F.lit(n_blocks)).alias("block")
        self.rows = rows.select(block, "*").repartition(n_blocks, "block").sortWithinPartitions("block").persist(StorageLevel.DISK_ONLY)
        self.places = store(self.rows.select("block", F.explode("columns").alias(column)).distinct())

    def release(self) -> None:
        self.rows.unpersist()

    def _in_blocks(self, vectors: DataFrame, key: str, back: bool) -> DataFrame:
        """Products of each block with the vectors of its columns: a row per ``key``."""
        row, column = self.row, self.column

        def product(rows: pa.Table, near: pa.Table) -> pa.Table:
            lists = rows["columns"].combine_chunks()
            at = pc.index_in(lists.flatten(), value_set=near[column].combine_chunks()).to_numpy(zero_copy_only=False)
            of = np.repeat(np.arange(rows.num_rows), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
            values = rows["values"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
            flat = near["v"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(near.num_rows, -1)
            out = np.empty((near.num_rows if back else rows.num_rows, flat.shape[1]))
            for i, vector in enumerate(np.ascontiguousarray(flat.T)):
                image = np.bincount(of, values * vector[at], rows.num_rows)
                out[:, i] = np.bincount(at, values * image[of], near.num_rows) if back else image
            return pa.table({key: (near[column] if back else rows[row]), "v": _arrays(out)})

        near = self.places.join(vectors, column).select("block", column, "v")
        kind = (self.places if back else self.rows).schema[key].dataType.simpleString()
        return self.rows.groupBy("block").cogroup(near.groupBy("block")).applyInArrow(product, f"`{key}` {kind}, v array<double>")

    def multiply(self, vectors: DataFrame) -> DataFrame:
        """The product of the matrix with the vectors: ``row, v``."""
        return self._in_blocks(vectors, self.row, back=False)

    def multiply_and_back(self, vectors: DataFrame, n: int) -> DataFrame:
        """The product of the transposed matrix with the matrix and ``n`` vectors: ``column, v``."""
        sums = [F.sum(F.col("v")[i]) for i in range(n)]
        return self._in_blocks(vectors, self.column, back=True).groupBy(self.column).agg(F.array(*sums).alias("v"))


def inner_products(vectors: DataFrame, n: int) -> np.ndarray:
    """The inner products of all pairs of the ``n`` vectors, summed within each task first."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n, n))
        for batch in batches:
            if batch.num_rows:
                rows = _matrix(batch)
                total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(n * n, dtype=np.int32)), pa.array(total.ravel())], ["place", "product"])

    sums = vectors.select("v").mapInArrow(partial, "place int, product double").groupBy("place").agg(F.sum("product"))
    products = np.zeros(n * n)
    for place, product in sums.collect():
        products[place] = product
    return products.reshape(n, n)


def combine(vectors: DataFrame, mixture: np.ndarray) -> DataFrame:
    """New vectors, each the sum of the old ones weighted by a column of ``mixture``."""
    def mixed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), _arrays(_matrix(batch) @ mixture)], batch.schema.names)

    return vectors.mapInArrow(mixed, vectors.schema)


def orthogonal_mixture(products: np.ndarray) -> np.ndarray:
    """The mixture that makes vectors with these inner products orthogonal and of length 1, without dependent ones."""
    lengths, axes = np.linalg.eigh(products)
    kept = lengths > DEPENDENT * lengths.max()
    return axes[:, kept] / np.sqrt(lengths[kept])


def side_by_side(blocks: list[DataFrame], key: str) -> DataFrame:
    """The vectors of all blocks as one block."""
    joined = reduce(lambda a, b: a.join(b, key), [b.withColumnRenamed("v", f"v{i}") for i, b in enumerate(blocks)])
    return joined.select(key, F.concat(*[f"v{i}" for i in range(len(blocks))]).alias("v"))


def main_directions(matrix: BlockedMatrix, n: int, store: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, int]:
    """``column, v``: the ``n`` orthogonal directions that keep most of the rows' squared lengths, strongest first.

    Returns the directions and their number, which is that of the columns if
    there are fewer than ``n``.  ``store`` writes a table and returns it as
    stored, which cuts the lineage after each step.
    """
    column = matrix.column
    columns = matrix.places.select(column).distinct()
    size = min(n + SPARE, columns.count())
    raw = store(columns.select(column, F.array(*[F.xxhash64(column, F.lit(i)) / 2.0**63 for i in range(size)]).cast("array<double>").alias("v")))
    if not size:
        return raw, 0
    blocks, products, total = [], [], 0
    while size and len(blocks) < BLOCKS:
        mixture = orthogonal_mixture(inner_products(raw, size))
        size = mixture.shape[1]
        if size:
            blocks.append(combine(raw, mixture))
            raw = store(matrix.multiply_and_back(blocks[-1], size))
            products.append(raw)
            total += size
    # The inner products of the vectors with their own products are those of their images under the matrix.
    vectors = store(side_by_side([*blocks, *products], column))
    inner = inner_products(vectors, 2 * total)
    mixture = orthogonal_mixture(inner[:total, :total])
    images = inner[:total, total:]
    strengths, axes = np.linalg.eigh(mixture.T @ (images + images.T) @ mixture / 2)
    best = mixture @ axes[:, np.argsort(-strengths)[:n]]
    best = store(combine(vectors, np.vstack([best, np.zeros_like(best)])))
    # What rounding left of inner products is removed evenly, which keeps the order.
    lengths, axes = np.linalg.eigh(inner_products(best, min(n, len(strengths))))
    return store(combine(best, axes / np.sqrt(lengths) @ axes.T)), len(lengths)
