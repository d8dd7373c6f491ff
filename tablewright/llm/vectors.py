"""Near-duplicate vectors by a forest of random-projection trees.

Every tree splits the vectors of a label again and again at the median of a
random projection.  Vectors close to a split go to both sides, so near ones
rarely part, and several trees make a miss rarer still.  Vectors are compared
exactly within the leaves.  A pair that meets in several leaves is counted in
the first of them only, so the leaves add up links and local groups without
listing pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.components import connected_components
from tablewright.llm.keys import apply_by_key
from tablewright.llm.storage import Scratch
from tablewright.sources.tables import read_table

TREES = 4
#: Random directions of each tree; deeper levels use them again.
DIRECTIONS = 16
#: Vectors close to a split go to both sides: as close as this many times the usual distance of the
#: projections of two vectors that are just similar enough.
SPILL = 1.2
#: Leaves are split until they hold this many vectors; larger ones are compared in blocks of this size.
LEAF = 1024


def margin(cosine: float, size: Column) -> Column:
    """How close to a split a vector of ``size`` dimensions goes to both sides.

    Unit vectors at an angle of this cosine lie ``sqrt(2 - 2 cosine)`` apart, and
    a random direction sees one part in ``sqrt(size)`` of that.
    """
    return F.lit(SPILL * math.sqrt(max(0.0, 2 - 2 * cosine))) / F.sqrt(size)


def projections(vectors: DataFrame) -> DataFrame:
    """One row per vector and tree with the vector's projections on that tree's random directions."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(1).to_pylist()
            by_size: dict[int, list[int]] = {}
            for k, row in enumerate(rows):
                by_size.setdefault(len(row), []).append(k)
            for size, own in by_size.items():
                unit = np.array([rows[k] for k in own], dtype=np.float64)
                unit /= np.linalg.norm(unit / np.abs(unit).max(axis=1, keepdims=True), axis=1, keepdims=True) * np.abs(unit).max(axis=1, keepdims=True)
                for tree in range(TREES):
                    directions = np.random.default_rng([tree, size]).standard_normal((size, DIRECTIONS))
                    directions /= np.linalg.norm(directions, axis=0)
                    found = (unit @ directions).astype(np.float32)
                    offsets = pa.array(DIRECTIONS * np.arange(len(own) + 1), pa.int32())
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(own)), pa.array(np.full(len(own), tree, np.int32)), pa.ListArray.from_arrays(offsets, pa.array(found.ravel())), batch.column(2).take(pa.array(own)), pa.array(np.full(len(own), size, np.int32))], names=["node", "tree", "at", "part", "size"])

    return vectors.select("node", "vector", "part").mapInArrow(run, "node long, tree int, at array<float>, part long, size int")


def forest_leaves(vectors: DataFrame, scratch: Scratch, cosine: float) -> DataFrame:
    """The leaves of every vector: ``node, leaf``.  A node that a split would not thin out stays a leaf."""
    open_ = scratch.store(projections(vectors).withColumn("leaf", F.xxhash64("part", "tree")).drop("part", "tree"), "open-0")
    leaves, level = None, 0
    while True:
        value = F.col("at")[level % DIRECTIONS]
        # All vectors of a leaf have the same number of dimensions.
        stats = open_.groupBy("leaf").agg(F.count("*").alias("n"), F.percentile_approx(value, [0.25, 0.5, 0.75], 1000).alias("q"), margin(cosine, F.first("size")).alias("spill"))
        stats = scratch.store(stats.select("leaf", "spill", F.col("q")[1].alias("middle"), ((F.col("n") > LEAF) & (F.col("q")[2] - F.col("q")[0] > 4 * F.col("spill"))).alias("split")), f"stats-{level}")
        joined = open_.join(stats, "leaf")
        done = joined.where("not split").select("node", "leaf")
        leaves = done if leaves is None else leaves.union(done)
        if stats.where("split").isEmpty():
            return leaves
        sides = F.array_compact(F.array(F.when(value <= F.col("middle") + F.col("spill"), F.lit(0)), F.when(value > F.col("middle") - F.col("spill"), F.lit(1))))
        level += 1
        open_ = scratch.store(joined.where("split").select("node", "at", "size", "leaf", F.explode(sides).alias("side")).select("node", "at", "size", F.xxhash64("leaf", "side").alias("leaf")), f"open-{level}")


def compare_blocks(rows: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Links between the two sides of a block pair: per vector the linked vectors and a neighbour group's smallest vector."""
    rows = rows.drop_duplicates("node")
    leaf = rows["leaf"].iloc[0]
    unit = np.stack(rows["vector"].to_numpy()).astype(np.float64)
    unit /= np.abs(unit).max(axis=1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= cosine
    np.fill_diagonal(linked, False)
    block = rows["block"].to_numpy()
    low, high = rows["low"].iloc[0], rows["high"].iloc[0]
    if low != high:
        linked &= block[:, None] != block[None, :]
    # Pairs that share an earlier leaf are counted there.
    codes = [code for leaves in rows["leaves"] for code in leaves if code < leaf]
    shared = pd.Index(codes).value_counts() if codes else pd.Series(dtype=int)
    column = {code: k for k, code in enumerate(shared.index[shared.to_numpy() > 1])}
    if column:
        member = np.zeros((len(rows), len(column)), np.float32)
        for k, leaves in enumerate(rows["leaves"]):
            member[k, [column[code] for code in leaves if code in column]] = 1
        linked &= member @ member.T == 0
    used = np.flatnonzero(linked.any(axis=1))
    linked, nodes = linked[np.ix_(used, used)], rows["node"].to_numpy()[used]
    root = nodes.copy()
    while len(root):
        lower = np.minimum(root, np.where(linked, root[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (lower == root).all():
            break
        root = lower
    return pd.DataFrame({"node": nodes, "links": linked.astype(np.int64) @ rows["copies"].to_numpy()[used], "root": root})


def similar_vectors(vectors: DataFrame, cosine: float = 0.98, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``cosine``.

    Returns one row per vector: ``vec_id``, ``n_links`` (vectors it is linked
    with directly), ``component_id`` (the smallest id reachable over links)
    and ``kept`` (whether that is its own).  A vector without label, a null,
    empty or zero vector and one with null or non-finite parts has no links.
    Vectors of different length are never compared.  Rows without an id and
    rows that share one are each linked by their own vector; a group without
    any id has a null ``component_id`` and nothing of it is kept.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).alias("vector"), F.col(label).alias("label"))
    found = apply_by_key(lambda keyed: linked_vectors(keyed, cosine), rows, "vec_id", "vector", "label", group="component_id")
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def linked_vectors(rows: DataFrame, cosine: float) -> DataFrame:
    """Number of links and group of every row of ``vec_id, vector, label``, where no two vectors share an id."""
    scratch = Scratch(rows.sparkSession, "similar-vectors")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("label").isNotNull() & F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    # Equal vectors are one from here on, with their number.
    distinct = usable.groupBy("label", "vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    distinct = scratch.store(distinct.withColumn("part", F.xxhash64("label", F.size("vector"))), "distinct")

    leaves = scratch.store(forest_leaves(distinct, scratch, cosine), "leaves")
    paths = leaves.groupBy("node").agg(F.collect_set("leaf").alias("leaves"))
    sizes = scratch.store(leaves.groupBy("leaf").agg(F.count("*").alias("n")).where("n > 1").select("leaf", F.ceil(F.col("n") / LEAF).cast("int").alias("blocks")), "sizes")
    members = distinct.select("node", "vector", "copies").join(paths, "node").withColumn("leaf", F.explode("leaves"))
    placed = members.join(sizes, "leaf").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    pairs = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = pairs.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other", "blocks")
    found = pairs.groupBy("leaf", "low", "high").applyInPandas(lambda group: compare_blocks(group, cosine), "node long, links long, root long")
    found = scratch.store(found, "found")

    groups = connected_components(found.where("node != root").select(F.col("node").alias("a"), F.col("root").alias("b")), scratch, "groups")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = distinct.select("label", "vector", "node", "copies").join(links, "node", "left").join(groups, "node", "left")
    named = scratch.store(named.select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")), "named")
    return rows.join(named, ["label", "vector"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    )


def similar_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings with equal label and a cosine of 0.98 or more."""
    return similar_vectors(read_table(spark, root, "embeddings"))
