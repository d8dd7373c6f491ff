"""Grouping near-duplicate texts by the Jaccard similarity of their word n-grams.

Every text becomes a set of hashed n-grams, ordered from rare to common.  Two
sets that are similar enough share one of their few rarest n-grams, so only
texts that meet on such a prefix n-gram are compared, after filters on set
size, on the place of the shared n-gram and on the rest of both sets.

A group of many near copies would still give a pair for any two members.
Groups are therefore formed in two passes: first each text is compared with
one leading text per shared n-gram, then only the texts that this left outside
their leader's group are compared with everything that shares an n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.components import connected_components
from tablewright.llm.keys import apply_by_key
from tablewright.llm.storage import Scratch, slices
from tablewright.sources.tables import read_table

#: Counters that estimate how common an n-gram is; one n-gram in a million stands out at any corpus size.
COUNTERS = 1 << 20
COUNTER_BLOCKS = 64


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_sets(texts: list[str | None], n: int) -> list[np.ndarray]:
    """The sorted distinct 64-bit hashes of each text's ``n``-word shingles.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    A text of fewer words has its whole sequence as its one shingle; a null
    text or one without words has none.
    """
    number: dict[bytes, int] = {}
    ids, sizes = [], []
    for text in texts:
        found = text.encode().lower().split() if text else []
        ids.extend([number.setdefault(w, len(number)) for w in found])
        sizes.append(len(found))
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, number), dtype=np.uint64, count=len(number))[np.array(ids, dtype=np.int64)]
    step = np.uint64(0x9E3779B97F4A7C15)
    rolled = np.zeros(max(0, len(hashes) - n + 1), np.uint64)
    for k in range(n):
        rolled = rolled * step + hashes[k:k + len(rolled)]
    rolled = mix(rolled)
    out, start = [], 0
    for size in sizes:
        if size >= n:
            out.append(np.unique(rolled[start:start + size - n + 1]))
        elif size:
            whole = np.uint64(size)
            for value in hashes[start:start + size]:
                whole = np.uint64((int(whole) * int(step) + int(value)) & 0xFFFFFFFFFFFFFFFF)
            out.append(mix(np.array([whole])))
        else:
            out.append(np.empty(0, np.uint64))
        start += size
    return out


def shingle_counters(documents: DataFrame, n: int) -> np.ndarray:
    """How often n-grams occur in all ``documents`` (column ``text``), in ``COUNTERS`` shared counters."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for part in slices(batches, "text"):
            sets = shingle_sets(part.column(0).to_pylist(), n)
            total += np.bincount((np.concatenate(sets) % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        for block, own in enumerate(np.split(total, COUNTER_BLOCKS)):
            yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([own.tobytes()], pa.binary())], names=["block", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                total[block] = total.get(block, 0) + np.frombuffer(counts, np.int64)
        if total:
            yield pa.RecordBatch.from_arrays([pa.array(list(total)), pa.array([x.tobytes() for x in total.values()], pa.binary())], names=["block", "counts"])

    schema = "block long, counts binary"
    rows = documents.select("text").mapInArrow(count, schema).repartition(COUNTER_BLOCKS, "block").mapInArrow(add, schema).collect()
    blocks = {r.block: np.frombuffer(r.counts, np.int64) for r in rows}
    empty = np.zeros(COUNTERS // COUNTER_BLOCKS, np.int64)
    return np.concatenate([blocks.get(k, empty) for k in range(COUNTER_BLOCKS)])


def describe_sets(documents: DataFrame, n: int, percent: int) -> DataFrame:
    """Per document: set size, a digest of the set, its rarest n-grams and parity bits of the whole set."""
    counters = documents.sparkSession.sparkContext.broadcast(shingle_counters(documents, n))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            sizes, digests, prefixes, parities = [], [], [], []
            for own in shingle_sets(part.column(1).to_pylist(), n):
                size = len(own)
                sizes.append(size)
                digests.append(xxhash.xxh3_128_digest(own.tobytes()) if size else None)
                common = counters.value[(own % np.uint64(COUNTERS)).astype(np.int64)]
                # A set that is similar enough shares an n-gram with the first ones of this order.
                first = np.argsort(common, kind="stable")[:size - -(-percent * size // 100) + 1] if size else []
                prefixes.append(own[first].view(np.int64))
                bits = np.bincount((own >> np.uint64(56)).astype(np.int64), minlength=256) % 2
                parities.append(np.packbits(bits.astype(np.uint8)).view(np.int64))
            offsets = np.append(0, np.cumsum([len(p) for p in prefixes]))
            columns = [part.column(0).cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(prefixes))), pa.ListArray.from_arrays(pa.array(4 * np.arange(len(sizes) + 1), pa.int32()), pa.array(np.concatenate(parities)))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "digest", "prefix", "parity"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, digest binary, prefix array<long>, parity array<long>")


def least_overlap(a: Column, b: Column, percent: int) -> Column:
    """The smallest intersection with which sets of these sizes are similar enough."""
    return F.ceil(F.lit(percent) * (a + b) / F.lit(100 + percent))


def could_link(percent: int) -> Column:
    """Length and positional filter for rows that share an n-gram: ``n_a, at_a`` and ``n_b, at_b``."""
    n_a, n_b = F.col("n_a"), F.col("n_b")
    rest = F.least(n_a - F.col("at_a"), n_b - F.col("at_b"))
    return (100 * F.least(n_a, n_b) >= percent * F.greatest(n_a, n_b)) & (rest >= least_overlap(n_a, n_b, percent))


def similar_pairs(pairs: DataFrame, sets: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """Those of the distinct ``pairs`` (``a``, ``b``) whose sets are similar enough.

    The parity bits of both sets differ in at most as many places as the sets
    have different elements, which rules out most pairs before texts are read.
    """
    side = lambda df, s, *cols: df.select(F.col("doc_id").alias(s), *[F.col(c).alias(f"{c}_{s}") for c in cols])
    known = pairs.join(side(sets, "a", "n_shingles", "parity"), "a").join(side(sets, "b", "n_shingles", "parity"), "b")
    differing = sum((F.bit_count(F.col("parity_a")[k].bitwiseXOR(F.col("parity_b")[k])) for k in range(4)), F.lit(0))
    n_a, n_b = F.col("n_shingles_a"), F.col("n_shingles_b")
    near = known.where(differing <= n_a + n_b - 2 * least_overlap(n_a, n_b, percent)).select("a", "b")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, own = None, None
        for batch in batches:
            for part in slices(iter([batch]), "text_b"):
                keep = []
                for a, text, other in zip(part.column(0).to_pylist(), part.column(2), shingle_sets(part.column(3).to_pylist(), n)):
                    if a != last:
                        last, own = a, shingle_sets([text.as_py()], n)[0]
                    shared = len(np.intersect1d(own, other, assume_unique=True))
                    keep.append(100 * shared >= percent * (len(own) + len(other) - shared))
                yield part.select([0, 1]).filter(pa.array(keep))

    both = near.join(side(texts, "b", "text"), "b").join(side(texts, "a", "text"), "a")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(verify, "a long, b long")


def similarity_groups(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", n: int = 5, percent: int = 80) -> DataFrame:
    """Group texts that are linked by a Jaccard similarity of ``percent`` or more.

    Returns one row per document: ``doc_id``, ``n_shingles`` (size of its set
    of ``n``-word shingles) and ``component_id``, the smallest document id
    reachable over links.  A null text and one without words have no
    shingles and are linked with nothing.  Rows without an id and rows that
    share one are grouped by their own texts; a group without any id has a
    null ``component_id``.
    """
    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return apply_by_key(lambda keyed: linked_groups(keyed, n, percent), rows, "doc_id", "text", group="component_id")


def linked_groups(documents: DataFrame, n: int, percent: int) -> DataFrame:
    """``similarity_groups`` of ``doc_id`` and ``text``, where no two texts share an id."""
    scratch = Scratch(documents.sparkSession, "similar-texts")
    sets = scratch.store(describe_sets(documents, n, percent), "sets")
    # Texts with equal sets are one from here on, named by the smallest id.
    classes = scratch.store(sets.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("doc_id")), "classes")
    grams = sets.drop("digest", "parity").join(classes.select("doc_id"), "doc_id").select("doc_id", "n_shingles", F.posexplode("prefix").alias("at", "gram"))
    leaders = grams.groupBy("gram").agg(F.min(F.struct("at", "doc_id", "n_shingles")).alias("lead"), F.count("*").alias("n")).where("n > 1")
    leaders = scratch.store(leaders.select("gram", F.col("lead.doc_id").alias("a"), F.col("lead.n_shingles").alias("n_a"), F.col("lead.at").alias("at_a")), "leaders")
    shared = scratch.store(grams.join(leaders, "gram").withColumnsRenamed({"doc_id": "b", "n_shingles": "n_b", "at": "at_b"}), "shared")
    # Only texts that share a rare n-gram are read again.
    texts = scratch.store(documents.join(shared.select(F.col("b").alias("doc_id")).distinct(), "doc_id"), "texts")

    ordered = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
    led = shared.where(F.col("a") != F.col("b")).where(could_link(percent)).select(*ordered).distinct()
    links = scratch.store(similar_pairs(led, sets, texts, n, percent), "links-led")
    groups = connected_components(links, scratch, "led")

    # Second pass: members outside their leader's group against all that share the n-gram.
    own = lambda name: groups.select(F.col("node").alias(name), F.col("component").alias(f"group_{name}"))
    labelled = shared.join(own("b"), "b", "left").join(own("a"), "a", "left").withColumns({"group_a": F.coalesce("group_a", "a"), "group_b": F.coalesce("group_b", "b")})
    labelled = scratch.store(labelled.select("gram", "b", "n_b", "at_b", "group_b", (F.col("group_a") != F.col("group_b")).alias("outside"), "a"), "labelled")
    outside = labelled.where("outside").select("gram", F.col("b").alias("x"), F.col("n_b").alias("n_a"), F.col("at_b").alias("at_a"), F.col("group_b").alias("group_x"))
    rest = outside.join(labelled, "gram").where((F.col("group_x") != F.col("group_b")) & (F.col("b") != F.col("a")) & could_link(percent))
    rest = rest.select(F.least("x", "b").alias("a"), F.greatest("x", "b").alias("b")).distinct()
    more = scratch.store(similar_pairs(rest, sets, texts, n, percent), "links-rest")
    groups = connected_components(links.union(more), scratch, "all")

    named = scratch.store(classes.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select("digest", F.coalesce("component", "doc_id").alias("component_id")), "named")
    scratch.drop("leaders", "shared", "texts", "links-led", "labelled", "links-rest", "classes")
    return sets.select("doc_id", "n_shingles", "digest").join(named, "digest", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose 4-word shingles have a Jaccard similarity of 0.85 or more."""
    return similarity_groups(read_table(spark, root, "documents"), n=4, percent=85)
