"""Ranked search for texts by the terms they share with documents.

A document is a vector with one impact for each term, and its score for an
item is the sum of the impacts of the item's terms.  Vectors are ordered by
length and cut into buckets.  By the inequality of Cauchy and Schwarz no
vector of a bucket scores more than the longest one's length times the root of
the item's number of terms, so buckets below the score to beat are skipped.
Inside a bucket the greatest impact of each term bounds what a document can
reach without the item's weightiest terms; only documents that hold one of
these are looked at, and those that can still win are scored in integers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.storage import Scratch, deal_blocks, slices
from tablewright.operators.ranking import top_k_per_group
from tablewright.sources.tables import read_table

#: Documents in a bucket.
BUCKET = 4096
#: Characters of the items that are searched for together; their terms go to every task.
BLOCK_CHARS = 4_000_000

#: Part of the length of a document that counts in its terms' impact, in percent, and eight tenths of a term's saturation.
LENGTH_PERCENT = 90
SATURATION = 8

#: Bytes of terms as they are, with A-Z in lower case, and everything else as a space.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def text_terms(text: str | None) -> list[bytes]:
    """The terms of a text: runs of ASCII letters, digits and all characters beyond ASCII, with A-Z in lower case."""
    return text.encode().translate(TERM_BYTES).split() if text else []


def count_terms(documents: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """Per document its number of terms, ``n``, and which of the numbered ``terms`` it holds how often."""
    shared = documents.sparkSession.sparkContext.broadcast(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value
        for part in slices(batches, "text"):
            sizes, held = [], []
            for text in part.column(1).to_pylist():
                own = text_terms(text)
                sizes.append(len(own))
                held.append(np.fromiter(map(number.get, own, repeat(-1)), np.int64, len(own)))
            row = np.repeat(np.arange(len(sizes)), sizes)
            held = np.concatenate(held)
            key, times = np.unique((row * len(number) + held)[held >= 0], return_counts=True)
            offsets = pa.array(np.searchsorted(key, np.arange(len(sizes) + 1) * len(number)), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(values, pa.int32())) for values in (key % max(1, len(number)), times)]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sizes, pa.int64()), *lists], names=["doc_id", "n", "terms", "times"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, n long, terms array<int>, times array<int>")


class Impacts:
    """What each occurrence of a term is worth, from counts over all documents."""

    def __init__(self, documents: int, total: int, spread: np.ndarray):
        self.documents, self.total = documents, total
        self.weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in spread.tolist()], np.int64)

    def of(self, terms: np.ndarray, times: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Impact of each term that occurs ``times`` times in a document of ``n`` terms."""
        length = 100 - LENGTH_PERCENT + LENGTH_PERCENT * n * self.documents // self.total
        return self.weights[terms] * (1_000_000_000 * times // (1000 * times + SATURATION * length))


class Search:
    """The best documents so far for each of many items, over buckets of ever shorter vectors."""

    def __init__(self, items: list[np.ndarray], k: int):
        self.items, self.k = items, k
        self.reach = np.sqrt([len(terms) for terms in items])
        self.beat = np.zeros(len(items), np.int64)  # the k-th best score
        self.best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in items]
        self.scored = 0  # documents scored for an item, over all items

    def add(self, doc_ids: np.ndarray, row: np.ndarray, terms: np.ndarray, impacts: np.ndarray, longest: float) -> None:
        """Search a bucket: documents, and the document, term and impact of every entry of their vectors, in the order of documents."""
        order = np.argsort(terms, kind="stable")
        row, terms, impacts = row[order], terms[order], impacts[order]
        held, start = np.unique(terms, return_index=True)
        end = np.append(start[1:], len(terms))
        greatest = np.maximum.reduceat(impacts, start)
        total = np.zeros(len(doc_ids), np.int64)
        # A little more than the bound, as lengths are rounded.
        for k in np.flatnonzero(self.reach * longest * (1 + 1e-9) >= self.beat):
            own = np.searchsorted(held, self.items[k])
            own = own[held[np.minimum(own, len(held) - 1)] == self.items[k]]
            own = own[np.argsort(greatest[own], kind="stable")]
            sums = np.cumsum(greatest[own])
            if not len(own) or sums[-1] < self.beat[k]:
                continue
            # Documents with none but the first terms cannot reach the score to beat.
            free = int(np.searchsorted(sums, self.beat[k])) if self.beat[k] else 0
            spare = int(sums[free - 1]) if free else 0
            total[:] = 0
            for t in own[free:]:
                total[row[start[t]:end[t]]] += impacts[start[t]:end[t]]
            near = np.flatnonzero((total > 0) & (total + spare >= self.beat[k]))
            for t in own[:free]:
                rows = row[start[t]:end[t]]
                at = np.minimum(np.searchsorted(rows, near), len(rows) - 1)
                total[near] += np.where(rows[at] == near, impacts[start[t]:end[t]][at], 0)
            self.scored += len(near)
            self.keep(k, doc_ids[near], total[near])

    def keep(self, item: int, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        fits = (scores > 0) & (scores >= self.beat[item])
        doc_ids, scores = np.append(self.best[item][0], doc_ids[fits]), np.append(self.best[item][1], scores[fits])
        first = np.lexsort((doc_ids, -scores))[:self.k]
        self.best[item] = doc_ids[first], scores[first]
        if len(first) == self.k:
            self.beat[item] = scores[first[-1]]


def search_block(documents: DataFrame, texts: list[str], k: int, scratch: Scratch, name: str) -> DataFrame:
    """The ``k`` best documents for each text: ``place`` in the list, ``rank``, ``doc_id, score``."""
    context = documents.sparkSession.sparkContext
    number: dict[bytes, int] = {}
    items = [np.array(sorted({number.setdefault(t, len(number)) for t in text_terms(text)}), np.int64) for text in texts]
    counts = scratch.store(count_terms(documents, number), f"{name}-counts")
    size, total = counts.where("n > 0").agg(F.count("*"), F.sum("n")).first()
    spread = np.zeros(len(number), np.int64)
    for term, df in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        spread[term] = df
    shared = context.broadcast((Impacts(size, total or 1, spread), items))

    def entries(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, term and impact of every entry of the vectors in a batch."""
        terms, times = batch.column(2), batch.column(3)
        row = np.repeat(np.arange(batch.num_rows), np.diff(terms.offsets.to_numpy()))
        terms, times, n = terms.flatten().to_numpy().astype(np.int64), times.flatten().to_numpy().astype(np.int64), batch.column(1).to_numpy()
        return row, terms, shared.value[0].of(terms, times, n[row])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, _, impacts = entries(batch)
            length = np.sqrt(np.bincount(row, impacts.astype(np.float64) ** 2, batch.num_rows))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(length)], names=[*batch.schema.names, "length"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(shared.value[1], k)
        for batch in batches:
            for at in range(0, batch.num_rows, BUCKET):
                part = batch.slice(at, BUCKET)
                search.add(part.column(0).to_numpy(), *entries(part), part.column(4)[0].as_py())
        place = np.repeat(np.arange(len(search.best)), [len(ids) for ids, _ in search.best])
        if len(place):
            doc_ids, scores = (np.concatenate(column) for column in zip(*search.best))
            yield pa.RecordBatch.from_arrays([pa.array(place, pa.int32()), pa.array(doc_ids), pa.array(scores)], names=["place", "doc_id", "score"])

    vectors = counts.where("doc_id is not null and size(terms) > 0").mapInArrow(measure, "doc_id long, n long, terms array<int>, times array<int>, length double")
    # Every task searches its own share of the documents, from the longest vector to the shortest.
    found = vectors.where("length > 0").sortWithinPartitions(F.desc("length")).mapInArrow(find, "place int, doc_id long, score long")
    return top_k_per_group(found, k, ["place"], [F.desc("score"), F.asc("doc_id")])


def rank_documents(documents: DataFrame, items: DataFrame, k: int = 10, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text") -> DataFrame:
    """The ``k`` documents that fit each item best: ``item_id, rank, doc_id, score``.

    A document's score adds up the impacts of the item's terms, once each: rare
    terms count more, further occurrences ever less, and the same number of
    occurrences less in a long document.  Only scores above 0 are listed, equal
    ones by ascending ``doc_id``.  Null texts and those without terms find
    nothing and are not found.  Documents without an id count in the
    statistics but are not listed.  Each row of ``items`` has rows of its own.
    """
    spark = documents.sparkSession
    scratch = Scratch(spark, "ranked-search")
    documents = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    items = items.select(F.col(item_id).alias("item_id"), F.col(text).alias("text")).where(F.length("text") > 0)
    dealt, blocks = deal_blocks(items.select("text").distinct(), F.length("text"), BLOCK_CHARS)
    dealt = scratch.store(dealt, "texts")
    results = []
    for block in range(blocks):
        texts = [row.text for row in dealt.where(F.col("block") == block).collect()]
        names = spark.createDataFrame(list(enumerate(texts)), "place int, text string")
        results.append(search_block(documents, texts, k, scratch, f"block-{block}").join(names, "place").select("text", "rank", "doc_id", "score"))
    found = results[0]
    for more in results[1:]:
        found = found.union(more)
    return items.join(found, "text").select("item_id", "rank", "doc_id", "score")


def benchmark_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    return rank_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
