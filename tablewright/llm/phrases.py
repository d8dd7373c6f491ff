"""Finding passages of a test set in a corpus with a positional inverted index.

The corpus is indexed once, in segments of a few megabytes of text: for every
term of a segment the index table holds the positions where it stands.  A
search takes each window of consecutive test words, starts from the positions
of its rarest word in the segment and intersects them with the lists of the
other words, shifted by their place in the window, from rare to common.  An
exact phrase needs equal shifted positions; with a ``slop`` a word may also
stand that many places off, which finds passages with small edits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.keys import apply_by_key
from tablewright.llm.storage import Scratch, deal_blocks, slices
from tablewright.sources.tables import read_table

#: Lower-cases A-Z and turns every ASCII character that is no letter or digit into a space.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 32 for b in range(256)).lower()

#: Test-set text that one search pass holds in memory, in characters; a larger set takes several passes.
BLOCK_CHARS = 32_000_000

INDEX_SCHEMA = "doc_ids binary, starts binary, terms binary, counts binary, positions binary"


def words(text: str | None) -> list[bytes]:
    """The words of a text: runs of letters, digits and non-ASCII characters, A-Z in lower case."""
    return text.encode().translate(WORD_BYTES).split() if text else []


def build_index(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The positional index of ``documents``: one row per segment, each document whole in one segment.

    A null or empty text is indexed with no words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            number: dict[bytes, int] = {}
            ids, starts = [], [0]
            for value in part.column(1).to_pylist():
                ids.extend([number.setdefault(w, len(number)) for w in words(value)])
                starts.append(len(ids))
            terms = np.array(ids, dtype=np.int32)
            counts = np.bincount(terms, minlength=len(number)).astype(np.int32)
            # Positions grouped by term, each stored as the step from the one before it.
            positions = np.argsort(terms, kind="stable").astype(np.int32)
            packed = zstandard.ZstdCompressor(level=1).compress(np.diff(positions, prepend=np.int32(0)).tobytes())
            doc_ids = part.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            row = [doc_ids.tobytes(), np.array(starts, np.int64).tobytes(), b"\n".join(number), counts.tobytes(), packed]
            yield pa.RecordBatch.from_arrays([pa.array([x], pa.binary()) for x in row], names=["doc_ids", "starts", "terms", "counts", "positions"])

    return documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(run, INDEX_SCHEMA)


def indexed_documents(index: DataFrame) -> DataFrame:
    """``doc_id`` and ``n_words`` of every indexed document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, starts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                lengths = np.diff(np.frombuffer(starts, np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(ids, np.int64)), pa.array(lengths)], names=["doc_id", "n_words"])

    return index.select("doc_ids", "starts").mapInArrow(run, "doc_id long, n_words long")


class Windows:
    """The windows of one block of test items, over the block's own vocabulary."""

    def __init__(self, items: list[tuple[bytes, str]], window: int):
        self.vocabulary: dict[bytes, int] = {}
        codes, self.item, first, length = [], [], [], []
        for k, (_, text) in enumerate(items):
            found = [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words(text)]
            size = min(window, len(found))
            for at in range(len(found) - size + 1 if found else 0):
                first.append(len(codes) + at)
                length.append(size)
                self.item.append(k)
            codes.extend(found)
        self.names = [name for name, _ in items]
        self.codes = np.array(codes, dtype=np.int64)
        self.first, self.length = np.array(first, dtype=np.int64), np.array(length, dtype=np.int64)

    def matches(self, segment: dict, slop: int) -> Iterator[tuple[int, int, np.ndarray]]:
        """``(item number, window length, start positions)`` of the windows that occur in a segment."""
        counts = np.frombuffer(segment["counts"], np.int32)
        ends = np.cumsum(counts, dtype=np.int64)
        place = {term: k for k, term in enumerate(segment["terms"].split(b"\n"))} if len(counts) else {}
        slot = np.array([place.get(w, -1) for w in self.vocabulary], dtype=np.int64)
        if not len(slot) or slot.max() < 0:
            return
        missing = np.append(0, np.cumsum(slot[self.codes] < 0))
        alive = np.flatnonzero(missing[self.first + self.length] == missing[self.first])
        if not len(alive):
            return
        steps = np.frombuffer(zstandard.ZstdDecompressor().decompress(segment["positions"]), np.int32)
        positions = np.cumsum(steps, dtype=np.int64)
        starts = np.frombuffer(segment["starts"], np.int64)
        for w in alive:
            size = self.length[w]
            terms = slot[self.codes[self.first[w]:self.first[w] + size]]
            found = None
            for offset in np.argsort(counts[terms], kind="stable"):
                where = positions[ends[terms[offset]] - counts[terms[offset]]:ends[terms[offset]]]
                if found is None:
                    found = where - offset
                else:
                    at = np.searchsorted(where, found + offset - slop)
                    near = np.append(where, np.iinfo(np.int64).max)[at]
                    found = found[near <= found + offset + slop]
                if not len(found):
                    break
            # A window lies within one document.
            found = found[found >= 0]
            own = np.searchsorted(starts, found, side="right")
            found = found[found + size <= starts[np.minimum(own, len(starts) - 1)]]
            if len(found):
                yield self.item[w], int(size), found


def search(index: DataFrame, items: DataFrame, item_id: str = "item_id", text: str = "text", window: int = 10, slop: int = 0, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Passages of ``items`` in the indexed documents.

    Every window of ``window`` consecutive words of an item is looked up; an
    item of fewer words is one window, and one without words matches nothing.
    Returns ``doc_id, item_id`` (as text) and ``first_word, end_word``: the
    half-open ranges of document words that overlapping windows of the item
    cover.  ``slop`` 0 gives exact phrases, a larger one proximity matches.
    Their distinct texts are read in blocks of ``block_chars`` characters and
    at most one text more, so copies of an item cost no memory.
    """
    spark = index.sparkSession
    items = items.select(F.col(item_id).cast("string").alias("item_id"), F.col(text).alias("text")).where(F.length("text") > 0)
    key = F.unhex(F.sha2("text", 256)).alias("key")
    dealt, blocks = deal_blocks(items.select("text").distinct(), F.length("text"), block_chars)
    dealt = Scratch(spark, "test-passages").store(dealt.select(key, "text", "block"), "texts")
    schema = "doc_id long, key binary, first_word long, end_word long"
    found = None
    for block in range(blocks):
        own = dealt.where(F.col("block") == block).select("key", "text").collect()
        shared = spark.sparkContext.broadcast(Windows([(bytes(r.key), r.text) for r in own], window))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for segment in batch.to_pylist():
                    rows = match_ranges(segment, shared.value, slop)
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(rows, (pa.int64(), pa.binary(), pa.int64(), pa.int64()))], names=["doc_id", "key", "first_word", "end_word"])

        part = index.mapInArrow(run, schema)
        found = part if found is None else found.unionByName(part)
    return found.join(items.select("item_id", key), "key").select("doc_id", "item_id", "first_word", "end_word")


def match_ranges(segment: dict, windows: Windows, slop: int) -> tuple[list, list, list, list]:
    """Ranges of document words covered by each item, with overlapping windows joined."""
    doc_ids, starts = np.frombuffer(segment["doc_ids"], np.int64), np.frombuffer(segment["starts"], np.int64)
    hits: dict[int, list[tuple[int, int]]] = {}
    for item, size, found in windows.matches(segment, slop):
        hits.setdefault(item, []).extend((int(at), int(at) + size) for at in found)
    out: tuple[list, list, list, list] = ([], [], [], [])
    for item, ranges in hits.items():
        joined: list[list[int]] = []
        for begin, end in sorted(ranges):
            doc = int(np.searchsorted(starts, begin, side="right")) - 1
            if joined and joined[-1][2] == doc and begin <= joined[-1][1]:
                joined[-1][1] = max(joined[-1][1], end)
            else:
                joined.append([begin, end, doc])
        for begin, end, doc in joined:
            for column, value in zip(out, (int(doc_ids[doc]), windows.names[item], begin - int(starts[doc]), end - int(starts[doc]))):
                column.append(value)
    return out


def contamination(documents: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """How much of each document is made of passages of a test set.

    Returns one row per document: ``doc_id``, ``n_words``, ``n_hit`` (words
    inside any occurring window), ``n_items`` and ``items_sha256`` (the items
    with occurring windows), ``contaminated`` (any word is hit).  Documents
    without text have no words.  Rows without an id and rows that share one
    are each judged by their own text.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return apply_by_key(lambda keyed: covered_words(keyed, items, window), rows, "doc_id", "text")


def covered_words(documents: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """``contamination`` of documents where no two texts share an id."""
    scratch = Scratch(documents.sparkSession, "phrase-index")
    index = scratch.store(build_index(documents), "segments")
    ranges = search(index, items, window=window)
    # Words covered by the union of a document's ranges: sorted ranges, each counted beyond the furthest end so far.
    step = lambda a, r: F.struct(
        (a["n"] + F.greatest(F.lit(0).cast("long"), r["end_word"] - F.greatest(a["end"], r["first_word"]))).alias("n"),
        F.greatest(a["end"], r["end_word"]).alias("end"),
    )
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    hits = ranges.groupBy("doc_id").agg(
        F.aggregate(F.array_sort(F.collect_set(F.struct("first_word", "end_word"))), zero, step)["n"].alias("n_hit"),
        F.array_sort(F.collect_set("item_id")).alias("items"),
    )
    return indexed_documents(index).join(hits, "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.coalesce("items", F.array().cast("array<string>"))), 256).alias("items_sha256"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
    )


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the benchmark passages of ten words or more that it repeats."""
    return contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
