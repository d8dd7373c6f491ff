"""Removing long byte strings that a corpus holds more than once.

A sparse suffix array finds them.  Every string of ``length`` bytes has an
anchor, the place in it whose following bytes hash lowest, so equal strings
have equal anchors.  Anchors whose first bytes occur only once are dropped;
the suffixes at the others are dealt by their leading bytes, with sampled
splitters, into buckets of bounded size, and each bucket is sorted by a
multikey quicksort.  Equal strings are then neighbours: all but the earliest
are repeats.  Runs at the edge of a bucket may go on in the next one, so their
strings are compared once more across buckets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.keys import KEY, add_keys, pack, unpack
from tablewright.llm.storage import Scratch, slices, task_count
from tablewright.sources.tables import read_table

#: Bytes that decide where the anchor of a string lies and whether it can be a repeat.
LEAD = 32
#: Suffixes in a bucket, each of at most about twice the string length.
BUCKET_ROWS = 100_000
#: Bytes of text in which anchors are looked for at once; this takes about 60 times as much memory.
ANCHOR_BYTES = 1 << 19

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256).astype(np.uint64)


def lead_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``LEAD`` bytes that start at each position."""
    up = np.cumprod(np.full(len(data), _FACTOR))
    sums = np.append(np.uint64(0), np.cumsum(_BYTE_VALUES[data] * up))
    down = np.cumprod(np.full(max(0, len(data) - LEAD + 1), _INVERSE))
    value = (sums[LEAD:] - sums[:len(down)]) * down
    value = (value ^ (value >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return value ^ (value >> np.uint64(29))


def anchors(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Anchors of all strings of ``length`` bytes within the texts.

    Returns the hash at each anchor, its text's number, its position, and the
    first and last start of the strings that it anchors.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    span = length - LEAD + 1
    if len(data) < length:
        return tuple(np.empty(0, t) for t in (np.uint64, np.int64, np.int64, np.int64, np.int64))
    hashes = lead_hashes(data)
    # The leftmost lowest hash of each window, from windows of doubling width.
    low, where, width = hashes, np.arange(len(hashes), dtype=np.int32), 1
    while width < span:
        step = min(width, span - width)
        right = low[step:] < low[:-step]
        low, where = np.where(right, low[step:], low[:-step]), np.where(right, where[step:], where[:-step])
        width += step
    ends = np.cumsum(sizes)
    starts = ends - sizes
    owner = np.repeat(np.arange(len(texts)), np.maximum(sizes - length + 1, 0))
    inside = np.arange(len(owner)) - np.repeat(np.cumsum(np.maximum(sizes - length + 1, 0)) - np.maximum(sizes - length + 1, 0), np.maximum(sizes - length + 1, 0))
    begin = starts[owner] + inside
    at = where[begin].astype(np.int64)
    first = np.flatnonzero(np.append(True, (at[1:] != at[:-1]) | (owner[1:] != owner[:-1]))) if len(at) else np.empty(0, np.int64)
    last = np.append(first[1:], len(at)) - 1 if len(first) else first
    text = owner[first]
    return hashes[at[first]], text, at[first] - starts[text], inside[first], inside[last]


def overlapping_pieces(texts: list[bytes], length: int) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Cut long texts so that each string of ``length`` bytes lies in one piece: the pieces, their text's number and their start."""
    pieces, owner, begin = [], [], []
    for k, text in enumerate(texts):
        for at in range(0, max(1, len(text) - length + 1), ANCHOR_BYTES):
            pieces.append(text[at:at + ANCHOR_BYTES + length - 1])
            owner.append(k)
            begin.append(at)
    return pieces, np.array(owner, np.int64), np.array(begin, np.int64)


def suffix_order(matrix: np.ndarray) -> np.ndarray:
    """Order of equally long rows of unsigned 64-bit characters by multikey quicksort.

    Rows are sorted by their first character; only rows that tie go on to the next one.
    """
    order, group = np.arange(len(matrix)), np.zeros(len(matrix), np.int64)
    open_ = order.copy()
    for column in range(matrix.shape[1]):
        character = matrix[order[open_], column]
        order[open_] = order[open_][np.lexsort((character, group[open_]))]
        character = matrix[order[open_], column]
        fresh = np.append(True, (group[open_][1:] != group[open_][:-1]) | (character[1:] != character[:-1]))
        group[open_] = open_[np.maximum.accumulate(np.where(fresh, np.arange(len(open_)), 0))]
        tied = np.append(~fresh[1:], False) | ~fresh
        open_ = open_[tied]
        if not len(open_):
            break
    return order


def candidate_anchors(documents: DataFrame, length: int) -> DataFrame:
    """Anchors whose leading bytes occur more than once: ``doc_id, place``.

    ``place`` packs the anchor's position, the bytes from the first string's
    start to it, and the number of further starts, in 8 bits each for the last two.

    Rows are dealt and sorted by their hash, so equal ones are neighbours; a
    row at the edge of a partition stays, as its neighbour is not seen.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", ANCHOR_BYTES):
            doc_ids = part.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            pieces, owner, begin = overlapping_pieces([(t or "").encode() for t in part.column(1).to_pylist()], length)
            # The texts of a slice are short or only one, whose pieces are taken one by one.
            step = len(pieces) if len(doc_ids) > 1 else 1
            for k in range(0, len(pieces), step):
                hashes, piece, at, first, last = anchors(pieces[k:k + step], length)
                at, back, more = at + begin[k + piece], at - first, last - first
                # 48 bits tell leads apart well enough here: a chance match only lets an anchor through to the exact comparison.
                lead = (hashes >> np.uint64(16)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(lead), pa.array(doc_ids[owner[k + piece]]), pa.array((at << 16) + (back << 8) + more)], names=["lead", "doc_id", "place"])

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, previous, edge = None, None, True
        for batch in batches:
            batch = pa.Table.from_batches([b for b in (held, batch) if b is not None]).combine_chunks().to_batches()
            if not batch:
                continue
            batch = batch[0]
            lead = batch.column(0).to_numpy()
            same = lead[1:] == lead[:-1]
            keep = np.append(edge or lead[0] == previous, same) | np.append(same, False)
            held, previous, edge = batch.slice(batch.num_rows - 1), lead[-2] if len(lead) > 1 else previous, edge and len(lead) == 1
            yield batch.slice(0, batch.num_rows - 1).filter(pa.array(keep[:-1])).select([1, 2])
        if held is not None:
            yield held.select([1, 2])

    rows = documents.mapInArrow(find, "lead long, doc_id long, place long")
    dealt = rows.repartitionByRange("lead", "doc_id").sortWithinPartitions("lead")
    return dealt.mapInArrow(repeated, "doc_id long, place long")


def later_copies(documents: DataFrame, length: int) -> DataFrame:
    """Documents of ``length`` bytes or more whose whole text an earlier one has: ``doc_id`` and ``n_bytes``."""
    size = F.octet_length("text").cast("long")
    texts = documents.where(size >= length).select("doc_id", size.alias("n_bytes"), F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest"))
    first = texts.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    return texts.join(first, "digest").where("doc_id != first").select("doc_id", "n_bytes")


def anchored_suffixes(documents: DataFrame, candidates: DataFrame, length: int) -> DataFrame:
    """For each candidate the bytes that its strings span, from the anchor on and then those before it."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            for doc_id, text, places in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), part.column(2)):
                data, own = text.encode(), places.values.to_numpy()
                at, before, more = own >> 16, own >> 8 & 255, own & 255
                ends = at - before + more + length
                suffixes = [data[a:e] + data[a - b:a] for a, b, e in zip(at.tolist(), before.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(suffixes, pa.binary()), pa.array(np.full(len(at), doc_id)), pa.array(at), pa.array(before.astype(np.int16)), pa.array(more.astype(np.int16))], names=["suffix", "doc_id", "at", "before", "more"])

    places = candidates.groupBy("doc_id").agg(F.collect_list("place").alias("places"))
    joined = documents.join(places, "doc_id").select("doc_id", "text", "places")
    return joined.mapInArrow(cut, "suffix binary, doc_id long, at long, before short, more short")


def compare_bucket(table: pa.Table, length: int) -> Iterator[tuple[int, int, int, bytes | None]]:
    """Repeats in one bucket: ``doc_id``, first and last start of repeated strings, and no digest.

    In the runs at both edges, strings without an earlier one here come as a row with a digest, to be compared across buckets.
    """
    suffixes = table.column(0).to_pylist()
    doc_ids, at, before, more = (table.column(k).to_numpy().astype(np.int64) for k in range(1, 5))
    width = -(-max(map(len, suffixes)) // 8)
    padded = b"".join(s.ljust(8 * width, b"\0") for s in suffixes)
    text = np.frombuffer(padded, ">u8").reshape(len(suffixes), width).astype(np.uint64)
    ties = np.column_stack([before, more]).astype(np.uint64)
    place = np.column_stack([doc_ids, at]).astype(np.int64).view(np.uint64) ^ np.uint64(1 << 63)
    keys = np.concatenate([text, ties, place], axis=1)
    order = suffix_order(keys)
    keys = keys[order]
    # The same bytes around the anchor: every string of a later one repeats the first one's.
    equal = (keys[1:, :-2] == keys[:-1, :-2]).all(axis=1)
    runs = np.append(0, np.cumsum((keys[1:, :LEAD // 8] != keys[:-1, :LEAD // 8]).any(axis=1)))
    heads = []
    for k, row in enumerate(order.tolist()):
        start = int(at[row] - before[row])
        if k and equal[k - 1]:
            yield int(doc_ids[row]), start, start + int(more[row]), None
        else:
            heads.append((int(runs[k]), int(doc_ids[row]), start, row))
    heads.sort()
    last_run, run, seen = int(runs[-1]), -1, set()
    for k, (own, doc_id, start, row) in enumerate(heads):
        edge = own in (0, last_run)
        if own != run:
            run, seen = own, set()
            if not edge and (k + 1 == len(heads) or heads[k + 1][0] != own):
                continue
        split = len(suffixes[row]) - int(before[row])
        span = suffixes[row][split:] + suffixes[row][:split]
        since = None  # start of the repeated strings up to here
        for offset in range(int(more[row]) + 1):
            string = span[offset:offset + length]
            if string in seen:
                since = offset if since is None else since
                continue
            seen.add(string)
            if edge:
                yield doc_id, start + offset, start + offset, xxhash.xxh3_128_digest(string)
            if since is not None:
                yield doc_id, start + since, start + offset - 1, None
                since = None
        if since is not None:
            yield doc_id, start + since, start + int(more[row]), None


def repeated_spans(documents: DataFrame, length: int = 100) -> DataFrame:
    """Where documents repeat strings of ``length`` bytes that start earlier in the corpus.

    A string starts earlier in a document with a smaller ``doc_id`` or before
    in the same document.  Returns ``doc_id`` and ``starts``, ranges of first
    and last start of repeated strings, for documents that have any.
    ``doc_id`` must be an integer without nulls or repeats.
    """
    scratch = Scratch(documents.sparkSession, "repeats")
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    if not LEAD <= length < LEAD + 256:
        raise ValueError(f"length must be from {LEAD} to {LEAD + 255} bytes")
    # All of a later copy is a repeat, whatever else it shares with others.
    copies = scratch.store(later_copies(documents, length), "copies")
    candidates = scratch.store(candidate_anchors(documents, length).join(copies, "doc_id", "left_anti"), "candidates")
    suffixes = anchored_suffixes(documents, candidates, length)
    buckets = task_count(documents.sparkSession, candidates.count(), BUCKET_ROWS)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [b for b in batches if b.num_rows]
        if rows:
            found = list(compare_bucket(pa.Table.from_batches(rows), length))
            columns = list(zip(*found)) or [(), (), (), ()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary()))], names=["doc_id", "first", "last", "string"])

    dealt = suffixes.repartitionByRange(buckets, "suffix", "before", "more", "doc_id", "at")
    found = scratch.store(dealt.mapInArrow(compare, "doc_id long, first long, last long, string binary"), "found")
    scratch.drop("candidates")
    edges = found.where("string is not null")
    earliest = scratch.store(edges.groupBy("string").agg(F.min(F.struct("doc_id", "first")).alias("earliest"), F.count("*").alias("n")).where("n > 1").drop("n"), "earliest")
    across = edges.join(earliest, "string").where(F.struct("doc_id", "first") != F.col("earliest")).select("doc_id", "first", "last")
    whole = copies.select("doc_id", F.lit(0).cast("long").alias("first"), (F.col("n_bytes") - length).alias("last"))
    return found.where("string is null").select("doc_id", "first", "last").union(across).union(whole).groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("starts"))


def kept_bytes(data: bytes, starts: list[dict], length: int) -> tuple[bytes, int]:
    """What is left of ``data`` without the strings at ``starts``, and how many separate runs were cut."""
    kept, end, cuts = [], 0, 0
    for own in starts:
        if own["first"] > end or not cuts:
            kept.append(data[end:own["first"]])
            cuts += 1
        end = max(end, own["last"] + length)
    kept.append(data[end:])
    return b"".join(kept), cuts


def remove_repeats(documents: DataFrame, length: int = 100, as_text: bool = False) -> DataFrame:
    """Cut every byte that a string of ``length`` bytes covers which also starts earlier in the corpus.

    Adds ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and
    ``n_spans`` (separate cuts) to all columns of ``documents``; columns
    already named so are replaced.  A null text counts as empty.  With ``as_text`` the remaining bytes come as a string,
    without the parts of characters that a cut went through.  Rows of equal
    ``doc_id`` and text are one document.  Rows without an id and rows whose
    id stands at several texts count as later than all others.
    """
    packed = pack(documents)
    keyed, unique = add_keys(packed, "doc_id", "text")
    once = keyed if unique else keyed.dropDuplicates([KEY])
    spans = repeated_spans(once.select(F.col(KEY).alias("doc_id"), "text"), length).withColumnRenamed("doc_id", KEY)
    joined = keyed.join(spans, KEY, "left").select("others", "text", "starts")
    added = {"kept": "string" if as_text else "binary", "n_bytes": "long", "n_removed": "long", "n_spans": "long"}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            texts = [(t or "").encode() for t in part.column(1).to_pylist()]
            results = [kept_bytes(t, s or [], length) for t, s in zip(texts, part.column(2).to_pylist())]
            columns = [pa.array([k.decode("utf-8", "ignore") if as_text else k for k, _ in results]), pa.array([len(t) for t in texts]), pa.array([len(t) - len(k) for t, (k, _) in zip(texts, results)]), pa.array([n for _, n in results])]
            yield pa.RecordBatch.from_arrays([*part.columns[:2], *columns], names=["others", "text", *added])

    schema = packed.select("others", "text").schema
    for name, kind in added.items():
        schema = schema.add(name, kind)
    return joined.mapInArrow(cut, schema).select(*unpack([c for c in documents.columns if c not in added]), *added)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Bytes of every document without the 100-byte strings that start earlier in the corpus: counts and a digest of the rest."""
    cut = remove_repeats(read_table(spark, root, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
