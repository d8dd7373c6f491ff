"""Periodic runs: stretches of words that repeat with a fixed period.

The words of many documents lie in one flat array of numbers.  Short periods
are found by comparing the array with itself at every lag.  For longer ones
there is a scale for each doubling of the period.  At a scale, the hashes of
short word strings are looked at in sliding windows, and the lowest hash of
each window marks a minimizer.  Inside a run the windows repeat at the
distance of the period, so their minimizers do too: pairs of equal minimizers
at a distance of the scale are seeds, which hashes of longer strings extend to
both sides.  Minimizers inside a run of a much shorter period would form
very many pairs; there, the ends of two such runs give the distances to try.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from tablewright.llm.storage import slices

#: Periods below this are found by comparing the words at every lag.
FIRST_SCALE = 16
#: Shortest run, in words.
SHORTEST = 12

#: Hashes of word strings are polynomials modulo two primes, 62 bits in all.
PRIMES = np.array([2147483629, 2147483587], np.uint64)
BASES = np.array([1103515245, 1664525013], np.uint64)


def powers(base: int, prime: int, n: int) -> np.ndarray:
    """``base`` to the power of 0, 1, ... n - 1, modulo ``prime``."""
    out = np.ones(1, np.uint64)
    while len(out) < n:
        step = np.uint64(pow(int(base), len(out), int(prime)))
        out = np.append(out, out * step % prime)
    return out[:n]


class WordStrings:
    """Compares strings of words in a flat array by their hashes."""

    def __init__(self, words: np.ndarray):
        self.n = n = len(words)
        values = np.random.default_rng(11).integers(1, PRIMES.min(), (2, int(words.max()) + 1), np.uint64)
        self.sums, self.up, self.down = [], [], []
        for value, base, prime in zip(values, BASES, PRIMES):
            up = powers(base, prime, n + 1)
            self.sums.append(np.append(np.uint64(0), np.cumsum(value[words] * up[:n] % prime)))
            self.up.append(up)
            self.down.append(powers(pow(int(base), -1, int(prime)), prime, n + 1))

    def hashes(self, length: int) -> np.ndarray:
        """A 64-bit hash, in random order, of the ``length`` words from each position on."""
        last = self.n - length + 1
        high, low = ((sums[length:] - sums[:last]) % prime * down[:last] % prime for sums, down, prime in zip(self.sums, self.down, PRIMES))
        value = (high << np.uint64(31) | low) * np.uint64(0x9E3779B97F4A7C15)
        return (value ^ value >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)

    def equal(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the strings of ``length`` words at ``a`` and at the later places ``b`` are equal."""
        same = np.ones(len(a), bool)
        for sums, up, prime in zip(self.sums, self.up, PRIMES):
            same &= (sums[a + length] - sums[a]) % prime * up[b - a] % prime == (sums[b + length] - sums[b]) % prime
        return same

    def common(self, a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
        """Number of equal words from ``a`` and the later ``b`` on, or before them."""
        room = a if back else self.n - b
        length = np.zeros(len(a), np.int64)
        for step in (1 << k for k in reversed(range(int(room.max(initial=1)).bit_length()))):
            longer = np.flatnonzero(length + step <= room)
            more = length[longer] + step
            shift = more if back else 0
            fits = self.equal(a[longer] - shift, b[longer] - shift, more)
            length[longer[fits]] += step
        return length


def stretches(words: np.ndarray, lag: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the longest stretches of at least two periods in which words ``lag`` apart are equal."""
    same = np.flatnonzero(np.diff(np.concatenate([[False], words[lag:] == words[:-lag], [False]])))
    start, end = same[::2], same[1::2] + lag
    long = end - start >= 2 * lag
    return start[long], end[long]


def minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Where the lowest hash of each window of ``width`` positions stands, the leftmost of equal ones."""
    low, where, covered = hashes, np.arange(len(hashes)), 1
    while covered < width and len(low) > 1:
        step = min(covered, width - covered, len(low) - 1)
        right = low[step:] < low[:-step]
        low, where = np.where(right, low[step:], low[:-step]), np.where(right, where[step:], where[:-step])
        covered += step
    return np.unique(where)


def seeds(strings: WordStrings, scale: int, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances, from ``scale`` to twice that, at which runs may repeat.

    ``known`` holds start, end and period of all runs of shorter periods.
    """
    length = scale // 2
    hashes = strings.hashes(length)
    at = minimizers(hashes, length)
    # A minimizer within a known run of at most half its length stands for that run as a whole.
    runs = known[(2 * known[:, 2] <= length) & (known[:, 1] - known[:, 0] >= length)]
    runs = runs[np.argsort(runs[:, 0])]
    start, end, period = at, at + length, np.zeros(len(at), np.int64)
    if len(runs):
        own = np.maximum(np.searchsorted(runs[:, 0], at, "right") - 1, 0)
        inside = (runs[own, 0] <= at) & (at + length <= runs[own, 1])
        start, end, period = (np.where(inside, column, single) for column, single in zip(runs[own].T, (start, end, period)))
    _, value = np.unique(hashes[at], return_inverse=True)
    order = np.lexsort((at, start, value))
    order = order[np.append(True, (value[order][1:] != value[order][:-1]) | (start[order][1:] != start[order][:-1]))] if len(order) else order
    value, at, start, end, period = value[order], at[order], start[order], end[order], period[order]
    places, distances, seen = [np.empty(0, np.int64)], [np.empty(0, np.int64)], []
    ahead, first = 1, np.arange(len(at))
    while True:
        # Entries of one value are at least a quarter of the scale apart, so few of them are near each other.
        first = first[first + ahead < len(at)]
        other = first + ahead
        near = (value[first] == value[other]) & (start[other] - end[first] < 2 * scale)
        first, other = first[near], other[near]
        if not len(first):
            break
        single = (period[first] == 0) & (period[other] == 0)
        places.append(at[first[single]])
        distances.append(at[other[single]] - at[first[single]])
        a, b = first[~single], other[~single]
        seen.append(np.column_stack([start[a], end[a], start[b], end[b], at[b] - at[a], np.maximum(period[a], period[b])]))
        ahead += 1
    if seen:
        pairs = np.concatenate(seen)
        pairs[:, 4] %= pairs[:, 5]
        for start_a, end_a, start_b, end_b, phase, step in np.unique(pairs, axis=0).tolist():
            # All distances that lay the repeated string of one run on that of the other.
            low, high = max(scale, start_b - end_a + 1), min(2 * scale - 1, end_b - start_a - 1)
            distance = np.arange(low + (phase - low) % step, high + 1, step)
            places.append(np.maximum(start_a, start_b - distance))
            distances.append(distance)
    place, distance = np.concatenate(places), np.concatenate(distances)
    fits = (distance >= scale) & (distance < 2 * scale)
    return place[fits], distance[fits]


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """Start, end and smallest period of every run in a flat array of word numbers, by start and then period.

    A run is a stretch of at least two periods that cannot be extended on
    either side.  Documents must be apart by numbers of their own; ``longest``
    is the length of the longest one.
    """
    found = [np.empty((0, 3), np.int64)]
    for lag in range(1, min(FIRST_SCALE, longest // 2 + 1)):
        start, end = stretches(words, lag)
        found.append(np.column_stack([start, end, np.full(len(start), lag)]))
    known = smallest_periods(np.concatenate(found))
    scale = FIRST_SCALE
    strings = WordStrings(words) if longest >= 2 * scale else None
    while longest >= 2 * scale:
        place, distance = seeds(strings, scale, known)
        start = place - strings.common(place, place + distance, back=True)
        end = place + distance + strings.common(place, place + distance)
        long = end - start >= 2 * distance
        known = smallest_periods(np.concatenate([known, np.column_stack([start, end, distance])[long]]))
        scale *= 2
    return known


def smallest_periods(runs: np.ndarray) -> np.ndarray:
    """Drop repeats of a run and its multiples of the smallest period."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))] if len(runs) else runs
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def text_runs(texts: list[str | None], shortest: int = SHORTEST) -> tuple[list[np.ndarray], list[str]]:
    """For each text the start, length and period of its runs, and its words without the repeats, joined by spaces."""
    words = [(text or "").encode().split() for text in texts]
    number = defaultdict(count(len(texts)).__next__)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    runs, kept = [np.empty((0, 3), np.int64)] * len(texts), [b" ".join(own) for own in words]
    # Texts of similar length are searched together, so that short ones skip the scales of long ones.
    group = np.frexp(sizes)[1]
    for own in (np.flatnonzero((group == g) & (sizes >= shortest)) for g in np.unique(group)):
        if not len(own):
            continue
        # A number of its own follows each text.
        flat = np.concatenate([np.append(np.fromiter(map(number.__getitem__, words[k]), np.int64, sizes[k]), k) for k in own])
        begin = np.cumsum(sizes[own] + 1) - sizes[own] - 1
        found = find_runs(flat, int(sizes[own].max()))
        found = found[found[:, 1] - found[:, 0] >= shortest]
        if not len(found):
            continue
        text = np.searchsorted(begin, found[:, 0], "right") - 1
        repeated = np.zeros(len(flat) + 1, np.int64)
        np.add.at(repeated, found[:, 0] + found[:, 2], 1)
        np.add.at(repeated, found[:, 1], -1)
        repeated = np.cumsum(repeated) > 0
        for k in np.unique(text):
            start, end, period = found[text == k].T
            runs[own[k]] = np.column_stack([start - begin[k], end - start, period])
            cut = repeated[begin[k]:begin[k] + sizes[own[k]]].tolist()
            kept[own[k]] = b" ".join([word for word, gone in zip(words[own[k]], cut) if not gone])
    return runs, [text.decode() for text in kept]


def periodic_runs(df: DataFrame, text: str = "text", runs: str = "runs", collapsed: str = "collapsed", shortest: int = SHORTEST) -> DataFrame:
    """Find every stretch of words of ``text`` that repeats with a fixed period.

    Words are separated by ASCII white space.  A run has at least two periods
    and ``shortest`` words, and neither neighbouring word continues it.  Adds
    ``runs``, a list of ``start`` (word number), ``length`` and ``period`` in
    that order, and ``collapsed``, the words without those that any run holds
    after its first period, joined by single spaces.  A null or empty text has
    no runs and an empty ``collapsed``.  All other columns stay; columns
    already named so are replaced.
    """
    keep = [f for f in df.schema.fields if f.name not in (runs, collapsed)]
    names = ("start", "length", "period")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            found, kept = text_runs(part.column(part.schema.get_field_index(text)).to_pylist(), shortest)
            flat = np.concatenate(found)
            rows = pa.StructArray.from_arrays([pa.array(column) for column in flat.T], names=names)
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, found)]), pa.int32()), rows)
            yield pa.RecordBatch.from_arrays([*part.columns, lists, pa.array(kept, pa.string())], names=[*part.schema.names, runs, collapsed])

    item = StructType([StructField(name, LongType()) for name in names])
    schema = StructType([*keep, StructField(runs, ArrayType(item)), StructField(collapsed, StringType())])
    return df.select(*[F.col(f"`{f.name}`") for f in keep]).mapInArrow(run, schema)


def run_summary(documents: DataFrame) -> DataFrame:
    """One row per document: number of runs, the longest one, and digests of all runs and of the text without repeats.

    Of equally long runs the first is named, and of those that start together
    the one with the shortest period.  ``exponent_milli`` is a thousand times
    the number of periods in it, rounded down.  Without runs these are null.
    """
    found = periodic_runs(documents.select("doc_id", "text")).drop("text")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
