"""Licence notices in texts, also slightly altered ones.

Overlapping windows of words are compared with notice templates by MinHash.
Each band is a single hash, and there are so many of them that a window which
holds a template meets it in at least one band almost surely.  Every template
met that way is then checked exactly, by the share of its word shingles that
the window contains.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.notices import NOTICES, PHRASES, whole_texts
from tablewright.llm.phrases import words
from tablewright.llm.shingles import mix
from tablewright.llm.storage import slices
from tablewright.sources.tables import read_table

#: Words in a shingle; a shorter template is one shingle.
SHINGLE = 5
#: Share of a template's shingles that a window must contain.
CONTAINED = 0.8
#: A window has at most four times a template's shingles, so a template contained to 80 % has a Jaccard
#: similarity of at least 0.8 / 4.2, and 32 bands of one hash miss it with a probability of about 0.1 %.
BANDS = 32

_SEEDS = np.random.default_rng(11).integers(1, 1 << 63, BANDS).astype(np.uint64) | np.uint64(1)


def word_hashes(found: list[bytes], known: dict[bytes, int]) -> np.ndarray:
    """64-bit hashes of words; ``known`` keeps those already hashed."""
    for word in set(found) - known.keys():
        known[word] = xxhash.xxh3_64_intdigest(word)
    return np.fromiter((known[w] for w in found), np.uint64, len(found))


def rolled(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words."""
    out = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for k in range(size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + len(out)]
    return mix(out)


class Templates:
    """Templates in classes of equal shingle length and similar size, with the MinHash bands of each, and phrases by their number of words."""

    def __init__(self, notices: dict[str, list[str]], phrases: dict[str, list[str]] | None = None):
        self.phrases: dict[int, dict[int, str]] = {}
        self.classes: dict[tuple[int, int], list[tuple[str, np.ndarray, np.ndarray]]] = {}
        known: dict[bytes, int] = {}
        for name, texts in notices.items():
            for text in texts:
                hashes = word_hashes(words(text), known)
                if not len(hashes):
                    continue
                size = min(SHINGLE, len(hashes))
                own = np.unique(rolled(hashes, size))
                # Blocks of the next power of two; a window is two blocks, and each block starts one.
                block = 1 << int(len(own) - 1).bit_length()
                lowest = (own[:, None] * _SEEDS).min(axis=0)
                self.classes.setdefault((size, block), []).append((name, own, lowest))
        for name, texts in (phrases or {}).items():
            for text in texts:
                hashes = word_hashes(words(text), known)
                self.phrases.setdefault(len(hashes), {})[int(rolled(hashes, len(hashes))[0])] = name


def find_notices(hashes: np.ndarray, starts: np.ndarray, templates: Templates) -> Iterator[tuple[int, int, float, str, int, int]]:
    """``(text number, words matched less words missing, share contained, notice, first word, end word)`` for the words of many texts end to end."""
    for size, names in templates.phrases.items():
        runs = rolled(hashes, size)
        for at in np.flatnonzero(np.isin(runs, np.fromiter(names, np.uint64, len(names)))):
            text = int(np.searchsorted(starts, at, side="right")) - 1
            if at + size <= starts[text + 1]:
                yield text, size, 1.0, names[int(runs[at])], int(at - starts[text]), int(at + size - starts[text])
    for size in {size for size, _ in templates.classes}:
        shingles = rolled(hashes, size)
        if len(shingles):
            yield from near_notices(shingles, starts, templates, size)


def near_notices(shingles: np.ndarray, starts: np.ndarray, templates: Templates, size: int) -> Iterator[tuple[int, int, float, str, int, int]]:
    """The templates with shingles of ``size`` words that the texts contain well enough."""
    classes = sorted(((block, own) for (length, block), own in templates.classes.items() if length == size), key=lambda x: x[0])
    hits = [np.zeros((len(own), -(-len(shingles) // block)), bool) for block, own in classes]
    for band, seed in enumerate(_SEEDS):
        low, width = shingles * seed, 1
        for (block, own), met in zip(classes, hits):
            # The lowest hashes of wide blocks come from those of the narrower ones before.
            low, width = np.minimum.reduceat(low, np.arange(0, len(low), block // width)), block
            pairs = np.append(np.minimum(low[:-1], low[1:]), low[-1:])
            for k, (_, _, lowest) in enumerate(own):
                met[k] |= pairs == lowest[band]
    for (block, own), met in zip(classes, hits):
        cuts = np.arange(0, len(shingles), block)
        for k, window in zip(*np.nonzero(met)):
            name, wanted, _ = own[k]
            begin, end = int(cuts[window]), min(int(cuts[window]) + 2 * block, len(shingles))
            # A window may reach over several texts; each is checked for itself.
            first, last = np.searchsorted(starts, [begin, end - 1], side="right") - 1
            for text in range(first, last + 1):
                a, b = max(begin, int(starts[text])), min(end, int(starts[text + 1]) - size + 1)
                held = a + np.flatnonzero(np.isin(shingles[a:max(a, b)], wanted))
                share = len(np.unique(shingles[held])) / len(wanted)
                if share >= CONTAINED:
                    matched = round(share * len(wanted))
                    yield int(text), 2 * matched - len(wanted) + size - 1, share, name, int(held[0] - starts[text]), int(held[-1] + size - starts[text])


def default_templates() -> Templates:
    """Whole texts, notices and short forms of common licences."""
    texts = whole_texts()
    return Templates({name: NOTICES.get(name, []) + texts.get(name, []) for name in [*NOTICES, *(texts.keys() - NOTICES.keys())]}, PHRASES)


def scan_licenses(documents: DataFrame, notices: dict[str, list[str]] | None = None) -> DataFrame:
    """Licence notices of every document.

    ``notices`` maps names to template texts, by default common licences.
    Returns ``doc_id``, ``licenses`` (the names found, sorted) and
    ``matches``: where each notice stands and the share of the template's
    shingles found there.  Where notices overlap (as versions of one licence
    do), the one with most matching words counts.  A null or empty text has none.
    """
    shared = documents.sparkSession.sparkContext.broadcast(default_templates() if notices is None else Templates(notices))
    kind = pa.list_(pa.struct([("license", pa.string()), ("first_word", pa.int64()), ("end_word", pa.int64()), ("contained", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            found = [words(text) for text in part.column(1).to_pylist()]
            starts = np.append(0, np.cumsum([len(w) for w in found]))
            matches: list[list[dict]] = [[] for _ in found]
            hits = set(find_notices(word_hashes([w for own in found for w in own], {}), starts, shared.value))
            for text, _, share, name, begin, end in sorted(hits, key=lambda hit: (hit[0], -hit[1], -hit[2], hit[4], hit[3])):
                if all(end <= other["first_word"] or begin >= other["end_word"] for other in matches[text]):
                    matches[text].append({"license": name, "first_word": begin, "end_word": end, "contained": share})
            names = [sorted({m["license"] for m in own}) for own in matches]
            yield pa.RecordBatch.from_arrays([part.column(0).cast(pa.int64()), pa.array(names, pa.list_(pa.string())), pa.array(matches, kind)], names=["doc_id", "licenses", "matches"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, licenses array<string>, matches array<struct<license: string, first_word: long, end_word: long, contained: double>>")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices found in every document."""
    return scan_licenses(read_table(spark, root, "documents")).withColumn("n_licenses", F.size("licenses"))
