"""Language of texts, also of texts that switch between languages.

The script of a word narrows down its languages; hashed letter n-grams score
it in each of them.  The best sequence of languages over a text's words,
where every switch costs a penalty, labels its spans (Viterbi), and the
language with the most letters is the text's own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.storage import slices
from tablewright.llm.toxicity import held_out
from tablewright.sources.tables import read_table

LETTERS = regex.compile(r"\p{L}[\p{L}\p{M}]*")
#: Slots of hashed letter n-grams, and their longest length in bytes.
SLOTS = 1 << 16
LONGEST = 5
#: Log-odds that a switch of language must gain.
SWITCH = 12.0
#: First code points of the scripts that tell languages apart, each up to the next one.
SCRIPTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"), (0x0600, "arabic"),
    (0x0900, "devanagari"), (0x0980, "indic"), (0x0E00, "thai"), (0x0E80, "lao"), (0x0F00, "tibetan"), (0x1000, "burmese"),
    (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "ethiopic"), (0x1780, "khmer"), (0x1E00, "latin"), (0x1F00, "greek"),
    (0x2000, "latin"), (0x3040, "kana"), (0x3100, "han"), (0xAC00, "hangul"), (0xD800, "han"), (0xFB50, "arabic"), (0xFF00, "latin"), (0x20000, "han"),
]
_SCRIPT_STARTS = np.array([start for start, _ in SCRIPTS])
_SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})
_SCRIPT_CODES = np.array([_SCRIPT_NAMES.index(name) for _, name in SCRIPTS])


@dataclass
class LanguageModel:
    """Per language the log-probability of every n-gram slot and the scripts it is written in."""

    names: list[str]
    scores: np.ndarray  # slots x languages
    scripts: np.ndarray  # scripts x languages


def text_words(text: str | None) -> list[str]:
    return LETTERS.findall(text.lower()) if text else []


def word_scripts(words: list[str]) -> np.ndarray:
    first = np.fromiter((ord(w[0]) for w in words), np.int64, len(words))
    return _SCRIPT_CODES[np.searchsorted(_SCRIPT_STARTS, first, side="right") - 1]


def ngram_slots(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Slots of all byte n-grams of the words, each word between blanks, and the number of the word of each."""
    framed = [b" %b " % w.encode() for w in words]
    data = np.frombuffer(b"".join(framed), np.uint8).astype(np.uint64)
    owner = np.repeat(np.arange(len(words)), np.fromiter(map(len, framed), np.int64, len(framed)))
    slots, owners, rolled = [], [], np.zeros(len(data), np.uint64)
    for n in range(1, LONGEST + 1):
        rolled = rolled[:len(data) - n + 1] * np.uint64(0x100000001B3) + data[n - 1:] + np.uint64(n)
        inside = np.flatnonzero(owner[:len(rolled)] == owner[n - 1:])
        slots.append(((rolled[inside] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(np.int64))
        owners.append(owner[inside])
    return np.concatenate(slots), np.concatenate(owners)


def train(texts: list[str], languages: list[str]) -> LanguageModel:
    """Count the n-grams and scripts of each language's texts."""
    names = sorted(set(languages))
    counts, scripts = np.zeros((SLOTS, len(names))), np.zeros((len(_SCRIPT_NAMES), len(names)))
    for k, name in enumerate(names):
        words = [w for text, own in zip(texts, languages) if own == name for w in text_words(text)]
        if words:
            counts[:, k] = np.bincount(ngram_slots(words)[0], minlength=SLOTS)
            scripts[:, k] = np.bincount(word_scripts(words), minlength=len(scripts)) / len(words)
    scores = np.log(counts + 0.5) - np.log(counts.sum(axis=0) + 0.5 * SLOTS)
    return LanguageModel(names, scores, scripts >= 0.01)


def word_scores(words: list[str], model: LanguageModel) -> np.ndarray:
    """Log-odds of each word in each language against its best one; impossible where the script rules the language out."""
    slots, owner = ngram_slots(words)
    # Every byte counts about once, however many n-grams cover it.
    total = np.column_stack([np.bincount(owner, model.scores[slots, k], len(words)) for k in range(len(model.names))]) / LONGEST
    known = model.scripts[word_scripts(words)]
    total = np.where(known | ~known.any(axis=1, keepdims=True), total, -1e6)
    return np.maximum(total - total.max(axis=1, keepdims=True), -1e3)


def best_path(scores: np.ndarray) -> np.ndarray:
    """The language of each word on the best path, where each switch costs ``SWITCH``."""
    totals = scores.sum(axis=0)
    best = int(totals.argmax())
    # No stretch gains enough in another language to pay for its switches: one language throughout.
    gains = np.cumsum(np.vstack([np.zeros(scores.shape[1]), scores - scores[:, [best]]]), axis=0)
    if (gains - np.minimum.accumulate(gains, axis=0)).max() <= SWITCH / 2:
        return np.full(len(scores), best)
    back, reached = np.empty(scores.shape, np.int32), [0.0] * scores.shape[1]
    stay = range(scores.shape[1])
    for k, row in enumerate(scores.tolist()):
        top = max(stay, key=reached.__getitem__)
        other = reached[top] - SWITCH
        back[k] = [j if reached[j] >= other else top for j in stay]
        reached = [max(reached[j], other) + row[j] for j in stay]
    path, at = np.empty(len(scores), np.int64), max(stay, key=reached.__getitem__)
    for k in range(len(scores) - 1, -1, -1):
        path[k] = at
        at = back[k, at]
    return path


def label_texts(texts: list[str | None], model: LanguageModel) -> list[tuple[str, float, list[dict]]]:
    """Per text: its language, that language's share of the letters, and the spans of words in one language."""
    number: dict[str, int] = {}
    used = [np.array([number.setdefault(w, len(number)) for w in text_words(text)], dtype=np.int64) for text in texts]
    scores = word_scores(list(number), model) if number and model.names else None
    lengths = np.fromiter(map(len, number), np.int64, len(number))
    out = []
    for own in used:
        if not len(own) or scores is None:
            out.append(("und", 0.0, []))
            continue
        path = best_path(scores[own])
        letters = np.bincount(path, lengths[own], len(model.names))
        top = int(letters.argmax())
        first = np.flatnonzero(np.append(True, path[1:] != path[:-1])).tolist()
        spans = [{"first_word": a, "end_word": b, "lang": model.names[path[a]]} for a, b in zip(first, [*first[1:], len(path)])]
        out.append((model.names[top], float(letters[top] / letters.sum()), spans))
    return out


def fit_languages(documents: DataFrame, usable: Column | None = None, per_language: int = 1000, longest: int = 20000) -> LanguageModel:
    """Learn the languages named in the column ``lang``.

    ``usable`` selects the documents that may be learned from.  About
    ``per_language`` documents of each language are used, picked by a hash of
    the id, and of those the ones of at most ``longest`` characters.
    """
    known = documents.where(F.col("lang").isNotNull() & (F.lit(True) if usable is None else usable))
    counts = known.groupBy("lang").count().collect()
    share = F.create_map(*[F.lit(x) for r in counts for x in (r["lang"], min(1.0, per_language / r["count"]))]) if counts else None
    if share is None:
        return train([], [])
    picked = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * share[F.col("lang")]
    rows = known.where(picked & (F.length("text") <= longest)).select("text", "lang").collect()
    return train([r.text for r in rows], [r.lang for r in rows])


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``spans`` of every document.

    ``spans`` are half-open ranges of words in one language, ``score`` is the
    share of letters in the predicted one.  A null text and one without
    letters have the language ``und``, score 0 and no spans.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("first_word", pa.int64()), ("end_word", pa.int64()), ("lang", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            names, scores, spans = zip(*label_texts(part.column(1).to_pylist(), shared.value))
            yield pa.RecordBatch.from_arrays([part.column(0).cast(pa.int64()), pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(spans, kind)], names=["doc_id", "lang_pred", "score", "spans"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double, spans array<struct<first_word: long, end_word: long, lang: string>>")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from those outside the held-out third."""
    documents = read_table(spark, root, "documents")
    found = identify_languages(documents, fit_languages(documents, ~held_out()))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "spans")
