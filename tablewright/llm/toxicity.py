"""Toxicity scores from how well two zstandard dictionaries compress a text.

Both dictionaries hold common words of ordinary texts, and one also the words
and phrases that are typical of texts labelled toxic.  Every window of a few words is compressed with
both; a window that the toxic dictionary makes clearly shorter counts as
evidence, and a text's evidence is turned into a probability that was
calibrated on labelled texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tablewright.llm.phrases import words
from tablewright.llm.storage import slices
from tablewright.sources.tables import read_table

#: Words in a window, which starts in the middle of the one before, and in the longest phrase that is learned.
WINDOW = 4
#: Starts every window and ends both dictionaries, so that even a short window is compressed and not stored as it is.
FRAME = b"<0123456789abcdefghijklm>"
#: Bytes by which the toxic dictionary must make a window shorter before it counts.
MARGIN = 2
#: Common ordinary words that both dictionaries hold.
SHARED_WORDS = 4000


@dataclass
class ToxicityModel:
    """Two dictionaries of equal size and the weights that calibrate their difference; a few kilobytes."""

    ordinary: bytes
    toxic: bytes
    weights: np.ndarray

    def compressors(self) -> tuple[zstandard.ZstdCompressor, zstandard.ZstdCompressor]:
        made = []
        for content in (self.ordinary, self.toxic):
            dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(level=3)
            made.append(zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_content_size=False, write_dict_id=False))
        return made[0], made[1]


def evidence(texts: list[str | None], model: ToxicityModel) -> np.ndarray:
    """For each text, ``log(1 + x)`` of the bytes that the toxic dictionary saves beyond the margin, in all and per 100 words."""
    ordinary, toxic = (c.compress for c in model.compressors())
    out = np.zeros((len(texts), 2))
    for k, text in enumerate(texts):
        found = words(text)
        saved = 0
        for at in range(0, max(1, len(found) - WINDOW // 2), WINDOW // 2):
            window = b"%b %b " % (FRAME, b" ".join(found[at:at + WINDOW]))
            saved += max(0, len(ordinary(window)) - len(toxic(window)) - MARGIN)
        out[k] = saved, 100 * saved / max(1, len(found))
    return np.log1p(out)


def probability(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """A logistic curve of the features that rises from a floor to 1; ``weights``: constant, features, floor."""
    curve = 1 / (1 + np.exp(-np.clip(weights[0] + features @ weights[1:-1], -30, 30)))
    return weights[-1] + (1 - weights[-1]) * curve


def spread(texts: list[str], size: int = 1, wanted: Callable[[tuple[bytes, ...]], bool] | None = None) -> Counter:
    """In how many texts each phrase of ``size`` words occurs, not counting places whose surroundings were seen before (copies)."""
    seen: set[tuple[bytes, ...]] = set()
    counts: Counter = Counter()
    for text in texts:
        found = words(text)
        # The words some way off tell a copied text from a phrase that many texts use.
        before, after = found[:1] * 8 + found, found + found[-1:] * 8
        places = {place for place in zip(before, *[found[k:] for k in range(size)], after[size + 7:]) if wanted is None or wanted(place[1:-1])} - seen
        seen |= places
        counts.update({place[1:-1] for place in places})
    return counts


def log_likelihood(toxic: int, ordinary: int, n_toxic: int, n_ordinary: int) -> float:
    """How surely a phrase is more widespread in toxic texts (the G statistic); 0 if it is not."""
    if toxic * n_ordinary <= ordinary * n_toxic:
        return 0.0
    share, total = (toxic + ordinary) / (n_toxic + n_ordinary), 0.0
    for held, texts in ((toxic, n_toxic), (ordinary, n_ordinary)):
        total += held * np.log(held / (texts * share)) if held else 0.0
        total += (texts - held) * np.log((texts - held) / (texts * (1 - share))) if held < texts else 0.0
    return 2 * total


def toxic_phrases(toxic_texts: list[str], ordinary_texts: list[str], ordinary: Counter) -> list[bytes]:
    """All words and phrases that are significantly more widespread in toxic texts, the surest last; of one within another, the surer."""
    sizes = len(toxic_texts), len(ordinary_texts)
    found: dict[tuple[bytes, ...], float] = {}
    counts = spread(toxic_texts)
    for size in range(1, WINDOW + 1):
        # The limit allows for the number of phrases that are looked at.
        limit = 2 * np.log(20 * max(1, len(counts)))
        least = next((n for n in range(1, sizes[0] + 1) if log_likelihood(n, 0, *sizes) > limit), sizes[0] + 1)
        common = {phrase for phrase, n in counts.items() if n >= least}
        others = ordinary if size == 1 else spread(ordinary_texts, size, common.__contains__)
        found |= {phrase: value for phrase in common if (value := log_likelihood(counts[phrase], others[phrase], *sizes)) > limit}
        if size == WINDOW or not common:
            break
        counts = spread(toxic_texts, size + 1, lambda phrase: phrase[1:] in common and phrase[:-1] in common)
    parts = lambda phrase: {phrase[a:b] for a in range(len(phrase)) for b in range(a + 1, len(phrase) + 1)}
    kept: list[tuple[bytes, ...]] = []
    taken: set[tuple[bytes, ...]] = set()
    held: set[tuple[bytes, ...]] = set()
    for phrase in sorted(found, key=lambda phrase: (-found[phrase], -len(phrase), phrase)):
        if phrase not in held and taken.isdisjoint(parts(phrase)):
            kept.append(phrase)
            taken.add(phrase)
            held |= parts(phrase)
    return [b" ".join(phrase) for phrase in reversed(kept)]


def train(texts: list[str], labels: list[int], dictionary_bytes: int = 16384) -> ToxicityModel:
    """Fit the dictionaries and the calibration to labelled texts.

    Both dictionaries share the common words of ordinary texts, so that a
    window gains nothing from the toxic one by merely looking like its
    language.  The toxic dictionary adds up to ``dictionary_bytes`` of the words
    and phrases that are typical of toxic texts, and the ordinary one further
    ordinary words in their place.  Without texts of both kinds the score is
    the smoothed share of toxic labels.
    """
    flags = np.array(labels, dtype=float)
    toxic_texts, ordinary_texts = ([t for t, y in zip(texts, labels) if y == kind] for kind in (1, 0))
    ordinary = spread(ordinary_texts)
    marks = toxic_phrases(toxic_texts, ordinary_texts, ordinary) if toxic_texts and ordinary_texts else []
    own = b"".join(b" %b " % phrase for phrase in marks)[-dictionary_bytes:]
    known = set(marks)
    common = [word for word, in sorted(ordinary, key=lambda phrase: (-ordinary[phrase], phrase)) if word not in known]
    shared = b"".join(b" %b " % word for word in reversed(common[:SHARED_WORDS]))
    filler = b"".join(b" %b " % word for word in common[SHARED_WORDS:SHARED_WORDS + len(own)])[:len(own)].ljust(len(own))
    model = ToxicityModel(filler + shared + FRAME, own + shared + FRAME, np.array([np.log((flags.sum() + 1) / (len(flags) - flags.sum() + 1)), 0.0, 0.0, 0.0]))
    if not toxic_texts or not ordinary_texts:
        return model
    # A logistic curve above a floor: some labels say toxic without any evidence in the text, and
    # alternately each such label is weighed by how likely that is and the curve is fitted again.
    features = evidence(texts, model)
    floor, real = 0.05, flags
    for _ in range(25):
        weights = logistic_fit(features, real)
        p = probability(features, np.append(weights, floor))
        curve = (p - floor) / (1 - floor)
        real = flags * curve / p
        floor = float(np.clip((flags - real).sum() / (1 - curve).sum(), 1e-3, 0.5)) if curve.sum() < len(curve) else floor
    model.weights = np.append(weights, floor)
    return model


def logistic_fit(features: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression with a slight ridge, by Newton's method; the first is the constant."""
    design, weights = np.column_stack([np.ones(len(target)), features]), np.zeros(1 + features.shape[1])
    for _ in range(50):
        p = probability(features, np.append(weights, 0.0))
        curve = (design * (p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(len(weights))
        step = np.linalg.solve(curve, design.T @ (p - target) + 0.01 * weights)
        weights = weights - np.clip(step, -4, 4)
        if np.abs(step).max() < 1e-8:
            break
    return weights


def fit_toxicity(documents: DataFrame, labels: DataFrame, usable: Column | None = None, per_class: int = 2000, longest: int = 20000) -> ToxicityModel:
    """Fit a model to labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null rows are left out),
    and ``usable`` selects the labels that may be learned from.  At most
    ``per_class`` labels of each kind are used, picked by a hash of the id,
    and of those the documents of at most ``longest`` characters.
    """
    known = labels.select("doc_id", "toxic").where(F.col("toxic").isin(0, 1) & (F.lit(True) if usable is None else usable))
    picked = None
    for kind in (0, 1):
        own = known.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        picked = own if picked is None else picked.union(own)
    rows = documents.select("doc_id", "text").where(F.length("text") <= longest).join(F.broadcast(picked), "doc_id").orderBy("doc_id").collect()
    return train([r.text for r in rows], [r.toxic for r in rows])


def score_toxicity(documents: DataFrame, model: ToxicityModel, score: str = "score") -> DataFrame:
    """Add the column ``score`` (0 to 1, higher: likelier toxic) to every document.

    A null or empty text is scored as one without evidence.  All other
    columns stay as they are; a column already named ``score`` is replaced.
    """
    own = documents.select(*[F.col(f"`{c}`") for c in documents.columns if c != score])
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            texts = part.column(part.schema.get_field_index("text")).to_pylist()
            scores = probability(evidence(texts, shared.value), shared.value.weights)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores)], names=[*part.schema.names, score])

    return own.mapInArrow(run, StructType([*own.schema.fields, StructField(score, DoubleType())]))


def held_out(doc_id: str = "doc_id") -> Column:
    """The third of the documents whose labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels outside the held-out third; ``predicted`` is 1 from a score of 0.7."""
    documents = read_table(spark, root, "documents")
    model = fit_toxicity(documents, read_table(spark, root, "labels"), ~held_out())
    return score_toxicity(documents.select("doc_id", "text"), model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
