"""SentencePiece BPE encoding and decoding of text columns.

Spaces become visible marks and texts are cut into words before them, which no
piece reaches across.  The distinct words of a slice of rows lie end to end in
one flat array of symbols.  Every round looks up all adjacent pairs, takes the
lowest rank in each word, merges its occurrences from left to right and closes
the gaps, until no word has a pair left.  Runs of spaces come last, as their
pieces have the lowest scores of all.
"""

from __future__ import annotations

import codecs
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from tablewright.llm.storage import slices
from tablewright.sources.tables import read_table

SPACE = "▁"
WORD = re.compile(f"{SPACE}?[^{SPACE}]+|{SPACE}")
#: Merged words that a task remembers from one slice to the next.
REMEMBERED = 1 << 18

codecs.register_error("each-byte", lambda error: ("\ufffd" * (error.end - error.start), error.end))


@dataclass
class PieceModel:
    """Arrays of a SentencePiece BPE model; small, so every task gets a copy."""

    letters: np.ndarray  # code points that are pieces, sorted
    letter_ids: np.ndarray  # and the ids of these pieces
    keys: np.ndarray  # sorted pair keys: left id * 2**32 + right id
    ranks: np.ndarray  # rank of each pair, 0 for the best score; a last entry for "no pair"
    merged: np.ndarray  # the piece that each pair becomes
    byte_ids: np.ndarray  # piece of each single byte, for characters without a piece
    spaces: np.ndarray  # piece of each number of spaces; -1 if there is none
    space_starts: np.ndarray  # for each number of spaces below the longest piece, where the pieces of such a run start
    spelled: list[bytes]  # text of each id
    opens: np.ndarray  # ids that lose a leading space at the start of a text


def merge_spaces(count: int, lengths: set[int]) -> list[int]:
    """Lengths of the pieces of a run of spaces: all pairs rank alike, so the leftmost is merged again and again."""
    run, k = [1] * count, 0
    while k < len(run) - 1:
        if run[k] + run[k + 1] in lengths:
            run[k:k + 2] = [run[k] + run[k + 1]]
            k = 0
        else:
            k += 1
    return run


def load_model(path: str) -> PieceModel:
    """Read a SentencePiece BPE model with byte pieces, no text normalisation and a space put before each text."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    names = [model.id_to_piece(i) for i in range(size)]
    plain = {p: i for i, p in enumerate(names) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
    bytes_ = {int(p[3:5], 16): i for i, p in enumerate(names) if model.is_byte(i)}
    letters = sorted(p for p in plain if len(p) == 1)
    runs = {len(p): i for p, i in plain.items() if not p.strip(SPACE)}
    longest = max(runs, default=0)
    tails = [merge_spaces(k, set(runs)) for k in range(longest)]
    scores = {p: model.get_score(i) for p, i in plain.items()}
    lowest = {scores[SPACE * k] for k in runs if k > 1}
    fits = (
        len(bytes_) == 256
        and model.normalize(" ﬁ  é ") == f"{SPACE * 2}ﬁ{SPACE * 2}é{SPACE}"
        and set("".join(plain)) <= set(letters)
        and not any(SPACE in p[1:] for p in plain if p.strip(SPACE))
        and all(merge_spaces(longest + k, set(runs)) == [longest, *tail] for k, tail in enumerate(tails))
        and len(lowest) <= 1
        and all(s > max(lowest, default=-np.inf) for p, s in scores.items() if p.strip(SPACE))
    )
    if not fits:
        raise ValueError(f"{path} is no BPE model with byte pieces, unchanged texts and words that begin with a space")
    pairs = [(plain[p[:k]], plain[p[k:]], i, -scores[p]) for p, i in plain.items() if p.strip(SPACE) for k in range(1, len(p)) if p[:k] in plain and p[k:] in plain]
    left, right, merged, cost = (np.array(c) for c in zip(*pairs))
    keys = (left.astype(np.int64) << 32) | right
    order = np.argsort(keys)
    ranks = np.unique(cost, return_inverse=True)[1]
    spelled = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else b"" if model.is_control(i) else " ⁇ ".encode() if model.is_unknown(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(names)]
    return PieceModel(
        np.array([ord(c) for c in letters], np.int64), np.array([plain[c] for c in letters], np.int64),
        keys[order], np.append(ranks[order], len(pairs)), np.append(merged[order], -1),
        np.array([bytes_[b] for b in range(256)], np.int64),
        np.array([runs.get(k, -1) for k in range(longest + 1)], np.int64),
        np.array([[k in np.cumsum([0, *tail[:-1]]) for k in range(longest)] for tail in tails]),
        spelled, np.array([p in plain and p.startswith(SPACE) for p in names]),
    )


def find_pairs(left: np.ndarray, right: np.ndarray, model: PieceModel) -> np.ndarray:
    """Where each pair of symbols stands in the pair keys; their number if nowhere."""
    wanted = (left << 32) | right
    found = np.searchsorted(model.keys, wanted)
    found[found == len(model.keys)] = 0
    return np.where(model.keys[found] == wanted, found, len(model.keys))


def merge_words(words: list[str], model: PieceModel) -> tuple[np.ndarray, np.ndarray]:
    """Ids of many words end to end, and the number of ids of each word.

    A character without a piece becomes the pieces of its bytes.
    """
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    found = np.minimum(np.searchsorted(model.letters, points), len(model.letters) - 1)
    # Characters without a piece stay in the array as numbers above all ids, which no pair has.
    above = len(model.spelled)
    symbols = np.where(model.letters[found] == points, model.letter_ids[found], above + points)
    word = np.repeat(np.arange(len(words)), sizes)
    none = len(model.keys)

    def pairs_at(at: np.ndarray) -> np.ndarray:
        after = np.minimum(at + 1, len(symbols) - 1)
        return np.where((word[at] == word[after]) & (after > at), find_pairs(symbols[at], symbols[after], model), none)

    done = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    pairs = pairs_at(np.arange(len(symbols)))
    while len(symbols):
        rank = model.ranks[pairs]
        first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        length = np.diff(np.append(first, len(word)))
        lowest = np.minimum.reduceat(rank, first)
        open_ = np.repeat(lowest < none, length)
        if not open_.all():
            done.append((symbols[~open_], word[~open_]))
            symbols, word, pairs, rank, lowest, length = symbols[open_], word[open_], pairs[open_], rank[open_], lowest[lowest < none], length[lowest < none]
            if not len(symbols):
                break
        at = np.flatnonzero(rank == np.repeat(lowest, length))
        # Of pairs that overlap, every second one is merged, from the left.
        fresh = np.append(True, np.diff(at) > 1)
        at = at[(at - at[np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))]) % 2 == 0]
        at = in_turn(at, symbols, word, pairs, model)
        symbols[at] = model.merged[pairs[at]]
        stays, changed = np.ones(len(symbols), bool), np.zeros(len(symbols), bool)
        stays[at + 1] = False
        changed[at] = True
        # The symbol before a merged pair may be the end of another one.
        changed[np.maximum(at - 1, 0)] = True
        changed[np.maximum(at - 2, 0)] = True
        symbols, word, pairs, changed = symbols[stays], word[stays], pairs[stays], np.flatnonzero(changed[stays])
        pairs[changed] = pairs_at(changed)
    symbols, word = (np.concatenate(part) for part in zip(*done))
    order = np.argsort(word, kind="stable")
    symbols, word = symbols[order], word[order]
    other = np.flatnonzero(symbols >= above)
    if len(other):
        spelled = [model.byte_ids[list(chr(c).encode("utf-8", "surrogatepass"))] for c in (symbols[other] - above).tolist()]
        counts = np.ones(len(symbols), np.int64)
        counts[other] = [len(s) for s in spelled]
        symbols, word, into = np.repeat(symbols, counts), np.repeat(word, counts), np.repeat(symbols >= above, counts)
        symbols[into] = np.concatenate(spelled)
    return symbols, np.bincount(word, minlength=len(words))


def in_turn(at: np.ndarray, symbols: np.ndarray, word: np.ndarray, pairs: np.ndarray, model: PieceModel) -> np.ndarray:
    """Those of the pairs ``at``, from the left of each word, that are merged before anything else in the word.

    Where a merged pair forms a pair of no higher rank with a neighbour, that
    one is next, so the rest of the word waits for another round.
    """
    several = np.append(False, word[at[1:]] == word[at[:-1]])
    several |= np.append(several[1:], False)
    own = at[several]
    if not len(own):
        return at
    new, rank, last = model.merged[pairs[own]], model.ranks[pairs[own]], len(symbols) - 1
    after, before = np.minimum(own + 2, last), np.maximum(own - 1, 0)
    left = symbols[before]
    joined = np.append(False, own[1:] == own[:-1] + 2)
    left[joined] = new[:-1][joined[1:]]
    sooner = (word[after] == word[own]) & (own + 2 <= last) & (model.ranks[find_pairs(new, symbols[after], model)] <= rank)
    sooner |= (word[before] == word[own]) & (own > 0) & (model.ranks[find_pairs(left, new, model)] <= rank)
    if not sooner.any():
        return at
    # Number of such pairs before each one in its word.
    total = np.cumsum(sooner) - sooner
    start = np.maximum.accumulate(np.where(np.append(True, word[own[1:]] != word[own[:-1]]), np.arange(len(own)), 0))
    keep = np.ones(len(at), bool)
    keep[several] = total == total[start]
    return at[keep]


def join_spaces(ids: np.ndarray, text: np.ndarray, model: PieceModel) -> tuple[np.ndarray, np.ndarray]:
    """Merge runs of single spaces within a text into the longest pieces of spaces, from the left."""
    single = ids == model.spaces[1]
    more = np.append(False, single[1:] & single[:-1] & (text[1:] == text[:-1])) if len(ids) else single
    if not more.any():
        return ids, text
    first = np.flatnonzero(~more)
    length = np.diff(np.append(first, len(ids)))
    within, length, longest = np.arange(len(ids)) - np.repeat(first, length), np.repeat(length, length), len(model.spaces) - 1
    # Whole pieces of the longest kind come first, then what is left of the run.
    whole = within // longest < length // longest
    starts = np.flatnonzero(np.where(whole, within % longest == 0, model.space_starts[length % longest, within % longest]))
    return np.where(single[starts], model.spaces[np.diff(np.append(starts, len(ids)))], ids[starts]), text[starts]


class Encoder:
    """Encodes slices of texts one after the other and remembers the words seen so far."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.ids, self.sizes = np.empty(0, np.int64), np.empty(0, np.int64)

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        """Ids of each text; null and empty texts have none."""
        if len(self.number) > REMEMBERED:
            self.forget()
        words, counts = [], []
        for text in texts:
            own = WORD.findall(SPACE + text.replace(" ", SPACE)) if text else []
            words += own
            counts.append(len(own))
        new = [w for w in dict.fromkeys(words) if w not in self.number]
        if new:
            self.number.update(zip(new, range(len(self.number), len(self.number) + len(new))))
            ids, sizes = merge_words(new, self.model)
            self.ids, self.sizes = np.concatenate([self.ids, ids]), np.concatenate([self.sizes, sizes])
        used = np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))
        begin, taken = (np.cumsum(self.sizes) - self.sizes)[used], self.sizes[used]
        flat = self.ids[np.arange(taken.sum()) + np.repeat(begin - (np.cumsum(taken) - taken), taken)]
        text = np.repeat(np.repeat(np.arange(len(texts)), counts), taken)
        flat, text = join_spaces(flat, text, self.model)
        bounds = np.append(0, np.cumsum(np.bincount(text, minlength=len(texts)))) if texts else np.zeros(1, np.int64)
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(flat, pa.int32()))


def encode(df: DataFrame, model: PieceModel, text: str = "text", ids: str = "piece_ids") -> DataFrame:
    """Add the column ``ids`` with the piece ids of ``text``, without marks for its begin and end.

    A null or empty text gets an empty list.  All other columns stay as they
    are; a column already named ``ids`` is replaced.
    """
    keep = [f for f in df.schema.fields if f.name != ids]
    shared = df.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for part in slices(batches, text):
            column = part.column(part.schema.get_field_index(text)).to_pylist()
            yield pa.RecordBatch.from_arrays([*part.columns, encoder.encode(column)], names=[*part.schema.names, ids])

    schema = StructType([*keep, StructField(ids, ArrayType(IntegerType(), False), False)])
    return df.select(*[F.col(f"`{f.name}`") for f in keep]).mapInArrow(run, schema)


def spell(ids: np.ndarray, model: PieceModel) -> str:
    """The text of a list of ids; every byte that is no valid UTF-8 becomes the replacement character."""
    text = b"".join(map(model.spelled.__getitem__, ids.tolist()))
    seen = next((i for i in ids.tolist() if model.spelled[i]), None)
    if seen is not None and model.opens[seen]:
        text = text[1:]
    try:
        return text.decode()
    except UnicodeDecodeError:
        return text.decode("utf-8", "each-byte")


def decode(df: DataFrame, model: PieceModel, ids: str = "piece_ids", text: str = "decoded") -> DataFrame:
    """Add the column ``text`` with the text that the piece ids in ``ids`` spell; a null list gives an empty text.

    Other columns stay as they are; a column already named ``text`` is replaced.
    """
    keep = [f for f in df.schema.fields if f.name != text]
    shared = df.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(batch.schema.get_field_index(ids))
            texts = [spell(row.values.to_numpy(), own) if row.is_valid else "" for row, own in zip(lists, repeat(shared.value))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, text])

    schema = StructType([*keep, StructField(text, StringType(), False)])
    return df.select(*[F.col(f"`{f.name}`") for f in keep]).mapInArrow(run, schema)


def model_path(folder: str | None = None, name: str = "piece_bpe_32k.model") -> str:
    """The model file ``name`` in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document into pieces and decode it again: ``doc_id``, number of pieces, digests of the ids and of the decoded text."""
    model = load_model(model_path())
    encoded = encode(read_table(spark, root, "documents").select("doc_id", "text"), model).drop("text")
    return decode(encoded, model).select(
        "doc_id",
        F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("piece_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
