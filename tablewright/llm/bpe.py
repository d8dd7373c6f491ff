"""Byte-level BPE encoding and decoding of text columns.

Texts are split into pieces by the vocabulary's split pattern.  The distinct
pieces of a slice of rows are laid end to end in one flat array of symbols,
and numpy merges all of them together: every round looks up the adjacent
pairs in the sorted pair keys by binary search, takes each piece's
lowest-ranked pair and merges its occurrences from left to right.
"""

from __future__ import annotations

import hashlib
import json
import os
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from tablewright.llm.storage import slices
from tablewright.sources.tables import read_table

#: How byte-level vocabularies split text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(rest)) for b in range(256)]


@dataclass
class Vocabulary:
    """Arrays of a byte-level BPE vocabulary; small, so every task gets a copy."""

    first: np.ndarray  # token id of each single byte
    keys: np.ndarray  # sorted pair keys: left id * 2**32 + right id
    ranks: np.ndarray  # merge rank of each key
    merged: np.ndarray  # token id that each key's pair becomes
    pieces: list[bytes]  # bytes of each token id
    special: dict[str, int]  # strings that are one token wherever they stand

    @cached_property
    def split(self) -> regex.Pattern:
        return regex.compile(SPLIT)

    @cached_property
    def special_split(self) -> regex.Pattern | None:
        names = sorted(self.special, key=len, reverse=True)
        return regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None


def load_vocabulary(path: str) -> Vocabulary:
    """Read a byte-level BPE vocabulary from a ``tokenizers`` JSON file."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    ids = spec["model"]["vocab"]
    letters = byte_letters()
    as_byte = {letter: byte for byte, letter in enumerate(letters)}
    pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
    keys = np.array([(ids[a] << 32) | ids[b] for a, b in pairs], dtype=np.uint64)
    merged = np.array([ids[a + b] for a, b in pairs], dtype=np.int64)
    order = np.argsort(keys, kind="stable")
    special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    pieces = [b""] * (1 + max([*ids.values(), *special.values()]))
    for token, i in ids.items():
        pieces[i] = bytes(as_byte[c] for c in token)
    for token, i in special.items():
        pieces[i] = token.encode()
    return Vocabulary(np.array([ids[c] for c in letters], dtype=np.int64), keys[order], order.astype(np.int64), merged[order], pieces, special)


def merge_pieces(pieces: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of many non-empty pieces, end to end, and the number of ids of each piece."""
    sizes = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
    symbols = vocabulary.first[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
    owner = np.repeat(np.arange(len(pieces)), sizes)
    none = len(vocabulary.keys)
    ranks = np.append(vocabulary.ranks, none)

    def key_slots(at: np.ndarray) -> np.ndarray:
        """Where the pair that starts at each position stands in the sorted keys; ``none`` if nowhere."""
        slots = np.full(len(at), none)
        inner = np.flatnonzero(at < len(symbols) - 1)
        inner = inner[owner[at[inner]] == owner[at[inner] + 1]]
        pair = (symbols[at[inner]].astype(np.uint64) << np.uint64(32)) | symbols[at[inner] + 1].astype(np.uint64)
        found = np.minimum(np.searchsorted(vocabulary.keys, pair), none - 1)
        slots[inner] = np.where(vocabulary.keys[found] == pair, found, none)
        return slots

    done_symbols, done_owner = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    slots = key_slots(np.arange(len(symbols)))
    while len(symbols):
        rank = ranks[slots]
        starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(owner))))
        left = lowest < none
        if not left.all():
            done_symbols.append(symbols[~left])
            done_owner.append(owner[~left])
        where = np.flatnonzero(left & (rank == lowest))
        changed = np.zeros(len(symbols), bool)
        if len(where):
            # Of overlapping occurrences (as in "aaa"), every second one is merged, from the left.
            fresh = np.append(True, np.diff(where) > 1)
            run_start = where[np.maximum.accumulate(np.where(fresh, np.arange(len(where)), 0))]
            where = where[(where - run_start) % 2 == 0]
            symbols[where] = vocabulary.merged[slots[where]]
            left[where + 1] = False
            changed[where] = True
            changed[np.maximum(where - 1, 0)] = True
        symbols, owner, slots, changed = symbols[left], owner[left], slots[left], np.flatnonzero(changed[left])
        slots[changed] = key_slots(changed)
    owner = np.concatenate(done_owner)
    return np.concatenate(done_symbols)[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(pieces))


def encode_texts(texts: list[str | None], vocabulary: Vocabulary) -> pa.ListArray:
    """Token ids of each text; null and empty texts have none."""
    number: dict[str, int] = {}
    used, counts = [], []
    for text in texts:
        parts = vocabulary.special_split.split(text) if text and vocabulary.special_split else [text or ""]
        before = len(used)
        for k, part in enumerate(parts):
            if k % 2:
                used.append(-1 - vocabulary.special[part])
            else:
                used.extend([number.setdefault(p, len(number)) for p in vocabulary.split.findall(part)])
        counts.append(len(used) - before)
    ids, sizes = merge_pieces([p.encode() for p in number], vocabulary)
    # Special tokens follow the merged pieces, each as a piece of one id.
    names = np.array(sorted(vocabulary.special.values()), dtype=np.int64)
    used = np.array(used, dtype=np.int64)
    special = used < 0
    used[special] = len(sizes) + np.searchsorted(names, -1 - used[special])
    ids, sizes = np.concatenate([ids, names]), np.concatenate([sizes, np.ones(len(names), np.int64)])
    begin = np.cumsum(sizes) - sizes
    taken = sizes[used]
    ends = np.cumsum(taken)
    flat = ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(begin[used] - (ends - taken), taken)]
    bounds = np.append(0, np.append(0, ends)[np.cumsum(counts)]) if counts else np.zeros(1, np.int64)
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(flat, pa.int32()))


def spell(lists: pa.ListArray, vocabulary: Vocabulary) -> pa.StringArray:
    """The text of each list of token ids."""
    pieces = vocabulary.pieces
    return pa.array([b"".join([pieces[i] for i in row.values.to_numpy()]).decode("utf-8", "replace") if row.is_valid else "" for row in lists], pa.string())


def encode(df: DataFrame, vocabulary: Vocabulary, text: str = "text", ids: str = "token_ids", decoded: str | None = None) -> DataFrame:
    """Add the column ``ids`` with the token ids of ``text``.

    A null or empty text gets an empty list.  Special tokens of the
    vocabulary are one id wherever their string stands.  With ``decoded``, a
    column of that name has the text that the ids spell, as ``decode`` gives
    it, without another pass over the rows.  All other columns stay as they
    are; columns already named so are replaced.
    """
    keep = [f for f in df.schema.fields if f.name not in (ids, decoded)]
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches):
        for part in slices(batches, text):
            column = part.column(part.schema.get_field_index(text)).to_pylist()
            found = encode_texts(column, shared.value)
            texts = {decoded: spell(found, shared.value)} if decoded else {}
            yield pa.RecordBatch.from_arrays([*part.columns, found, *texts.values()], names=[*part.schema.names, ids, *texts])

    schema = StructType([*keep, StructField(ids, ArrayType(IntegerType(), False), False), *([StructField(decoded, StringType(), False)] if decoded else [])])
    return df.select(*[F.col(f"`{f.name}`") for f in keep]).mapInArrow(run, schema)


def decode(df: DataFrame, vocabulary: Vocabulary, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the column ``text`` with the text that the token ids in ``ids`` spell.

    Special tokens are spelled out.  Bytes that are no valid UTF-8 become the
    replacement character; a null list gives an empty text.
    """
    keep = [f for f in df.schema.fields if f.name != text]
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches):
        for batch in batches:
            texts = spell(batch.column(batch.schema.get_field_index(ids)), shared.value)
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=[*batch.schema.names, text])

    schema = StructType([*keep, StructField(text, StringType(), False)])
    return df.select(*[F.col(f"`{f.name}`") for f in keep]).mapInArrow(run, schema)


@F.arrow_udf(StringType())
def ids_sha256(ids: pa.Array) -> pa.Array:
    """SHA-256 of each list of ids as little-endian unsigned 32-bit integers."""
    return pa.array([hashlib.sha256(row.values.to_numpy().astype("<u4").tobytes()).hexdigest() for row in ids], pa.string())


def vocabulary_path(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The vocabulary file ``name`` in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document and decode it again: token count and digests of both.

    Returns ``doc_id, n_tokens, ids_sha256, decoded_sha256``.
    """
    return token_digests(read_table(spark, root, "documents").select("doc_id", "text"))


def token_digests(documents: DataFrame, folder: str | None = None) -> DataFrame:
    """``doc_id``, number of tokens, and digests of the ids and of the decoded text."""
    vocabulary = load_vocabulary(vocabulary_path(folder))
    encoded = encode(documents.select("doc_id", "text"), vocabulary).drop("text")
    return decode(encoded, vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        ids_sha256("token_ids").alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
