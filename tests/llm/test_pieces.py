"""Piece ids and decoded texts equal those of the sentencepiece library."""

import random

import numpy as np
import pytest
import sentencepiece

from tablewright.llm import bpe, pieces


@pytest.fixture(scope="module")
def model():
    return pieces.load_model(pieces.model_path())


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=pieces.model_path())


def test_pieces_equal_the_library(spark, corpus, model, library):
    odd = [" ", "  ", " a  b\n\tc ▁ \x00x ", "=" * 333, "-" * 64 + "  " + "#" * 77, "日本語 🙂🙃 ́é", "<s></s><0x41><unk>", "﻿a", *("a" + " " * k + "b" + " " * k for k in range(12, 52))]
    df = corpus.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(odd, 1000)), "doc_id bigint, text string"))
    rows = pieces.decode(pieces.encode(df, model), model).collect()
    assert len(rows) == corpus.count() + len(odd)
    for r in rows:
        assert r.piece_ids == library.encode(r.text or "")
        assert r.decoded == library.decode(r.piece_ids)


def test_words_of_joined_pieces(model, library):
    # Random pieces side by side make words with many possible merges.
    rng = random.Random(3)
    texts = ["".join(library.id_to_piece(rng.randrange(3, 32000)) for _ in range(8)).replace("▁", " ") for _ in range(3000)]
    texts += ["".join(rng.choices("ab  the▁=-\n", k=rng.randint(0, 70))) for _ in range(3000)]
    encoder = pieces.Encoder(model)
    for at in range(0, len(texts), 500):
        assert encoder.encode(texts[at:at + 500]).to_pylist() == library.encode(texts[at:at + 500])


def test_any_ids_can_be_decoded(model, library):
    rng = random.Random(4)
    for _ in range(2000):
        ids = [rng.randrange(0, 300 if rng.random() < 0.5 else 32000) for _ in range(rng.randint(0, 9))]
        assert pieces.spell(np.array(ids, np.int64), model) == library.decode(ids), ids


def test_columns_of_the_same_name_are_replaced_and_others_kept(spark, model):
    df = spark.createDataFrame([(1, "a", "x", 5)], "piece_ids int, text string, other string, decoded int").repartition(1)
    row = pieces.decode(pieces.encode(df, model), model).first()
    assert row.decoded == "a" and row.other == "x"
    assert pieces.encode(df.limit(0), model).count() == 0


def test_other_models_are_refused():
    with pytest.raises((ValueError, RuntimeError, OSError)):
        pieces.load_model(bpe.vocabulary_path())
