"""From raw documents to training tokens, in five stages.

Every stage takes ``(spark, docs, sf_dir)`` and works on all documents that
the stage before it kept.  ``docs`` has the columns of the documents table;
``sf_dir`` is the folder of the labels and benchmark tables.  All stages but
the last return the columns of ``docs``.  Rows with a null or empty text pass
every stage unchanged, and an empty table gives an empty result.  Rows without
an id and rows that share one are told apart by their texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm import bpe, phrases, repeats, shingles, toxicity
from tablewright.llm.keys import KEY, add_keys, pack, unpack
from tablewright.llm.storage import Scratch
from tablewright.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score below 0.7, learned from the labels outside the held-out third."""
    model = toxicity.fit_toxicity(docs, read_table(spark, sf_dir, "labels"), ~toxicity.held_out())
    return toxicity.score_toxicity(pack(docs), model, "toxicity").where("toxicity < 0.7").select(unpack(docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group linked by a 5-word-shingle similarity of 0.8 or more."""
    keyed, unique = add_keys(pack(docs), "doc_id", "text")
    if not unique:
        has_text = F.length("text") > 0
        keyed = keyed.where(has_text).dropDuplicates([KEY]).union(keyed.where(~F.coalesce(has_text, F.lit(False))))
    groups = shingles.similarity_groups(keyed, doc_id=KEY, n=5, percent=80)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias(KEY))
    return keyed.join(first, KEY, "left_semi").select(unpack(docs.columns))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the 100-byte strings that start earlier in the corpus; ``n_chars`` follows the text."""
    cut = repeats.remove_repeats(pack(docs), as_text=True)
    changed = F.col("n_removed") > 0
    cut = cut.withColumn("text", F.when(changed, F.col("kept")).otherwise(F.col("text")))
    length = F.when(changed, F.length("text").cast("long")).otherwise(F.col("others.n_chars"))
    return cut.select([length.alias(c) if c == "n_chars" else own for c, own in zip(docs.columns, unpack(docs.columns))])


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no benchmark passage of ten words."""
    keyed, _ = add_keys(pack(docs), "doc_id", "text")
    found = phrases.contamination(keyed.select(F.col(KEY).alias("doc_id"), "text"), read_table(spark, sf_dir, "benchmark"))
    return keyed.join(found.where("contaminated").select(F.col("doc_id").alias(KEY)), KEY, "left_anti").select(unpack(docs.columns))


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, their number, and whether they decode to the same text again."""
    vocabulary = bpe.load_vocabulary(bpe.vocabulary_path())
    tokens = bpe.encode(docs.select("doc_id", "lang", "source", "text"), vocabulary, decoded="decoded")
    return tokens.select("doc_id", "lang", "source", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"), (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("repeated_passages", cut_repeats),
    ("benchmark_passages", drop_contaminated),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is stored before the next one starts."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = scratch.store(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
