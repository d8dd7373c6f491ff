"""TF-IDF indexing and relevance scoring as distributed table operators.

Tables flow as long, sparse rows rather than per-document maps:

* tokens ``(path, position, term)`` - one row per token;
* term frequency ``(path, term, tf)`` - a ``groupBy`` with map-side combine;
* document frequency ``(term, df)`` - a second ``groupBy`` over term
  frequency, never a window over ``term`` (a common term would become one
  huge window partition);
* weights ``(path, term, weight, idf)`` - term frequency joined to document
  frequency on ``term``; adaptive execution splits hot terms;
* scores - one ``groupBy`` over the weights by ``path``, which sums the norm and
  the matches with the query together;
* normalised weights - weights divided by the document's Euclidean norm,
  computed with a window over ``path`` (one document's terms per group).

The corpus size ``N`` is a scalar subquery: Spark computes it once and uses
it as a constant, with no cross join and nothing collected.

Scores are rounded to 12 decimal places, so documents with identical
content (which sum identical values in different orders on different
partitions) get identical scores and their order falls to the path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.text import jvm_trim, split_like_java, strip_one_punct, text_lines

# Decimal places kept in relevance scores.
SCORE_DIGITS = 12

def tokenize(docs: DataFrame, path: str = "path", text: str = "content") -> DataFrame:
    """``(path, position, term)``: lower-cased tokens split at runs of white space,
    with one trailing and then one leading ASCII punctuation mark removed."""
    pieces = split_like_java(F.lower(F.col(text)), runs=True)
    # The path column is passed through unaliased: a redundant alias can
    # survive in one copy of the term-frequency plan and not in the other,
    # and the two copies then no longer share one shuffle.
    docs = docs if path == "path" else docs.withColumnRenamed(path, "path")
    exploded = docs.select("path", F.posexplode(pieces).alias("position", "token"))
    return exploded.select("path", "position", strip_one_punct("token").alias("term"))

def word_list(files: DataFrame, text: str = "content") -> DataFrame:
    """``(term)``: the distinct lines of the files, trimmed of characters up to
    U+0020 and kept in their case."""
    lines = files.select(F.explode(text_lines(F.col(text))).alias("line"))
    return lines.select(jvm_trim("line").alias("term")).distinct()

def query_pieces(line: Column) -> Column:
    """Split a query line at every single white-space character, dropping empty
    pieces at its end; an empty line gives one empty piece."""
    return split_like_java(line, runs=False)

def query_terms_of(files: DataFrame, key: str | None = None, text: str = "content") -> DataFrame:
    """Distinct lower-cased query terms of query files, punctuation kept.

    With ``key`` the terms are kept per file as ``(key, term)``; otherwise
    all files form one query ``(term)``.
    """
    keep = [F.col(key)] if key else []
    lines = files.select(*keep, F.explode(text_lines(F.col(text))).alias("line"))
    pieces = lines.select(*keep, F.explode(query_pieces(F.col("line"))).alias("piece"))
    return pieces.select(*keep, F.lower(jvm_trim("piece")).alias("term")).distinct()

def remove_words(tokens: DataFrame, words: DataFrame) -> DataFrame:
    """Tokens whose term is not exactly one of ``words`` (repeats in ``words`` do not
    matter to an anti join); the word list is small and AQE broadcasts it once
    its size is measured."""
    return tokens.join(words.select("term"), "term", "left_anti").select("path", "position", "term")

def without_words(terms: DataFrame, words: DataFrame) -> DataFrame:
    """Rows of an aggregated term table whose term is not among the distinct ``words``.

    An outer join with a filter, because the optimizer moves an anti join
    below the aggregate, where it would have to move every single token."""
    marked = terms.join(words.select("term", F.lit(True).alias("is_word")), "term", "left_outer")
    return marked.where(F.col("is_word").isNull()).drop("is_word")

def term_frequency(tokens: DataFrame) -> DataFrame:
    return tokens.groupBy("path", "term").agg(F.count(F.lit(1)).alias("tf"))

def document_frequency(tf: DataFrame) -> DataFrame:
    """Documents per term."""
    return tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))

def term_table(tf: DataFrame, stop_words: DataFrame, query: DataFrame | None = None) -> DataFrame:
    """``(term, df, in_query)``: documents per term without the ``stop_words``, and whether ``query`` has the term.

    Both word lists are counted in as flagged rows, so no join is needed.
    Summing ``tf > 0`` (true in every row) keeps ``tf`` in use: this copy of the
    term-frequency aggregate then stays identical to the one it is joined
    back to, and Spark tokenizes the corpus once.

    Grouping by the length too changes no group, but leaves the rows dealt
    by another key than ``term``.  A join on ``term`` then shuffles both of its
    sides, and only such a join can be split at a hot term.
    """
    def flagged(words: DataFrame, counted: Column, stop: bool, asked: bool) -> DataFrame:
        return words.select("term", counted.cast("long").alias("n"), F.lit(stop).alias("stop"), F.lit(asked).alias("asked"))

    rows = flagged(tf, F.col("tf") > 0, False, False).unionByName(flagged(stop_words, F.lit(0), True, False))
    if query is not None:
        rows = rows.unionByName(flagged(query, F.lit(0), False, True))
    terms = rows.groupBy(F.length("term").alias("n_chars"), "term").agg(
        F.sum("n").alias("df"), F.max("stop").alias("stop"), F.max("asked").alias("in_query"))
    return terms.where("df > 0 and not stop").select("term", "df", "in_query")

def corpus_size(docs: DataFrame) -> Column:
    """Number of documents, as a scalar subquery evaluated once per query."""
    return docs.select(F.count(F.lit(1))).scalar()

def tfidf_weights(tf: DataFrame, n_docs: Column | int, terms: DataFrame) -> DataFrame:
    """``(path, term, weight, idf)`` with ``weight = (1 + ln tf) * ln(N / df)``, no smoothing.

    ``terms`` is a :func:`term_table`; terms missing there are dropped, and its
    further columns are added."""
    n = F.lit(n_docs) if isinstance(n_docs, int) else n_docs
    idf = F.ln(n.cast("double") / F.col("df"))
    further = [c for c in terms.columns if c not in ("term", "df")]
    return tf.join(terms, "term").select("path", "term", ((F.lit(1.0) + F.ln(F.col("tf"))) * idf).alias("weight"), idf.alias("idf"), *further)

def normalize(weights: DataFrame) -> DataFrame:
    """Adds ``norm`` (the document's Euclidean norm) and ``nweight`` (weight / norm,
    0 when the norm is 0)."""
    by_doc = Window.partitionBy("path")
    norm = F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(by_doc))
    out = weights.withColumn("norm", norm)
    return out.withColumn("nweight", F.when(F.col("norm") > 0, F.col("weight") / F.col("norm")).otherwise(F.lit(0.0)))

def _rounded(score: Column) -> Column:
    return F.round(score, SCORE_DIGITS)

def relevance(weights: DataFrame, docs: DataFrame, idf_query: bool = False) -> DataFrame:
    """``(path, score)`` for every document in ``docs``; ``in_query`` marks the weights of query terms.

    With ``M`` the document's terms that are query terms, the score is
    ``sqrt(sum_M w^2 / sum_d w^2)``.  With ``idf_query`` the query vector holds
    idf values and the score is ``sum_M w*idf / (|w| * sqrt(sum_M idf^2))``.
    Documents without matches or without terms score 0.  Documents are added
    as zero rows to the one aggregation by path, which sums norms and matches
    at once.
    """
    no = F.lit(0.0)
    empty = docs.select("path", no.alias("weight"), no.alias("idf"), F.lit(False).alias("in_query"))
    matched = lambda value: F.sum(F.when(F.col("in_query"), value).otherwise(no))
    w, idf = F.col("weight"), F.col("idf")
    agg = weights.select("path", "weight", "idf", "in_query").unionByName(empty).groupBy("path").agg(
        F.sum(w * w).alias("norm2"), matched(w * (idf if idf_query else w)).alias("num"), matched(idf * idf).alias("query2"))
    score = F.col("num") / F.sqrt(F.col("norm2") * F.col("query2")) if idf_query else F.sqrt(F.col("num") / F.col("norm2"))
    return agg.select("path", _rounded(F.when(F.col("num") > 0, score).otherwise(no)).alias("score"))

def ranked(scores: DataFrame) -> DataFrame:
    return scores.orderBy(F.desc("score"), F.asc("path"))

def relevance_per_query(matched: DataFrame, norms: DataFrame, key: str = "query_path") -> DataFrame:
    """``(key, path, score)`` for every (query, document) with a score above 0 before rounding.

    ``matched`` has the weights of each query's terms as ``(key, path, weight)``,
    ``norms`` the squared norm of every document as ``(path, norm2)``.
    """
    agg = matched.groupBy(key, "path").agg(F.sum(F.col("weight") * F.col("weight")).alias("num"))
    return agg.where("num > 0").join(norms, "path").select(key, "path", _rounded(F.sqrt(F.col("num") / F.col("norm2"))).alias("score"))

def squared_norms(weights: DataFrame) -> DataFrame:
    return weights.groupBy("path").agg(F.sum(F.col("weight") * F.col("weight")).alias("norm2"))

def pair_cosine(weights: DataFrame, docs: DataFrame, reference: str) -> DataFrame:
    """``(path, dot, norm_x, norm_y, cosine)`` of every document's weight vector
    against the vector of the document at ``reference``.

    The reference vector (one document's terms) joins the weights on term;
    its norm is a scalar subquery.  A missing reference has norm 0.
    """
    ref = weights.where(F.col("path") == reference).select("term", F.col("weight").alias("w_ref"))
    norm_y = F.coalesce(ref.select(F.sqrt(F.sum(F.col("w_ref") * F.col("w_ref")))).scalar(), F.lit(0.0))
    joined = weights.join(ref, "term", "left_outer").select(
        "path", "weight", F.coalesce(F.col("w_ref"), F.lit(0.0)).alias("w_ref")
    )
    empty = docs.select("path", F.lit(0.0).alias("weight"), F.lit(0.0).alias("w_ref"))
    agg = joined.unionByName(empty).groupBy("path").agg(
        F.sum(F.col("weight") * F.col("w_ref")).alias("dot"),
        F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm_x"),
    )
    out = agg.withColumn("norm_y", norm_y)
    cosine = F.when((F.col("norm_x") == 0) | (F.col("norm_y") == 0), F.lit(0.0)).otherwise(
        F.col("dot") / (F.col("norm_x") * F.col("norm_y"))
    )
    return out.select("path", "dot", "norm_x", "norm_y", cosine.alias("cosine"))
