"""Document relevance jobs over ``text_files``: tokens, TF-IDF index and query ranking.

``text_files`` holds whole files as ``(path, content)``.  Corpus documents are
the files under ``datafiles/``; ``stopwords.txt`` holds one stop word per
line, ``query.txt`` the query, and ``queries/`` further query files.  The
operators are in :mod:`tablewright.operators.tfidf`.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.text import text_lines
from tablewright.operators import tfidf
from tablewright.operators.ranking import top_k, top_k_per_group
from tablewright.operators.spelling import near_terms
from tablewright.operators.topics import BlockedMatrix, main_directions
from tablewright.sources.files import read_file_bytes, write_files
from tablewright.sources.tables import materialize, read_table, replace_table
from tablewright.workspace import fresh_dir, shared_root

CORPUS_PREFIX = "datafiles/"
STOP_WORDS_PATH = "stopwords.txt"
QUERY_PATH = "query.txt"
QUERIES_PREFIX = "queries/"
DEFAULT_REFERENCE = "datafiles/000/doc-000000.txt"


class Corpus:
    """The corpus, stop words and query of one ``text_files`` table, with the derived tables.

    ``n_docs`` fixes the corpus size used in ``ln(N / df)``; by default it is
    the number of corpus documents.
    """

    def __init__(self, files: DataFrame, n_docs: int | None = None):
        self.files = files
        self.n_docs = n_docs
        self.docs = files.where(F.col("path").startswith(CORPUS_PREFIX)).select("path", "content")
        self.stop_words = tfidf.word_list(files.where(F.col("path") == STOP_WORDS_PATH))
        self.query = tfidf.query_terms_of(files.where(F.col("path") == QUERY_PATH))

    def tokens(self) -> DataFrame:
        return tfidf.tokenize(self.docs)

    def kept_tokens(self) -> DataFrame:
        return tfidf.remove_words(self.tokens(), self.stop_words)

    def counts(self) -> DataFrame:
        """Counts per document and term with stop words still in, so that no join moves single tokens."""
        return tfidf.term_frequency(self.tokens())

    def tf(self) -> DataFrame:
        return tfidf.without_words(self.counts(), self.stop_words).select("path", "term", "tf")

    def weights(self) -> DataFrame:
        """Weights of all terms; ``in_query`` marks those of the query."""
        return self.weights_of(tfidf.term_table(self.counts(), self.stop_words, self.query))

    def weights_of(self, terms: DataFrame) -> DataFrame:
        n = self.n_docs if self.n_docs is not None else tfidf.corpus_size(self.docs)
        return tfidf.tfidf_weights(self.counts(), n, terms)

    def normalized(self) -> DataFrame:
        return tfidf.normalize(self.weights())


def _corpus(spark: SparkSession, root: str) -> Corpus:
    return Corpus(read_table(spark, root, "text_files"))


def corpus_tokens(spark: SparkSession, root: str) -> DataFrame:
    return _corpus(spark, root).tokens()


def corpus_tokens_without_stop_words(spark: SparkSession, root: str) -> DataFrame:
    return _corpus(spark, root).kept_tokens()


def query_terms(spark: SparkSession, root: str) -> DataFrame:
    return _corpus(spark, root).query


def term_frequency(spark: SparkSession, root: str) -> DataFrame:
    return _corpus(spark, root).tf().select("path", "term", "tf")


def document_frequency(spark: SparkSession, root: str) -> DataFrame:
    return tfidf.document_frequency(_corpus(spark, root).tf())


def corpus_vocabulary_stats(spark: SparkSession, root: str) -> DataFrame:
    tf = _corpus(spark, root).tf()
    return tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("tf").alias("total_tf"))


def tfidf_weights(spark: SparkSession, root: str) -> DataFrame:
    return _corpus(spark, root).weights().select("path", "term", "weight")


def tfidf_normalized(spark: SparkSession, root: str) -> DataFrame:
    return _corpus(spark, root).normalized().select("path", "term", F.col("nweight").alias("weight"))


def document_relevance_ranking(spark: SparkSession, root: str) -> DataFrame:
    c = _corpus(spark, root)
    return tfidf.ranked(tfidf.relevance(c.weights(), c.docs))


def document_relevance_idf(spark: SparkSession, root: str) -> DataFrame:
    c = _corpus(spark, root)
    return tfidf.ranked(tfidf.relevance(c.weights(), c.docs, idf_query=True))


def top_relevant_documents(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    c = _corpus(spark, root)
    scores = tfidf.relevance(c.weights(), c.docs)
    return top_k(scores, k, [F.desc("score"), F.asc("path")])


def document_pair_cosine(spark: SparkSession, root: str, reference: str = DEFAULT_REFERENCE) -> DataFrame:
    """Cosine of every document's weights with those of ``reference``.

    The weights feed three branches (the reference vector, its norm, which
    is a separately planned scalar subquery, and the per-document sums), so
    they are stored once in the shared work folder: the corpus is tokenized a
    single time and the lineage is cut.
    """
    c = _corpus(spark, root)
    weights = materialize(c.weights(), fresh_dir(spark, "pair-weights"))
    return tfidf.pair_cosine(weights, c.docs, reference)


def batch_query_top_documents(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` best documents of every query file, each query scored like the main query.

    All queries are scored in one pass: they join the table of one row per
    term first, so only counts of their terms are weighted and moved.  One
    aggregation per (query, document) follows, and a per-query top-k keeps at
    most ``k`` rows per query from every task before the final ranking.
    """
    c = _corpus(spark, root)
    queries = c.files.where(F.col("path").startswith(QUERIES_PREFIX)).select(F.col("path").alias("query_path"), "content")
    terms = tfidf.query_terms_of(queries, key="query_path")
    asked = tfidf.term_table(c.counts(), c.stop_words).join(terms, "term")
    scores = tfidf.relevance_per_query(c.weights_of(asked), tfidf.squared_norms(c.weights()))
    best = top_k_per_group(scores, k, ["query_path"], [F.desc("score"), F.asc("path")])
    return best.select("query_path", "rank", "path", "score")


def build_index(files: DataFrame, location: str, table: str | None = None) -> DataFrame:
    """Compute the normalised TF-IDF index and store it at ``location``; return the stored rows.

    ``location`` must be a new folder (one per build); with ``table`` the
    catalog name is re-pointed at it, so readers of the name switch to the
    new index as a whole and never see a mix of builds.
    """
    index = Corpus(files).normalized().select("path", "term", F.col("nweight").alias("weight"))
    return replace_table(index, location, table)


def tfidf_index_write(spark: SparkSession, root: str) -> DataFrame:
    location = f"{shared_root(spark)}/tfidf_index/build-{uuid.uuid4().hex[:12]}"
    return build_index(read_table(spark, root, "text_files"), location, "tfidf_index")


def copy_as_files(files: DataFrame, folder: str) -> DataFrame:
    """Write each ``(path, content)`` as a plain file into the new ``folder`` and describe the files read back from there.

    Files are named after a digest of their path, as not every path can be a
    file name.  Returns ``path, n_lines, n_bytes, sha256``.  Spark passes over
    empty files when it reads a folder, so theirs are the figures of no bytes.
    """
    named = files.select("path", F.sha2("path", 256).alias("name"), "content")
    write_files(named, folder)
    lines = F.size(text_lines(F.col("content").cast("string"))).cast("long")
    arrived = read_file_bytes(files.sparkSession, folder).select("name", lines.alias("n_lines"), "n_bytes", F.sha2("content", 256).alias("sha256"))
    empty = lambda column, value: F.when(F.col("is_empty"), F.lit(value)).otherwise(F.col(column)).alias(column)
    return named.select("path", "name", (F.col("content") == "").alias("is_empty")).join(arrived, "name", "left").select(
        "path", empty("n_lines", 0), empty("n_bytes", 0), empty("sha256", hashlib.sha256().hexdigest()))


def corpus_folder_copy(spark: SparkSession, root: str) -> DataFrame:
    """All text files as a folder of plain files: every run fills a new one."""
    return copy_as_files(read_table(spark, root, "text_files"), fresh_dir(spark, "text-files"))


CORPUS_FOLDER_COPY_SQL = r"""
SELECT path,
       CASE WHEN content = '' THEN 0 ELSE len(string_split_regex(regexp_replace(content, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n')) END AS n_lines,
       CAST(strlen(content) AS BIGINT) AS n_bytes, sha256(content) AS sha256
FROM text_files
"""


def query_spelling_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """For each term of all query files the corpus terms within two typing errors."""
    c = _corpus(spark, root)
    asked = c.files.where((F.col("path") == QUERY_PATH) | F.col("path").startswith(QUERIES_PREFIX))
    terms = materialize(tfidf.document_frequency(c.tf()), fresh_dir(spark, "corpus-terms"))
    near = near_terms(tfidf.query_terms_of(asked), terms)
    return near.select(F.col("asked").alias("query_term"), F.col("term").alias("suggestion"), "edits", "df")


def place_on_topics(weights: DataFrame, docs: DataFrame, folder: str, n_topics: int = 10) -> DataFrame:
    """``path, topic, strength`` of every document on the main topics of the corpus.

    ``weights`` has ``path, term, weight``.  A topic is a weighting of terms;
    topics are numbered by how much of the corpus they explain.  They are
    written as ``topic, term, weight`` to ``topics`` in the new ``folder``.
    Documents without weights have strength 0.
    """
    store = lambda df: materialize(df, fresh_dir(df.sparkSession, "topic-rounds"))
    matrix = BlockedMatrix(weights, "path", "term", "weight", store)
    try:
        directions, n = main_directions(matrix, n_topics, store)
        strengths = store(matrix.multiply(directions))
    finally:
        matrix.release()
    numbered = lambda df, key, name: df.select(key, F.posexplode("v").alias("at", name)).select(key, (F.col("at") + 1).alias("topic"), name)
    numbered(directions, "term", "weight").select("topic", "term", "weight").write.mode("errorifexists").parquet(f"{folder}/topics")
    placed = docs.select("path").join(strengths, "path", "left")
    nothing = F.array_repeat(F.lit(0.0), n)
    # Rounding makes documents with the same terms equal, whatever order their terms were added in.
    return numbered(placed.select("path", F.coalesce("v", nothing).alias("v")), "path", "strength").withColumn("strength", F.round("strength", tfidf.SCORE_DIGITS))


def document_topics(spark: SparkSession, root: str) -> DataFrame:
    """The corpus documents on its ten main topics, so that related texts without common words can be found."""
    c = _corpus(spark, root)
    return place_on_topics(c.normalized().select("path", "term", F.col("nweight").alias("weight")), c.docs, fresh_dir(spark, "topics"))


# DuckDB statements of the results above, used by the test suite.  RE2's
# [[:punct:]] is the same ASCII class as Java's \p{Punct}.
_CORPUS_CTE = r"""
WITH docs AS (
  SELECT path, content FROM text_files WHERE starts_with(path, 'datafiles/')
), lowered AS (
  SELECT path, lower(content) AS c, regexp_replace(lower(content), '[ \t\n\v\f\r]+$', '') AS body FROM docs
), arrs AS (
  SELECT path, CASE WHEN c = '' THEN [''] WHEN body = '' THEN []::VARCHAR[]
                    ELSE string_split_regex(body, '[ \t\n\v\f\r]+') END AS arr
  FROM lowered
), tokens AS (
  SELECT path, CAST(unnest(range(len(arr))) AS INTEGER) AS position, unnest(arr) AS tok FROM arrs
), terms AS (
  SELECT path, position, regexp_replace(regexp_replace(tok, '[[:punct:]]$', ''), '^[[:punct:]]', '') AS term FROM tokens
), stop_lines AS (
  SELECT unnest(string_split_regex(regexp_replace(content, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n')) AS line
  FROM text_files WHERE path = 'stopwords.txt' AND content <> ''
), stop AS (
  SELECT DISTINCT regexp_replace(line, '^[\x01-\x20]+|[\x01-\x20]+$', '', 'g') AS term FROM stop_lines
), q_files AS (
  SELECT path AS query_path, content FROM text_files WHERE (path = 'query.txt' OR starts_with(path, 'queries/')) AND content <> ''
), q_lines AS (
  SELECT query_path, unnest(string_split_regex(regexp_replace(content, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n')) AS line FROM q_files
), q_pieces AS (
  SELECT query_path, unnest(CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, '[ \t\n\v\f\r]+$', '') = '' THEN []::VARCHAR[]
                             ELSE string_split_regex(regexp_replace(line, '[ \t\n\v\f\r]+$', ''), '[ \t\n\v\f\r]') END) AS piece
  FROM q_lines
), all_queries AS (
  SELECT DISTINCT query_path, lower(regexp_replace(piece, '^[\x01-\x20]+|[\x01-\x20]+$', '', 'g')) AS term FROM q_pieces
), query AS (
  SELECT term FROM all_queries WHERE query_path = 'query.txt'
), kept AS (
  SELECT * FROM terms WHERE term NOT IN (SELECT term FROM stop)
), tf AS (
  SELECT path, term, count(*) AS tf FROM kept GROUP BY path, term
), df AS (
  SELECT term, count(*) AS df FROM tf GROUP BY term
), w AS (
  SELECT tf.path, tf.term, (1 + ln(tf.tf)) * ln((SELECT count(*) FROM docs) / df.df) AS weight,
         ln((SELECT count(*) FROM docs) / df.df) AS idf
  FROM tf JOIN df ON tf.term = df.term
), nw AS (
  SELECT path, term, idf, CASE WHEN norm > 0 THEN weight / norm ELSE 0 END AS weight, weight AS raw, norm
  FROM (SELECT *, sqrt(sum(weight * weight) OVER (PARTITION BY path)) AS norm FROM w)
), scored AS (
  SELECT d.path,
         coalesce(sum(CASE WHEN w.term IN (SELECT term FROM query) THEN w.weight * w.weight END), 0) AS num,
         coalesce(sum(w.weight * w.weight), 0) AS den,
         coalesce(sum(CASE WHEN w.term IN (SELECT term FROM query) THEN w.weight * w.idf END), 0) AS wq,
         coalesce(sum(CASE WHEN w.term IN (SELECT term FROM query) THEN w.idf * w.idf END), 0) AS qq
  FROM docs d LEFT JOIN w ON d.path = w.path GROUP BY d.path
)
"""

CORPUS_TOKENS_SQL = _CORPUS_CTE + "SELECT path, position, term FROM terms"
CORPUS_TOKENS_WITHOUT_STOP_WORDS_SQL = _CORPUS_CTE + "SELECT path, position, term FROM kept"
QUERY_TERMS_SQL = _CORPUS_CTE + "SELECT term FROM query"
TERM_FREQUENCY_SQL = _CORPUS_CTE + "SELECT path, term, tf FROM tf"
DOCUMENT_FREQUENCY_SQL = _CORPUS_CTE + "SELECT term, df FROM df"
CORPUS_VOCABULARY_STATS_SQL = _CORPUS_CTE + "SELECT term, count(*) AS df, CAST(sum(tf) AS BIGINT) AS total_tf FROM tf GROUP BY term"
TFIDF_WEIGHTS_SQL = _CORPUS_CTE + "SELECT path, term, weight FROM w"
TFIDF_NORMALIZED_SQL = _CORPUS_CTE + "SELECT path, term, weight FROM nw"
DOCUMENT_RELEVANCE_RANKING_SQL = _CORPUS_CTE + """
SELECT path, round(CASE WHEN num > 0 AND den > 0 THEN sqrt(num / den) ELSE 0 END, 12) AS score
FROM scored ORDER BY score DESC, path
"""
DOCUMENT_RELEVANCE_IDF_SQL = _CORPUS_CTE + """
SELECT path, round(CASE WHEN wq <> 0 AND den > 0 AND qq > 0 THEN wq / (sqrt(den) * sqrt(qq)) ELSE 0 END, 12) AS score
FROM scored ORDER BY score DESC, path
"""
TOP_RELEVANT_DOCUMENTS_SQL = _CORPUS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY score DESC, path) AS INTEGER) AS rank, path, score
FROM (SELECT path, round(CASE WHEN num > 0 AND den > 0 THEN sqrt(num / den) ELSE 0 END, 12) AS score FROM scored)
ORDER BY rank LIMIT 10
"""
DOCUMENT_PAIR_COSINE_SQL = _CORPUS_CTE + """
, ref AS (SELECT term, weight FROM w WHERE path = 'datafiles/000/doc-000000.txt')
, per_doc AS (
  SELECT d.path, coalesce(sum(w.weight * r.weight), 0) AS dot, sqrt(coalesce(sum(w.weight * w.weight), 0)) AS norm_x
  FROM docs d LEFT JOIN w ON d.path = w.path LEFT JOIN ref r ON w.term = r.term GROUP BY d.path
)
SELECT path, dot, norm_x, coalesce((SELECT sqrt(sum(weight * weight)) FROM ref), 0) AS norm_y,
       CASE WHEN norm_x = 0 OR coalesce((SELECT sqrt(sum(weight * weight)) FROM ref), 0) = 0 THEN 0
            ELSE dot / (norm_x * (SELECT sqrt(sum(weight * weight)) FROM ref)) END AS cosine
FROM per_doc
"""
BATCH_QUERY_TOP_DOCUMENTS_SQL = _CORPUS_CTE + """
, per_query AS (
  SELECT q.query_path, w.path,
         round(sqrt(sum(w.weight * w.weight)), 12) AS score
  FROM all_queries q JOIN nw w ON q.term = w.term
  WHERE starts_with(q.query_path, 'queries/') AND w.norm > 0
  GROUP BY q.query_path, w.path
)
SELECT query_path, CAST(rank AS INTEGER) AS rank, path, score FROM (
  SELECT *, row_number() OVER (PARTITION BY query_path ORDER BY score DESC, path) AS rank FROM per_query WHERE score > 0
) WHERE rank <= 10
"""
TFIDF_INDEX_WRITE_SQL = TFIDF_NORMALIZED_SQL
