"""Movie record jobs: projections, filters, global and grouped aggregates, ordered reports.

Global aggregates run as a map-side partial aggregate per task followed by a
single-row merge, so their cost is one scan.  Grouped aggregates shuffle one
partial row per (task, group); a director holding a large share of the films
therefore does not create a hot partition.  Ordered reports sort the
aggregated result, never the raw records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.operators.ranking import top_k
from tablewright.sources.tables import materialize, read_table
from tablewright.workspace import fresh_dir

# Relative standard deviation asked of the distinct-count sketch.
SKETCH_RSD = 0.05


def _movies(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "movies")


def movies_title_release(spark: SparkSession, root: str) -> DataFrame:
    return _movies(spark, root).select("Title", "Release_Date")


MOVIES_TITLE_RELEASE_SQL = "SELECT Title, Release_Date FROM movies"


def total_gross(df: DataFrame) -> DataFrame:
    """Row-wise US plus worldwide gross; null when either operand is null."""
    return df.select(
        "Title", "US_Gross", "Worldwide_Gross", "US_DVD_Sales",
        (F.col("US_Gross") + F.col("Worldwide_Gross")).alias("Total_Gross"),
    )


def movies_total_gross(spark: SparkSession, root: str) -> DataFrame:
    return total_gross(_movies(spark, root))


MOVIES_TOTAL_GROSS_SQL = """
SELECT Title, US_Gross, Worldwide_Gross, US_DVD_Sales, US_Gross + Worldwide_Gross AS Total_Gross FROM movies
"""


def comedies_rated_above_6(spark: SparkSession, root: str) -> DataFrame:
    """Filter on columns the projection leaves out; the analyzer keeps them for the filter."""
    movies = _movies(spark, root)
    return movies.where((F.col("Major_Genre") == "Comedy") & (F.col("IMDB_Rating") > 6)).select("Title", "IMDB_Rating")


COMEDIES_RATED_ABOVE_6_SQL = """
SELECT Title, IMDB_Rating FROM movies WHERE Major_Genre = 'Comedy' AND IMDB_Rating > 6
"""


def movies_genre_count_non_null(spark: SparkSession, root: str) -> DataFrame:
    return _movies(spark, root).agg(F.count("Major_Genre").alias("n_with_genre"))


MOVIES_GENRE_COUNT_NON_NULL_SQL = "SELECT count(Major_Genre) AS n_with_genre FROM movies"


def movies_row_count(spark: SparkSession, root: str) -> DataFrame:
    return _movies(spark, root).agg(F.count(F.lit(1)).alias("n_rows"))


MOVIES_ROW_COUNT_SQL = "SELECT count(*) AS n_rows FROM movies"


def movies_distinct_genres(spark: SparkSession, root: str) -> DataFrame:
    return _movies(spark, root).agg(F.count_distinct("Major_Genre").alias("n_genres"))


MOVIES_DISTINCT_GENRES_SQL = "SELECT count(DISTINCT Major_Genre) AS n_genres FROM movies"


def movies_approx_distinct_genres(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog++ estimate: fixed memory per task, merged sketches, no shuffle of values."""
    return _movies(spark, root).agg(F.approx_count_distinct("Major_Genre", SKETCH_RSD).alias("approx_n_genres"))


def movies_min_imdb_rating(spark: SparkSession, root: str) -> DataFrame:
    return _movies(spark, root).agg(F.min("IMDB_Rating").alias("min_imdb_rating"))


MOVIES_MIN_IMDB_RATING_SQL = "SELECT min(IMDB_Rating) AS min_imdb_rating FROM movies"


def movies_sum_us_gross(spark: SparkSession, root: str) -> DataFrame:
    return _movies(spark, root).agg(F.sum("US_Gross").alias("sum_us_gross"))


MOVIES_SUM_US_GROSS_SQL = "SELECT CAST(sum(US_Gross) AS BIGINT) AS sum_us_gross FROM movies"


def movies_avg_rotten_tomatoes(spark: SparkSession, root: str) -> DataFrame:
    return _movies(spark, root).agg(F.avg("Rotten_Tomatoes_Rating").alias("avg_rotten_tomatoes"))


MOVIES_AVG_ROTTEN_TOMATOES_SQL = "SELECT avg(Rotten_Tomatoes_Rating) AS avg_rotten_tomatoes FROM movies"


def movies_rt_mean_stddev(spark: SparkSession, root: str) -> DataFrame:
    rt = F.col("Rotten_Tomatoes_Rating")
    return _movies(spark, root).agg(F.mean(rt).alias("mean_rt"), F.stddev_samp(rt).alias("stddev_rt"))


MOVIES_RT_MEAN_STDDEV_SQL = """
SELECT avg(Rotten_Tomatoes_Rating) AS mean_rt, stddev_samp(Rotten_Tomatoes_Rating) AS stddev_rt FROM movies
"""


def movies_total_profit_sum(spark: SparkSession, root: str) -> DataFrame:
    """Sum of the three-way row total; a row with any null operand adds nothing."""
    total = F.col("US_Gross") + F.col("Worldwide_Gross") + F.col("US_DVD_Sales")
    return _movies(spark, root).agg(F.sum(total).alias("total_gross_sum"))


MOVIES_TOTAL_PROFIT_SUM_SQL = """
SELECT CAST(sum(US_Gross + Worldwide_Gross + US_DVD_Sales) AS BIGINT) AS total_gross_sum FROM movies
"""


def movies_count_by_genre(spark: SparkSession, root: str) -> DataFrame:
    return _movies(spark, root).groupBy("Major_Genre").agg(F.count(F.lit(1)).alias("n_movies"))


MOVIES_COUNT_BY_GENRE_SQL = "SELECT Major_Genre, count(*) AS n_movies FROM movies GROUP BY Major_Genre"


def movies_avg_rating_by_genre(spark: SparkSession, root: str) -> DataFrame:
    return _movies(spark, root).groupBy("Major_Genre").agg(F.avg("IMDB_Rating").alias("avg_imdb_rating"))


MOVIES_AVG_RATING_BY_GENRE_SQL = """
SELECT Major_Genre, avg(IMDB_Rating) AS avg_imdb_rating FROM movies GROUP BY Major_Genre
"""


def movies_genre_stats(spark: SparkSession, root: str) -> DataFrame:
    """Movies and mean rating per genre, lowest mean first (null means first)."""
    stats = _movies(spark, root).groupBy("Major_Genre").agg(
        F.count(F.lit(1)).alias("N_Movies"),
        F.avg("IMDB_Rating").alias("Avg_Rating"),
    )
    return stats.orderBy(F.asc_nulls_first("Avg_Rating"), F.asc_nulls_first("Major_Genre"))


MOVIES_GENRE_STATS_SQL = """
SELECT Major_Genre, count(*) AS N_Movies, avg(IMDB_Rating) AS Avg_Rating FROM movies
GROUP BY Major_Genre ORDER BY Avg_Rating ASC NULLS FIRST, Major_Genre ASC NULLS FIRST
"""


def movies_distinct_directors(spark: SparkSession, root: str) -> DataFrame:
    return _movies(spark, root).agg(F.count_distinct("Director").alias("n_directors"))


MOVIES_DISTINCT_DIRECTORS_SQL = "SELECT count(DISTINCT Director) AS n_directors FROM movies"


def movies_us_gross_mean_stddev(spark: SparkSession, root: str) -> DataFrame:
    g = F.col("US_Gross")
    return _movies(spark, root).agg(F.mean(g).alias("mean_us_gross"), F.stddev_samp(g).alias("stddev_us_gross"))


MOVIES_US_GROSS_MEAN_STDDEV_SQL = """
SELECT avg(US_Gross) AS mean_us_gross, stddev_samp(US_Gross) AS stddev_us_gross FROM movies
"""


def director_avg_rating(spark: SparkSession, root: str) -> DataFrame:
    stats = _movies(spark, root).groupBy("Director").agg(F.avg("IMDB_Rating").alias("Avg_Rating"))
    return stats.orderBy(F.desc_nulls_last("Avg_Rating"), F.asc_nulls_first("Director"))


DIRECTOR_AVG_RATING_SQL = """
SELECT Director, avg(IMDB_Rating) AS Avg_Rating FROM movies
GROUP BY Director ORDER BY Avg_Rating DESC NULLS LAST, Director ASC NULLS FIRST
"""


def director_rating_and_gross(spark: SparkSession, root: str) -> DataFrame:
    stats = _movies(spark, root).groupBy("Director").agg(
        F.avg("IMDB_Rating").alias("Avg_Rating"),
        F.sum("US_Gross").alias("Total_US_Gross"),
    )
    return stats.orderBy(F.desc_nulls_last("Avg_Rating"), F.asc_nulls_first("Director"))


DIRECTOR_RATING_AND_GROSS_SQL = """
SELECT Director, avg(IMDB_Rating) AS Avg_Rating, CAST(sum(US_Gross) AS BIGINT) AS Total_US_Gross FROM movies
GROUP BY Director ORDER BY Avg_Rating DESC NULLS LAST, Director ASC NULLS FIRST
"""


def director_top_total_gross(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` named directors with the largest total US gross, ranked."""
    totals = (
        _movies(spark, root)
        .where(F.col("Director").isNotNull())
        .groupBy("Director")
        .agg(F.sum("US_Gross").alias("Total_US_Gross"))
        .where(F.col("Total_US_Gross").isNotNull())
    )
    return top_k(totals, k, [F.desc("Total_US_Gross"), F.asc("Director")])


DIRECTOR_TOP_TOTAL_GROSS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY Total_US_Gross DESC, Director ASC) AS INTEGER) AS rank, Director, Total_US_Gross
FROM (SELECT Director, CAST(sum(US_Gross) AS BIGINT) AS Total_US_Gross FROM movies
      WHERE Director IS NOT NULL GROUP BY Director HAVING sum(US_Gross) IS NOT NULL)
ORDER BY rank LIMIT 10
"""


# English month names; a date gives at least the first three letters or the whole name.
MONTHS = ["january", "february", "march", "april", "may", "june", "july", "august", "september", "october", "november", "december"]


def release_date(text: Column) -> Column:
    """The date in '5-Feb-67', '1967-02-05' or 'February 5, 1967'; null for any other text and for impossible dates.

    Two-digit years from 30 on are in the 1900s, the others in the 2000s.
    """
    value = F.lower(F.trim(text))
    short, iso, long = r"^(\d{1,2})-([a-z]{3})-(\d{2})\z", r"^(\d{4})-(\d{2})-(\d{2})\z", r"^([a-z]+) (\d{1,2}), (\d{4})\z"
    part = lambda pattern, k: F.regexp_extract(value, pattern, k)
    number = lambda pattern, k: part(pattern, k).try_cast("int")
    month = lambda name, names: F.nullif(F.array_position(F.array(*[F.lit(m) for m in names]), name), F.lit(0)).cast("int")
    century = F.when(number(short, 3) >= 30, 1900).otherwise(2000)
    date = lambda y, m, d: F.concat_ws("-", F.lpad(y.cast("string"), 4, "0"), F.lpad(m.cast("string"), 2, "0"), F.lpad(d.cast("string"), 2, "0"))
    text = (
        F.when(value.rlike(short), date(century + number(short, 3), month(part(short, 2), [m[:3] for m in MONTHS]), number(short, 1)))
        .when(value.rlike(iso), value)
        .when(value.rlike(long), date(number(long, 3), month(part(long, 1), MONTHS), number(long, 2)))
    )
    return F.when(F.length(text) == 10, text.try_cast("date"))


def release_year_stats(movies: DataFrame) -> DataFrame:
    """Movies, mean rating and total gross per release year; movies without a readable date share the null year."""
    return movies.groupBy(F.year(release_date(F.col("Release_Date"))).alias("release_year")).agg(
        F.count(F.lit(1)).alias("n_movies"),
        F.avg("IMDB_Rating").alias("Avg_Rating"),
        F.sum(F.col("US_Gross") + F.col("Worldwide_Gross")).alias("Total_Gross"),
    )


def movie_release_year_stats(spark: SparkSession, root: str) -> DataFrame:
    return release_year_stats(read_table(spark, root, "movies"))


# DuckDB common table expressions that add the release date as ``released``, null if unreadable.
RELEASED_CTE = """
WITH m AS (
  SELECT *, lower(trim(Release_Date, ' ')) AS d FROM movies
), y AS (
  SELECT *, CASE
    WHEN regexp_full_match(d, '[0-9]{1,2}-[a-z]{3}-[0-9]{2}') THEN
      try_strptime(regexp_replace(d, '[0-9]{2}$', '') || CASE WHEN right(d, 2) >= '30' THEN '19' ELSE '20' END || right(d, 2), '%d-%b-%Y')
    WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(d, '%Y-%m-%d')
    WHEN regexp_full_match(d, '[a-z]+ [0-9]{1,2}, [0-9]{4}') THEN try_strptime(d, '%B %d, %Y')
  END AS released FROM m
)
"""

MOVIE_RELEASE_YEAR_STATS_SQL = RELEASED_CTE + """
SELECT CAST(year(released) AS INTEGER) AS release_year, count(*) AS n_movies, avg(IMDB_Rating) AS Avg_Rating,
       CAST(sum(US_Gross + Worldwide_Gross) AS BIGINT) AS Total_Gross
FROM y GROUP BY 1
"""


def load_movies(movies: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Land a clean movie catalogue and, unchanged, the rows with an unreadable release date.

    The catalogue has real dates, one spelling per genre (the most frequent
    one of all rows, ties in code-point order) and no repeated rows.  The
    spellings are stored first, so the join sees how few they are.
    """
    genre = F.trim("Major_Genre")
    spellings = movies.where(genre.isNotNull()).groupBy(F.lower(genre).alias("genre"), genre.alias("spelling")).agg(F.count(F.lit(1)).alias("n"))
    spellings = spellings.groupBy("genre").agg(F.min_by("spelling", F.struct(-F.col("n"), "spelling")).alias("spelling"))
    spellings = materialize(spellings, f"{folder}/genres")

    readable = F.col("Release_Date").isNull() | release_date(F.col("Release_Date")).isNotNull()
    spelled = movies.where(readable).join(spellings, F.lower(genre) == F.col("genre"), "left")
    clean = spelled.withColumns({"Release_Date": release_date(F.col("Release_Date")), "Major_Genre": F.col("spelling")})
    clean = materialize(clean.select(movies.columns).distinct(), f"{folder}/movies")
    return clean, materialize(movies.where(~readable), f"{folder}/quarantine")


def movies_clean_load(spark: SparkSession, root: str) -> DataFrame:
    clean, _quarantine = load_movies(_movies(spark, root), fresh_dir(spark, "movies"))
    return clean


MOVIES_CLEAN_LOAD_SQL = RELEASED_CTE + """
, n AS (
  SELECT trim(Major_Genre, ' ') AS spelling, count(*) AS n FROM movies GROUP BY 1
), g AS (
  SELECT lower(spelling) AS genre, list(spelling ORDER BY n DESC, spelling)[1] AS spelling FROM n GROUP BY 1
)
SELECT DISTINCT y.* EXCLUDE (d, released) REPLACE (CAST(released AS DATE) AS Release_Date, g.spelling AS Major_Genre)
FROM y LEFT JOIN g ON lower(trim(y.Major_Genre, ' ')) = g.genre
WHERE y.Release_Date IS NULL OR released IS NOT NULL
"""


#: Size of the quantile sketches: ranks are within 0.3 points of the exact ones in 99 of 100 cases.
QUANTILE_SKETCH_K = 1000


def director_year_sketches(films: DataFrame) -> DataFrame:
    """Films per director and release year with quantile sketches of their gross and rating.

    ``films`` has real release dates.  A sketch holds few values, however many
    films it describes, and sketches of several years can be merged, so the
    table can be stored and added to without reading the films again.
    """
    dated = films.where(F.col("Director").isNotNull() & F.col("Release_Date").isNotNull())
    return dated.groupBy("Director", F.year("Release_Date").alias("release_year")).agg(
        F.count(F.lit(1)).alias("n_films"),
        F.kll_sketch_agg_bigint("US_Gross", QUANTILE_SKETCH_K).alias("gross"),
        F.kll_sketch_agg_double("IMDB_Rating", QUANTILE_SKETCH_K).alias("rating"),
    )


def career_percentiles(years: DataFrame) -> DataFrame:
    """Median and 90th percentile of all of a director's films up to each year, from :func:`director_year_sketches`."""
    so_far = Window.partitionBy("Director").orderBy("release_year").rowsBetween(Window.unboundedPreceding, 0)
    merged = years.select(
        "Director", "release_year", F.sum("n_films").over(so_far).alias("n_films"),
        F.kll_merge_agg_bigint("gross").over(so_far).alias("gross"), F.kll_merge_agg_double("rating").over(so_far).alias("rating"))
    gross = lambda rank: F.when(F.kll_sketch_get_n_bigint("gross") > 0, F.kll_sketch_get_quantile_bigint("gross", F.lit(rank)))
    rating = lambda rank: F.when(F.kll_sketch_get_n_double("rating") > 0, F.kll_sketch_get_quantile_double("rating", F.lit(rank)))
    return merged.select(
        "Director", "release_year", "n_films", gross(0.5).alias("median_us_gross"), gross(0.9).alias("p90_us_gross"),
        rating(0.5).alias("median_rating"), rating(0.9).alias("p90_rating"))


def director_career_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return career_percentiles(director_year_sketches(movies_clean_load(spark, root)))
