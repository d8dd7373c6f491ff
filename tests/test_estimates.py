"""Sketch estimates against exact counts, and results that do not depend on partitioning."""

import pytest
from pyspark.sql import functions as F

from tablewright.plans import geo, movies, relevance


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_genre_estimate_within_15_percent(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    est = movies.movies_approx_distinct_genres(spark, root).first()[0]
    exact = movies.movies_distinct_genres(spark, root).first()[0]
    assert abs(est - exact) <= 0.15 * exact


def rank_error(values, answer, rank):
    """How far the ranks that ``answer`` takes among ``values`` are from ``rank``."""
    smaller, equal = sum(v < answer for v in values), values.count(answer)
    assert equal
    return max(smaller / len(values) - rank, rank - (smaller + equal) / len(values), 0)


def check_careers(films, careers):
    """Every figure of every director and year against all films up to then."""
    by_director = {}
    for f in films:
        if f.Director is not None and f.Release_Date is not None:
            by_director.setdefault(f.Director, []).append(f)
    assert {(r.Director, r.release_year) for r in careers} == {(d, f.Release_Date.year) for d, all_films in by_director.items() for f in all_films}
    for r in careers:
        known = [f for f in by_director[r.Director] if f.Release_Date.year <= r.release_year]
        assert r.n_films == len(known)
        for name, median, p90 in (("US_Gross", r.median_us_gross, r.p90_us_gross), ("IMDB_Rating", r.median_rating, r.p90_rating)):
            values = [f[name] for f in known if f[name] is not None]
            if values:
                assert rank_error(values, median, 0.5) <= 0.01 and rank_error(values, p90, 0.9) <= 0.01
            else:
                assert median is None and p90 is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_career_percentiles_are_within_a_point_of_rank(spark, data_dir, folder):
    clean = movies.movies_clean_load(spark, f"{data_dir}/{folder}")
    check_careers(clean.collect(), movies.director_career_percentiles(spark, f"{data_dir}/{folder}").collect())


def test_career_percentiles_of_one_director_with_many_films(spark):
    films = spark.range(60000).select(
        F.lit("A").alias("Director"), F.make_date(1990 + F.col("id") % 4, F.lit(1), F.lit(1)).alias("Release_Date"),
        (F.col("id") * 7919 % 60013).alias("US_Gross"), F.lit(None).cast("double").alias("IMDB_Rating"))
    check_careers(films.collect(), movies.career_percentiles(movies.director_year_sketches(films)).collect())


@pytest.mark.parametrize("job", [relevance.document_relevance_ranking, geo.nearest_site_assignment])
def test_results_do_not_depend_on_partitioning(spark, data_dir, job):
    root = f"{data_dir}/sf0.01"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(map(tuple, job(spark, root).collect()), key=repr)
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(map(tuple, job(spark, root).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many
