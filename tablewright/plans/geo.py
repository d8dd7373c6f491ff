"""Map jobs over ``geo_points``: nearest-site assignment and site catchments.

``geo_points`` mixes points (``kind = 'point'``) and sites (``kind = 'site'``)
with planar coordinates.  The assignment is exact and grid-based (see
:mod:`tablewright.operators.nearest`); the catchment report aggregates it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.nearest import assign_nearest
from tablewright.sources.tables import read_table


def _split(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    geo = read_table(spark, root, "geo_points")
    points = geo.where(F.col("kind") == "point").select("id", "lat", "long")
    sites = geo.where(F.col("kind") == "site").select(F.col("id").alias("site_id"), "lat", "long")
    return points, sites


def nearest_site_assignment(spark: SparkSession, root: str) -> DataFrame:
    points, sites = _split(spark, root)
    return assign_nearest(points, sites)


NEAREST_SITE_ASSIGNMENT_SQL = """
WITH p AS (SELECT id, lat, long FROM geo_points WHERE kind = 'point'),
s AS (SELECT id AS site_id, lat AS s_lat, long AS s_long FROM geo_points
      WHERE kind = 'site' AND lat IS NOT NULL AND long IS NOT NULL),
pk AS (SELECT id, lat, long, count(*) AS mult FROM p WHERE lat IS NOT NULL AND long IS NOT NULL GROUP BY ALL),
best AS (
  SELECT pk.id, pk.lat, pk.long, pk.mult,
         arg_min(s.site_id, (sqrt((pk.lat - s.s_lat) * (pk.lat - s.s_lat) + (pk.long - s.s_long) * (pk.long - s.s_long)), s.site_id)) AS site_id,
         min(sqrt((pk.lat - s.s_lat) * (pk.lat - s.s_lat) + (pk.long - s.s_long) * (pk.long - s.s_long))) AS distance
  FROM pk LEFT JOIN s ON true GROUP BY ALL
)
SELECT b.id, b.lat, b.long, b.site_id, b.distance FROM best b, range(b.mult)
UNION ALL
SELECT id, lat, long, NULL, NULL FROM p WHERE lat IS NULL OR long IS NULL
"""


def catchments(assigned: DataFrame, sites: DataFrame) -> DataFrame:
    """Points and mean distance per site id, zero for sites nearest to no point; sites without an id count as one."""
    per_site = assigned.where(F.col("distance").isNotNull()).groupBy("site_id").agg(
        F.count(F.lit(1)).alias("n_points"), F.avg("distance").alias("avg_distance")
    )
    site_ids = sites.where(F.col("lat").isNotNull() & F.col("long").isNotNull()).select("site_id").distinct()
    per_site = per_site.withColumnRenamed("site_id", "own_id")
    joined = site_ids.join(per_site, F.col("site_id").eqNullSafe(F.col("own_id")), "left_outer")
    return joined.select("site_id", F.coalesce(F.col("n_points"), F.lit(0)).alias("n_points"), "avg_distance")


def site_catchment_counts(spark: SparkSession, root: str) -> DataFrame:
    points, sites = _split(spark, root)
    return catchments(assign_nearest(points, sites), sites)


SITE_CATCHMENT_COUNTS_SQL = f"""
SELECT s.site_id, coalesce(c.n, 0) AS n_points, c.avg_distance
FROM (SELECT DISTINCT id AS site_id FROM geo_points
      WHERE kind = 'site' AND lat IS NOT NULL AND long IS NOT NULL) s
LEFT JOIN (SELECT site_id, count(*) AS n, avg(distance) AS avg_distance
           FROM ({NEAREST_SITE_ASSIGNMENT_SQL}) WHERE distance IS NOT NULL GROUP BY site_id) c
  ON s.site_id IS NOT DISTINCT FROM c.site_id
"""
