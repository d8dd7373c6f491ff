"""Music catalogue jobs: guitar players, their bands and their guitars.

Players reference bands through ``band`` and guitars through the
``guitars`` array.  Every join is an equi-join, so Spark plans it as a
broadcast hash join when AQE measures one side under the broadcast threshold,
and as a sort-merge join with skew splitting otherwise.  Counting jobs
aggregate the player side down to one row per key before they join.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.joins import array_membership_join, exists_join, join_prefixed
from tablewright.sources.tables import read_table

PLAYER_COLUMNS = ["id", "name", "guitars", "band"]
BAND_COLUMNS = ["id", "name", "hometown", "year"]
GUITAR_COLUMNS = ["id", "make", "model", "guitarType"]


def _players(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "guitar_players").select(*PLAYER_COLUMNS)


def _bands(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bands").select(*BAND_COLUMNS)


def players_with_bands(players: DataFrame, bands: DataFrame, how: str) -> DataFrame:
    """Players joined to bands on ``band = id`` with the band columns prefixed ``band_``."""
    return join_prefixed(players, bands, "band", "id", how=how, prefix="band_")


def players_bands_inner(spark: SparkSession, root: str) -> DataFrame:
    return players_with_bands(_players(spark, root), _bands(spark, root), "inner")


def players_bands_left(spark: SparkSession, root: str) -> DataFrame:
    return players_with_bands(_players(spark, root), _bands(spark, root), "left_outer")


def players_bands_right(spark: SparkSession, root: str) -> DataFrame:
    return players_with_bands(_players(spark, root), _bands(spark, root), "right_outer")


def players_bands_full(spark: SparkSession, root: str) -> DataFrame:
    return players_with_bands(_players(spark, root), _bands(spark, root), "full_outer")


_PAIR_SELECT = """
SELECT p.id, p.name, p.guitars, p.band, b.id AS band_id, b.name AS band_name,
       b.hometown AS band_hometown, b.year AS band_year
FROM guitar_players p {how} JOIN bands b ON p.band = b.id
"""
PLAYERS_BANDS_INNER_SQL = _PAIR_SELECT.format(how="INNER")
PLAYERS_BANDS_LEFT_SQL = _PAIR_SELECT.format(how="LEFT")
PLAYERS_BANDS_RIGHT_SQL = _PAIR_SELECT.format(how="RIGHT")
PLAYERS_BANDS_FULL_SQL = _PAIR_SELECT.format(how="FULL")


def players_with_band(spark: SparkSession, root: str) -> DataFrame:
    """Players whose band exists, each player row once (a semi join on band ids)."""
    return exists_join(_players(spark, root), _bands(spark, root), "band", "id", reduce_keys=False)


PLAYERS_WITH_BAND_SQL = """
SELECT p.id, p.name, p.guitars, p.band FROM guitar_players p
WHERE EXISTS (SELECT 1 FROM bands b WHERE b.id = p.band)
"""


def players_without_band(spark: SparkSession, root: str) -> DataFrame:
    """Players whose band does not exist; a null band has no match and is kept."""
    return exists_join(_players(spark, root), _bands(spark, root), "band", "id", negate=True, reduce_keys=False)


PLAYERS_WITHOUT_BAND_SQL = """
SELECT p.id, p.name, p.guitars, p.band FROM guitar_players p
WHERE NOT EXISTS (SELECT 1 FROM bands b WHERE b.id = p.band)
"""


def players_bands_using(spark: SparkSession, root: str) -> DataFrame:
    """Join on a shared column: the band id is renamed ``band`` and appears once, first."""
    bands = _bands(spark, root).select(
        F.col("id").alias("band"),
        F.col("name").alias("band_name"),
        F.col("hometown").alias("band_hometown"),
        F.col("year").alias("band_year"),
    )
    return _players(spark, root).join(bands, "band", "inner")


PLAYERS_BANDS_USING_SQL = """
SELECT p.band, p.id, p.name, p.guitars, b.name AS band_name, b.hometown AS band_hometown, b.year AS band_year
FROM guitar_players p JOIN bands b ON p.band = b.id
"""


def players_bands_drop_duplicate(spark: SparkSession, root: str) -> DataFrame:
    """Inner join without the band side's id, which always equals the player's band."""
    return players_bands_inner(spark, root).drop("band_id")


PLAYERS_BANDS_DROP_DUPLICATE_SQL = """
SELECT p.id, p.name, p.guitars, p.band, b.name AS band_name, b.hometown AS band_hometown, b.year AS band_year
FROM guitar_players p JOIN bands b ON p.band = b.id
"""


def players_bands_renamed_key(spark: SparkSession, root: str) -> DataFrame:
    """Inner join after renaming the band id to ``bandId``; both keys are kept."""
    bands = _bands(spark, root).withColumnRenamed("id", "bandId")
    return join_prefixed(_players(spark, root), bands, "band", "bandId", prefix="band_", rename={"bandId": "bandId"})


PLAYERS_BANDS_RENAMED_KEY_SQL = """
SELECT p.id, p.name, p.guitars, p.band, b.id AS bandId, b.name AS band_name,
       b.hometown AS band_hometown, b.year AS band_year
FROM guitar_players p JOIN bands b ON p.band = b.id
"""


def player_guitar_pairs(players: DataFrame, guitars: DataFrame) -> DataFrame:
    """Each player paired with each guitar whose id is in the player's array.

    The array is exploded (after de-duplication) into an equi-join key, so no
    nested loop is planned; a very common guitar id is a hot key that AQE's
    skew handling splits, or that a broadcast of the guitar catalogue absorbs.
    """
    guitars = guitars.select(F.col("id").alias("guitarID"), "make", "model", "guitarType")
    return array_membership_join(players, "guitars", guitars, "guitarID")


def players_guitars(spark: SparkSession, root: str) -> DataFrame:
    return player_guitar_pairs(_players(spark, root), read_table(spark, root, "guitars"))


PLAYERS_GUITARS_SQL = """
SELECT p.id, p.name, p.guitars, p.band, g.id AS guitarID, g.make, g.model, g.guitarType
FROM guitar_players p JOIN guitars g ON list_contains(p.guitars, g.id)
"""


def guitar_make_player_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per make of the matched guitars: distinct players and player-guitar pairs.

    Two aggregation levels, (make, player) and then make, instead of a
    distinct count beside a plain count (which Spark would plan by expanding
    every pair row); a make held by a large share of players is combined
    map-side at both levels.
    """
    pairs = player_guitar_pairs(_players(spark, root), read_table(spark, root, "guitars"))
    per_player = pairs.groupBy("make", "id").agg(F.count(F.lit(1)).alias("n"))
    return per_player.groupBy("make").agg(F.count("id").alias("n_players"), F.sum("n").alias("n_pairs"))


GUITAR_MAKE_PLAYER_COUNTS_SQL = """
SELECT g.make, count(DISTINCT p.id) AS n_players, count(*) AS n_pairs
FROM guitar_players p JOIN guitars g ON list_contains(p.guitars, g.id)
GROUP BY g.make
"""


def band_player_counts(spark: SparkSession, root: str) -> DataFrame:
    """Players per band id, zero for bands without players.

    Players are counted per band before the join, so the join sees one row
    per band on each side however skewed band membership is.
    """
    per_band = (
        _players(spark, root)
        .where(F.col("band").isNotNull())
        .groupBy(F.col("band").alias("band_id"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    band_ids = _bands(spark, root).where(F.col("id").isNotNull()).select(F.col("id").alias("band_id")).distinct()
    joined = band_ids.join(per_band, "band_id", "left_outer")
    return joined.select("band_id", F.coalesce(F.col("n"), F.lit(0)).alias("n_players"))


BAND_PLAYER_COUNTS_SQL = """
SELECT b.band_id, coalesce(c.n, 0) AS n_players
FROM (SELECT DISTINCT id AS band_id FROM bands WHERE id IS NOT NULL) b
LEFT JOIN (SELECT band, count(*) AS n FROM guitar_players WHERE band IS NOT NULL GROUP BY band) c
  ON b.band_id = c.band
"""


def bands_without_players(spark: SparkSession, root: str) -> DataFrame:
    """Bands no player belongs to; a band with a null id can have no player and is kept."""
    return exists_join(_bands(spark, root), _players(spark, root), "id", "band", negate=True)


BANDS_WITHOUT_PLAYERS_SQL = """
SELECT b.id, b.name, b.hometown, b.year FROM bands b
WHERE NOT EXISTS (SELECT 1 FROM guitar_players p WHERE p.band = b.id)
"""


def sets_owned_together(players: DataFrame, least: int) -> DataFrame:
    """All sets of two or more guitar ids that at least ``least`` players own completely: ``guitars, n_players``.

    Frequent sets are grown from the guitars that end them, each in a tree of
    the players who own that guitar, so no set of players meets in one task.
    """
    owned = players.select(F.array_distinct(F.array_compact("guitars")).alias("items")).where(F.size("items") > 1)
    n = owned.count()
    # The share is set half a player lower, as it is rounded up to whole players.
    found = FPGrowth(minSupport=min(1.0, (least - 0.5) / max(n, 1))).fit(owned).freqItemsets
    return found.where((F.size("items") > 1) & (F.col("freq") >= least)).select(F.array_sort("items").alias("guitars"), F.col("freq").alias("n_players"))


def guitars_owned_together(spark: SparkSession, root: str) -> DataFrame:
    return sets_owned_together(_players(spark, root), 5)
