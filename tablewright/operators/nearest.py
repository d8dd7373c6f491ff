"""Exact nearest-site assignment on the plane, without a cross join.

Sites are bucketed into square grid cells of several widths.  For every cell
near a site, the sites in it and in the eight cells around it are stored as one
list.  Any other site is at least one cell width away, so the best of the list
is the true nearest site whenever it is nearer than that.

Wide cells serve where sites are sparse.  Where a list would be long, cells
half as wide take over, and so on, so points meet few sites both in the open
and in dense clusters.  The narrowest cells hold no more than ``DENSE_CELL``
sites each.  Long lists are known from a small table of crowded cells, so every
point finds the width that applies to it first and then meets one list.

The few points left lie far from all sites around them.  For them the occupied
narrow cells are merged 4x4 into wider ones until a few remain.  From there the
search goes down again level by level: of the cells that a point still
considers, it keeps those whose nearest possible site is no farther than the
farthest possible site of any other.  Only cells on the side facing the point
remain, and only their sites are compared with it.

Every step is an equi-join on the cell key (hot cells are split by AQE's
skew handling).  Its result is stored as a Parquet table in a new folder under
the session's shared work folder, so later steps do not recompute the earlier
ones.  All points are moved and stored once; only far points have a row per
cell that they still consider.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.sources.tables import materialize
from tablewright.workspace import fresh_dir

# Most distinct site positions in one cell, and the halvings of the cell width
# that one pass over the sites tries to get there.
DENSE_CELL = 64
# Most sites in and around a wider cell: with more, points go on to narrower ones.
LONG_LIST = 128
HALVINGS = 12
# Narrowest cell as a share of the largest coordinate: still wide enough that
# rounding moves no site by a noticeable part of a cell.
FINEST = 2.0 ** -45
# Occupied cells at which merging them stops.
TOP_CELLS = 16


def planar_distance(lat1, long1, lat2, long2):
    """Straight-line distance on the raw coordinates."""
    dlat = lat1 - lat2
    dlong = long1 - long2
    return F.sqrt(dlat * dlat + dlong * dlong)


def _is_finite(name: str):
    value = F.col(name)
    return F.coalesce(~F.isnan(value) & (F.abs(value) < float("inf")), F.lit(False))


def cell_width(sites: DataFrame) -> float | None:
    """Width of the narrowest cells, or None without sites."""
    return (cell_widths(sites) or [None])[-1]


def cell_widths(sites: DataFrame) -> list[float]:
    """Widths of the cells, each twice the next; none without sites.

    The widest cells hold a few sites on average over the sites' bounding box.
    The narrowest hold no more than ``DENSE_CELL`` sites each, or are near the
    precision of the coordinates.
    """
    row = sites.agg(
        F.count(F.lit(1)).alias("n"),
        (F.max("lat") - F.min("lat")).alias("h"),
        (F.max("long") - F.min("long")).alias("w"),
        F.max(F.greatest(F.abs("lat"), F.abs("long"))).alias("largest"),
    ).first()
    if not row or not row["n"]:
        return []
    span = max(row["h"], row["w"]) or 1.0
    finest = row["largest"] * FINEST
    width = max(math.sqrt(max(row["h"], span * 1e-6)) * math.sqrt(max(row["w"], span * 1e-6) / row["n"]) / 2.0, finest)
    sparse = 4.0 * width
    while not (narrowest := _narrow_enough(sites, width, finest)):
        width /= 2.0 ** HALVINGS
    widths = [narrowest]
    while widths[0] < sparse:
        widths.insert(0, 2.0 * widths[0])
    return widths


def _narrow_enough(sites: DataFrame, width: float, finest: float) -> float | None:
    """``width`` halved until no cell is dense, or None if ``HALVINGS`` do not get there."""
    halvings = F.explode(F.array(*[F.lit(k) for k in range(HALVINGS + 1)])).alias("k")
    scaled = sites.select(halvings, "lat", "long").withColumn("w", F.lit(width) / F.pow(F.lit(2.0), F.col("k")))
    cells = scaled.groupBy("k", F.floor(F.col("lat") / F.col("w")), F.floor(F.col("long") / F.col("w"))).count()
    densest = {r["k"]: r["m"] for r in cells.groupBy("k").agg(F.max("count").alias("m")).collect()}
    for k in range(HALVINGS + 1):
        if densest[k] <= DENSE_CELL or width / 2.0 ** k <= finest:
            return max(width / 2.0 ** k, finest)
    return None


def _with_neighbours(cells: DataFrame) -> DataFrame:
    """Every row of the cell ``bx, by`` once for that cell and once for each of the eight around it, as ``cx, cy``."""
    offsets = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    cells = cells.select("*", F.explode(offsets).alias("dx")).select("*", F.explode(offsets).alias("dy"))
    return cells.withColumns({"cx": F.col("bx") + F.col("dx"), "cy": F.col("by") + F.col("dy")}).drop("bx", "by", "dx", "dy")


def _crowded_cells(sites: DataFrame, widths: list[float]) -> DataFrame:
    """``level, cx, cy``: the cells of each width with too many sites in and around them for a list."""
    levels = F.array(*[
        F.struct(F.lit(k).alias("level"), F.lit(w).alias("w"), F.lit(LONG_LIST if w > widths[-1] else 9 * DENSE_CELL).alias("most"))
        for k, w in enumerate(widths)
    ])
    inhabited = sites.select("lat", "long", F.inline(levels)).groupBy(
        "level", "most", F.floor(F.col("lat") / F.col("w")).alias("bx"), F.floor(F.col("long") / F.col("w")).alias("by")).count()
    around = _with_neighbours(inhabited).groupBy("level", "most", "cx", "cy").agg(F.sum("count").alias("n"))
    return around.where("n > most").select("level", "cx", "cy")


def _site_lists(sites: DataFrame, widths: list[float], crowded: DataFrame) -> DataFrame:
    """``level, cx, cy, near``: the sites in and around every cell that is not crowded itself but lies in a crowded one."""
    copies = []
    for k, width in enumerate(widths):
        cells = _with_neighbours(sites.select(
            F.lit(k).alias("level"), F.struct("site_id", F.col("lat").alias("s_lat"), F.col("long").alias("s_long")).alias("site"),
            F.floor(F.col("lat") / width).alias("bx"), F.floor(F.col("long") / width).alias("by")))
        if k:
            outer = crowded.where(F.col("level") == k - 1).select(F.col("cx").alias("ox"), F.col("cy").alias("oy"))
            cells = cells.join(outer, (F.shiftright("cx", 1) == F.col("ox")) & (F.shiftright("cy", 1) == F.col("oy")), "left_semi")
        copies.append(cells)
    few = reduce(DataFrame.unionByName, copies).join(crowded, ["level", "cx", "cy"], "left_anti")
    return few.groupBy("level", "cx", "cy").agg(F.collect_list("site").alias("near"))


def _best_of_lists(points: DataFrame, lists: DataFrame, crowded: DataFrame, widths: list[float]) -> DataFrame:
    """Every point with the best site of its cell's list, and ``settled`` if no other can be nearer."""
    # What surrounds a cell also surrounds the wider cells that it lies in, so the crowded ones come first.
    level = F.lit(0)
    for k, width in enumerate(widths):
        marks = crowded.where(F.col("level") == k).select(F.col("cx").alias(f"x{k}"), F.col("cy").alias(f"y{k}"))
        inside = (F.floor(F.col("lat") / width) == F.col(f"x{k}")) & (F.floor(F.col("long") / width) == F.col(f"y{k}"))
        points = points.join(marks, inside, "left_outer")
        level = level + F.col(f"x{k}").isNotNull().cast("int")
    # No width is left where even the narrowest cell is crowded.
    cells = points.select("id", "lat", "long", level.alias("level")).withColumn("w", F.get(F.array(*[F.lit(w) for w in widths]), "level"))
    cells = cells.select("id", "lat", "long", "level", F.floor(F.col("lat") / F.col("w")).alias("cx"), F.floor(F.col("long") / F.col("w")).alias("cy"))
    distance = lambda s: planar_distance(F.col("lat"), F.col("long"), s["s_lat"], s["s_long"])
    best = F.array_min(F.transform("near", lambda s: F.struct(distance(s).alias("distance"), s["site_id"].alias("site_id"))))
    found = cells.join(lists, ["level", "cx", "cy"], "left_outer").select("id", "lat", "long", "level", best.alias("best"))
    # A tenth of the width is left for rounding in the cell numbers.
    reach = F.get(F.array(*[F.lit(0.9 * w) for w in widths]), "level")
    settled = F.coalesce(F.col("best.distance") < reach, F.lit(False))
    return found.select("id", "lat", "long", "best.site_id", "best.distance", settled.alias("settled"))


def _boxes(cells: DataFrame) -> DataFrame:
    """Occupied cells with the smallest box around their sites."""
    return cells.groupBy("cx", "cy").agg(
        F.min("lat_from").alias("lat_from"), F.max("lat_to").alias("lat_to"),
        F.min("long_from").alias("long_from"), F.max("long_to").alias("long_to"),
    )


def facing_cells(points: DataFrame, sites: DataFrame, width: float, work: str) -> DataFrame:
    """Every point with the cells ``cx, cy`` that can hold its nearest site.

    ``points`` has ``id, lat, long, mult`` with no repeated rows; levels are
    stored below the folder ``work``.
    """
    single = sites.select(
        F.floor(F.col("lat") / width).alias("cx"), F.floor(F.col("long") / width).alias("cy"),
        F.col("lat").alias("lat_from"), F.col("lat").alias("lat_to"), F.col("long").alias("long_from"), F.col("long").alias("long_to"),
    )
    levels = [materialize(_boxes(single), f"{work}/cells-0")]
    while len(top := levels[-1].select("cx", "cy").take(TOP_CELLS + 1)) > TOP_CELLS:
        wider = levels[-1].withColumns({"cx": F.shiftright("cx", 2), "cy": F.shiftright("cy", 2)})
        levels.append(materialize(_boxes(wider), f"{work}/cells-{len(levels)}"))

    start = F.array(*[F.struct(F.lit(r.cx).cast("long").alias("cx"), F.lit(r.cy).cast("long").alias("cy")) for r in top])
    found = points.select("id", "lat", "long", "mult", F.inline(start))
    # Rounding keeps the order of differences, squares and sums, so no bound cuts off a nearest site.
    nearest = [F.greatest(F.col(f"{c}_from") - F.col(c), F.col(c) - F.col(f"{c}_to"), F.lit(0.0)) for c in ("lat", "long")]
    farthest = [F.greatest(F.abs(F.col(f"{c}_from") - F.col(c)), F.abs(F.col(c) - F.col(f"{c}_to"))) for c in ("lat", "long")]
    by_point = Window.partitionBy("id", "lat", "long")
    for k in reversed(range(len(levels) - 1)):
        inner = levels[k].withColumnsRenamed({"cx": "x", "cy": "y"}).withColumns({"cx": F.shiftright("x", 2), "cy": F.shiftright("y", 2)})
        bounds = found.join(inner, ["cx", "cy"]).select(
            "id", "lat", "long", "mult", F.col("x").alias("cx"), F.col("y").alias("cy"),
            F.sqrt(nearest[0] * nearest[0] + nearest[1] * nearest[1]).alias("at_least"),
            F.sqrt(farthest[0] * farthest[0] + farthest[1] * farthest[1]).alias("at_most"),
        )
        open_ = bounds.withColumn("bound", F.min("at_most").over(by_point)).where("at_least <= bound")
        found = materialize(open_.select("id", "lat", "long", "mult", "cx", "cy"), f"{work}/facing-{k}")
    return found


def _nearest_far(points: DataFrame, sites: DataFrame, width: float, work: str) -> DataFrame:
    """The nearest site of points that lie far from all sites."""
    celled = sites.select(
        "site_id", F.col("lat").alias("s_lat"), F.col("long").alias("s_long"),
        F.floor(F.col("lat") / width).alias("cx"), F.floor(F.col("long") / width).alias("cy"),
    )
    pairs = facing_cells(points, sites, width, work).join(celled, ["cx", "cy"])
    d = planar_distance(F.col("lat"), F.col("long"), F.col("s_lat"), F.col("s_long"))
    best = pairs.groupBy("id", "lat", "long", "mult").agg(F.min(F.struct(d.alias("distance"), "site_id")).alias("best"))
    return best.select("id", "lat", "long", "mult", "best.site_id", "best.distance")


def assign_nearest(points: DataFrame, sites: DataFrame) -> DataFrame:
    """``(id, lat, long, site_id, distance)``: one row per point row.

    ``points`` has ``id, lat, long``; ``sites`` has ``site_id, lat, long``.
    Ties go to the smallest site id.  Points with a null or
    non-finite coordinate, or without any site, get null ``site_id`` and
    ``distance``.  Sites with such a coordinate are ignored.
    """
    spark = points.sparkSession
    placed = _is_finite("lat") & _is_finite("long")
    work = fresh_dir(spark, "nearest")
    # Sites at one position are equally near to every point, so only the
    # smallest id among them can win; keep that one.  The merged sites are
    # read by the width statistics and by every level, so they are stored once.
    sites = materialize(
        sites.where(placed)
        .groupBy("lat", "long")
        .agg(F.min("site_id").alias("site_id"))
        .select("site_id", "lat", "long"),
        f"{work}/sites",
    )
    points = points.select("id", "lat", "long")
    unplaced = points.where(~placed).select("id", "lat", "long", F.lit(None).cast("string").alias("site_id"),
                                           F.lit(None).cast("double").alias("distance"))
    widths = cell_widths(sites)
    if not widths:
        return points.select("id", "lat", "long", F.lit(None).cast("string").alias("site_id"),
                             F.lit(None).cast("double").alias("distance"))
    crowded = materialize(_crowded_cells(sites, widths), f"{work}/crowded")
    lists = materialize(_site_lists(sites, widths, crowded), f"{work}/lists")
    found = materialize(_best_of_lists(points.where(placed), lists, crowded, widths), f"{work}/found")
    assigned = unplaced.unionByName(found.where("settled").select(*unplaced.columns))
    # Repeated rows are merged for the search and expanded again.
    left = found.where("not settled").select("id", "lat", "long")
    merged = left.groupBy("id", "lat", "long").agg(F.count(F.lit(1)).alias("mult"))
    if not left.isEmpty():
        found = _nearest_far(merged, sites, widths[-1], work)
        copies = F.explode(F.array_repeat(F.lit(0), F.col("mult").cast("int"))).alias("_copy")
        assigned = assigned.unionByName(found.select(*assigned.columns, copies).drop("_copy"))
    return assigned
