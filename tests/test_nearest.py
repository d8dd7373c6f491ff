"""The grid nearest-site search against brute force over all pairs, on small made-up maps."""

import math
import random
from collections import Counter

from tablewright.operators import nearest
from tablewright.operators.nearest import assign_nearest, cell_width, facing_cells
from tablewright.plans import geo
from tablewright.sources.tables import materialize
from tablewright.workspace import fresh_dir


def brute(points, sites):
    out = []
    for pid, lat, lon in points:
        if lat is None or lon is None or not [s for s in sites if s[1] is not None and s[2] is not None]:
            out.append((pid, lat, lon, None, None))
            continue
        best = min(
            (math.sqrt((lat - sl) * (lat - sl) + (lon - so) * (lon - so)), sid)
            for sid, sl, so in sites if sl is not None and so is not None
        )
        out.append((pid, lat, lon, best[1], best[0]))
    return Counter((p, a, b, s, None if d is None else round(d, 12)) for p, a, b, s, d in out)


def run(spark, points, sites):
    p = spark.createDataFrame(points, "id string, lat double, long double")
    s = spark.createDataFrame(sites, "site_id string, lat double, long double")
    rows = assign_nearest(p, s).collect()
    return Counter((r.id, r.lat, r.long, r.site_id, None if r.distance is None else round(r.distance, 12)) for r in rows)


def test_random_clustered_map(spark):
    rng = random.Random(7)
    centres = [(rng.uniform(-50, 50), rng.uniform(-50, 50)) for _ in range(6)]
    sites = []
    for i in range(300):
        # A third of the sites sit in one tight cluster.
        cx, cy = centres[0] if i % 3 == 0 else rng.choice(centres)
        spread = 0.05 if i % 3 == 0 else 3.0
        sites.append((f"s{i:03d}", cx + rng.gauss(0, spread), cy + rng.gauss(0, spread)))
    points = []
    for i in range(2000):
        cx, cy = rng.choice(centres)
        points.append((f"p{i}", cx + rng.gauss(0, 5), cy + rng.gauss(0, 5)))
    points += [("far", 400.0, -300.0), ("p1", points[1][1], points[1][2]), ("nul", None, 1.0)]
    sites += [("s_null", None, 2.0)]
    assert run(spark, points, sites) == brute(points, sites)


def test_ties_go_to_smallest_site_id(spark):
    # Sites 0.25 apart on exact binary fractions; points exactly halfway.
    sites = [("b", 1.0, 1.0), ("a", 1.25, 1.0), ("c", 1.125, 1.5)]
    points = [("x", 1.125, 1.0), ("y", 1.125, 1.0), ("z", 1.125, 1.25)]
    got = run(spark, points, sites)
    assert got == brute(points, sites)
    assert {k[0]: k[3] for k in got} == {"x": "a", "y": "a", "z": "c"}


def test_no_sites(spark):
    points = [("x", 1.0, 2.0), ("x", 1.0, 2.0)]
    got = run(spark, points, [])
    assert got == Counter({("x", 1.0, 2.0, None, None): 2})


def test_catchments_cover_every_site(spark):
    points = spark.createDataFrame([("p", 0.0, 0.0), ("q", 0.1, 0.0), ("r", 5.0, 5.0)], "id string, lat double, long double")
    sites = spark.createDataFrame([("a", 0.0, 0.1), ("b", 5.0, 5.1), ("c", 9.0, 9.0), ("c", 9.5, 9.0)],
                                  "site_id string, lat double, long double")
    rows = {r.site_id: (r.n_points, r.avg_distance) for r in geo.catchments(assign_nearest(points, sites), sites).collect()}
    assert rows["c"] == (0, None) and rows["a"][0] == 2 and rows["b"][0] == 1


def test_hot_spot_of_identical_and_packed_sites(spark):
    rng = random.Random(3)
    # A third of the sites share one position, more are packed around it.
    sites = [(f"h{i:03d}", 10.0, 10.0) for i in range(100)]
    sites += [(f"k{i:03d}", 10.0 + rng.uniform(-1e-4, 1e-4), 10.0 + rng.uniform(-1e-4, 1e-4)) for i in range(100)]
    sites += [(f"s{i:03d}", rng.uniform(0, 100), rng.uniform(0, 100)) for i in range(100)]
    points = [(f"p{i}", 10.0 + rng.gauss(0, 1e-3), 10.0 + rng.gauss(0, 1e-3)) for i in range(300)]
    points += [(f"q{i}", rng.uniform(0, 100), rng.uniform(0, 100)) for i in range(300)]
    assert run(spark, points, sites) == brute(points, sites)


def test_far_points_meet_few_sites(spark):
    rng = random.Random(11)
    sites = [(f"s{i:04d}", rng.uniform(0, 10), rng.uniform(0, 10)) for i in range(2000)]
    points = [(f"p{i}", 100 + rng.uniform(0, 10), -100 + rng.uniform(0, 10)) for i in range(1000)]
    assert run(spark, points, sites) == brute(points, sites)
    s = spark.createDataFrame(sites, "site_id string, lat double, long double")
    p = spark.createDataFrame([(*row, 1) for row in points], "id string, lat double, long double, mult long")
    width = cell_width(s)
    assert facing_cells(p, s, width, fresh_dir(spark, "facing")).count() < 10 * len(points)


def test_cells_shrink_until_a_dense_cluster_is_split(spark):
    # A cluster a billionth of the map wide, and one site far away from it.
    rng = random.Random(5)
    sites = [(f"c{i:03d}", 1 + rng.uniform(0, 1e-6), 1 + rng.uniform(0, 1e-6)) for i in range(500)] + [("away", 1000.0, 1000.0)]
    points = [(f"p{i}", 1 + rng.uniform(0, 1e-6), 1 + rng.uniform(0, 1e-6)) for i in range(200)] + [("q", 600.0, 700.0), ("r", -5.0, 1.0)]
    assert cell_width(spark.createDataFrame(sites, "site_id string, lat double, long double")) < 1e-6
    assert run(spark, points, sites) == brute(points, sites)


def test_points_outside_dense_clusters_keep_one_row(spark, monkeypatch):
    # Half of the sites are packed into a corner, where cells must be far narrower than elsewhere.
    rng = random.Random(13)
    sites = [(f"c{i:03d}", rng.uniform(0, 0.01), rng.uniform(0, 0.01)) for i in range(500)]
    sites += [(f"s{i:03d}", rng.uniform(0, 100), rng.uniform(0, 100)) for i in range(500)]
    points = [(f"p{i}", rng.uniform(0, 100), rng.uniform(0, 100)) for i in range(2000)]
    searched = []
    monkeypatch.setattr(nearest, "facing_cells", lambda p, *rest: searched.append(p.count()) or facing_cells(p, *rest))
    assert run(spark, points, sites) == brute(points, sites)
    assert sum(searched) < 0.2 * len(points)


def test_points_are_stored_once(spark, monkeypatch):
    # All points lie among sites that are packed more and more densely.
    rng = random.Random(17)
    near = lambda: 10 ** rng.uniform(-3, 2)
    sites = [(f"s{i:04d}", near(), near()) for i in range(3000)]
    points = [(f"p{i}", near(), near()) for i in range(2000)]
    stored = []

    def counted(df, folder):
        table = materialize(df, folder)
        stored.append(table.count() if "id" in table.columns else 0)
        return table

    monkeypatch.setattr(nearest, "materialize", counted)
    assert run(spark, points, sites) == brute(points, sites)
    assert sum(stored) < 1.5 * len(points)
