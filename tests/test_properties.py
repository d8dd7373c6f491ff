"""Property tests of the join and vector operators on generated tables."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tablewright.functions import vectors
from tablewright.operators.joins import array_membership_join, exists_join

ids = st.one_of(st.none(), st.integers(0, 6))
players = st.lists(
    st.tuples(st.integers(0, 50), st.one_of(st.none(), st.lists(ids, max_size=5)), ids), max_size=12
)
guitars = st.lists(st.tuples(ids, st.sampled_from(["a", "b", None])), max_size=8)

SLOW = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(players, guitars)
def test_array_join_equals_membership(spark, ps, gs):
    p = spark.createDataFrame(ps, "id int, guitars array<int>, band int")
    g = spark.createDataFrame(gs, "gid int, make string")
    got = Counter((r.id, tuple(r.guitars), r.band, r.gid, r.make) for r in array_membership_join(p, "guitars", g, "gid").collect())
    want = Counter()
    for pid, arr, band in ps:
        for gid, make in gs:
            if arr is not None and gid is not None and gid in arr:
                want[(pid, tuple(arr), band, gid, make)] += 1
    assert got == want


@SLOW
@given(players, guitars)
def test_semi_and_anti_partition_the_left_side(spark, ps, gs):
    p = spark.createDataFrame(ps, "id int, guitars array<int>, band int")
    g = spark.createDataFrame(gs, "gid int, make string")
    keys = {gid for gid, _ in gs if gid is not None}
    semi = Counter(r.id for r in exists_join(p, g, "band", "gid").collect())
    anti = Counter(r.id for r in exists_join(p, g, "band", "gid", negate=True).collect())
    assert semi == Counter(pid for pid, _, band in ps if band in keys)
    assert anti == Counter(pid for pid, _, band in ps if band not in keys)


def test_vector_cosine_of_unequal_lengths(spark):
    df = spark.createDataFrame([([1.0, 2.0, 3.0], [2.0, 0.0]), ([0.0], [1.0]), ([3.0, 4.0], [3.0, 4.0])], "x array<double>, y array<double>")
    rows = df.select(vectors.dot("x", "y").alias("d"), vectors.norm("x").alias("nx"), vectors.cosine("x", "y").alias("c")).collect()
    assert rows[0].d == 2.0 and abs(rows[0].nx - 14 ** 0.5) < 1e-12
    assert abs(rows[0].c - 2.0 / (14 ** 0.5 * 2.0)) < 1e-12
    assert rows[1].c == 0.0 and abs(rows[2].c - 1.0) < 1e-12
