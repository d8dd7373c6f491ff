"""Small worked examples with known answers."""

import pytest

from tablewright.operators import tfidf
from tablewright.operators.nearest import assign_nearest
from tablewright.plans import music
from tablewright.plans.geo import catchments
from tablewright.plans.relevance import Corpus


@pytest.fixture(scope="module")
def band_tables(spark):
    # Made-up: two players share a band, one has none, one names a band that does not exist, and two bands are empty.
    players = spark.createDataFrame(
        [(11, "Ada", [70, 71], 500), (12, "Ben", [], 500), (13, "Cleo", [71, 71, 99], 520), (14, "Dov", None, None), (15, "Eli", [72], 999)],
        "id bigint, name string, guitars array<bigint>, band bigint",
    )
    bands = spark.createDataFrame(
        [(500, "Tin Lanterns", "Oslo", 2004), (510, "Quiet Ferry", None, 2011), (520, "Maple Static", "Lyon", None), (530, "Nine Kites", "Cork", 2019)],
        "id bigint, name string, hometown string, year bigint",
    )
    guitars = spark.createDataFrame([(g, f"model {g}", "maker", "Acoustic") for g in (70, 71, 72, 73)], "id bigint, model string, make string, guitarType string")
    return players, bands, guitars


MATCHED = {(11, 500), (12, 500), (13, 520)}
LONE_PLAYERS = {(14, None), (15, None)}
LONE_BANDS = {(None, 510), (None, 530)}


@pytest.mark.parametrize("how,pairs", [
    ("inner", MATCHED),
    ("left_outer", MATCHED | LONE_PLAYERS),
    ("right_outer", MATCHED | LONE_BANDS),
    ("full_outer", MATCHED | LONE_PLAYERS | LONE_BANDS),
])
def test_join_kinds(band_tables, how, pairs):
    players, bands, _ = band_tables
    rows = music.players_with_bands(players, bands, how).collect()
    assert {(r.id, r.band_id) for r in rows} == pairs and len(rows) == len(pairs)


def test_array_join(band_tables):
    players, _, guitars = band_tables
    rows = music.player_guitar_pairs(players, guitars).collect()
    assert sorted((r.id, r.guitarID) for r in rows) == [(11, 70), (11, 71), (13, 71), (15, 72)]


def _files(spark, docs):
    # Made-up corpus, stop list and query.
    rows = [(f"datafiles/{k}", v) for k, v in docs.items()]
    rows += [("stopwords.txt", "the\nand\n"), ("query.txt", "Spark tables\n")]
    return spark.createDataFrame(rows, "path string, content string")


def test_golden_corpus_scores(spark):
    docs = {"d1": "Spark spark, joins the tables.", "d2": "The (spark) engine", "d3": "tables... and rows", "d4": "the"}
    c = Corpus(_files(spark, docs), n_docs=10)
    tf = {(r.path, r.term): r.tf for r in c.tf().collect()}
    assert tf == {("datafiles/d1", "spark"): 2, ("datafiles/d1", "joins"): 1, ("datafiles/d1", "tables"): 1,
                  ("datafiles/d2", "spark"): 1, ("datafiles/d2", "engine"): 1,
                  ("datafiles/d3", "tables.."): 1, ("datafiles/d3", "rows"): 1}
    plain = {r.path[-2:]: r.score for r in tfidf.relevance(c.weights(), c.docs).collect()}
    idf = {r.path[-2:]: r.score for r in tfidf.relevance(c.weights(), c.docs, idf_query=True).collect()}
    assert plain == pytest.approx({"d1": 0.840198, "d2": 0.572896, "d3": 0.0, "d4": 0.0}, abs=1e-6)
    assert idf == pytest.approx({"d1": 0.812133, "d2": 0.572896, "d3": 0.0, "d4": 0.0}, abs=1e-6)


def test_odd_documents(spark):
    docs = {"e": "", "w": " \t\r\n", "lead": "  Word", "p": "!", "up": "THE And", "nbsp": "a b c"}
    c = Corpus(_files(spark, docs))
    tokens = sorted((r.path[10:], r.position, r.term) for r in c.tokens().collect())
    assert tokens == [("e", 0, ""), ("lead", 0, ""), ("lead", 1, "word"), ("nbsp", 0, "a b"), ("nbsp", 1, "c"),
                      ("p", 0, ""), ("up", 0, "the"), ("up", 1, "and")]
    kept = sorted((r.path[10:], r.term) for r in c.kept_tokens().collect())
    assert kept == [("e", ""), ("lead", ""), ("lead", "word"), ("nbsp", "a b"), ("nbsp", "c"), ("p", "")]
    scores = {r.path[10:]: r.score for r in tfidf.relevance(c.weights(), c.docs).collect()}
    assert set(scores) == set(docs) and all(0.0 <= s <= 1.0 for s in scores.values())


def test_query_terms_keep_punctuation_and_empty_pieces(spark):
    files = spark.createDataFrame([("query.txt", "Spark  tables,\r\nTHE\t\n")], "path string, content string")
    assert sorted(r.term for r in Corpus(files).query.collect()) == ["", "spark", "tables,", "the"]


def test_nearest_golden(spark):
    # Made-up map: right triangles with whole sides, and coordinates that are no place at all.
    nan, far = float("nan"), float("inf")
    points = spark.createDataFrame([("a", 3.0, 4.0), ("b", 20.0, 11.0), ("c", 5000.0, 0.0), ("d", nan, 1.0), ("e", far, 1.0)], "id string, lat double, long double")
    sites = spark.createDataFrame([("north", 0.0, 0.0), ("south", 15.0, 23.0), (None, nan, 2.0)], "site_id string, lat double, long double")
    got = {r.id: (r.site_id, r.distance) for r in assign_nearest(points, sites).collect()}
    assert got.pop("c")[0] == "south"
    assert got == {"a": ("north", 5.0), "b": ("south", 13.0), "d": (None, None), "e": (None, None)}


def test_points_of_a_site_without_id_are_counted(spark):
    points = spark.createDataFrame([("a", 1.0, 0.0), ("b", 0.0, 2.0), ("c", 90.0, 90.0)], "id string, lat double, long double")
    sites = spark.createDataFrame([(None, 0.0, 0.0), ("x", 90.0, 91.0)], "site_id string, lat double, long double")
    got = {r.site_id: (r.n_points, r.avg_distance) for r in catchments(assign_nearest(points, sites), sites).collect()}
    assert got == {None: (2, 1.5), "x": (1, 1.0)}


def test_small_scores_are_kept(spark):
    matched = spark.createDataFrame([("q", "d", 1e-14)], "query_path string, path string, weight double")
    norms = spark.createDataFrame([("d", 1.0)], "path string, norm2 double")
    assert [r.path for r in tfidf.relevance_per_query(matched, norms).collect()] == ["d"]
