"""Car jobs against a brute-force reading of the same lines in plain Python."""

import json
import os
from collections import Counter

import duckdb
import pytest

from tablewright.plans import cars

DOUBLE = {"Acceleration", "Displacement", "Miles_per_Gallon"}
BIGINT = {"Cylinders", "Horsepower", "Weight_in_lbs"}
TEXT = {"Name", "Origin", "Year"}
FIELDS = cars.CAR_COLUMNS


def _requote(line: str) -> str:
    """Turn single-quoted JSON strings into double-quoted ones."""
    out, i, n = [], 0, len(line)
    while i < n:
        ch = line[i]
        if ch in "\"'":
            quote, j, buf = ch, i + 1, []
            while j < n and line[j] != quote:
                if line[j] == "\\" and j + 1 < n:
                    buf.append(line[j:j + 2] if line[j + 1] != "'" else "'")
                    j += 2
                    continue
                buf.append('\\"' if line[j] == '"' and quote == "'" else line[j])
                j += 1
            out.append('"' + "".join(buf) + '"')
            i = j + 1
        else:
            out.append(ch)
            i += 1
    return "".join(out)


def brute(line: str):
    """(fields, reason) for a line, or None for a blank line."""
    if line.strip(" \t\n\x0b\f\r") == "":
        return None
    try:
        obj = json.loads(_requote(line))
    except ValueError:
        return [None] * len(FIELDS), "malformed"
    if not isinstance(obj, dict):
        return [None] * len(FIELDS), "malformed"
    row, reason = [], None
    for f in FIELDS:
        v = obj.get(f)
        if v is None:
            row.append(None)
        elif f in DOUBLE and isinstance(v, (int, float)) and not isinstance(v, bool):
            row.append(float(v))
        elif f in BIGINT and isinstance(v, int) and not isinstance(v, bool) and -2**63 <= v < 2**63:
            row.append(v)
        elif f in TEXT and isinstance(v, str):
            row.append(v)
        else:
            row.append(None)
            reason = "type"
    return row, reason


def _lines(root):
    con = duckdb.connect()
    return con.execute(f"SELECT path, line_no, value FROM '{root}/car_json.parquet'").fetchall()


def _norm(row):
    return tuple(round(v, 9) if isinstance(v, float) else v for v in row)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_declared_matches_brute_force(spark, folder):
    want = Counter(_norm(r[0]) for _, _, v in _lines(folder) if (r := brute(v)) is not None)
    got = Counter(_norm(tuple(r)) for r in cars.car_json_load_declared(spark, folder).collect())
    assert got == want


def test_validate_splits_good_and_bad(spark, folder):
    good_want, bad_want = Counter(), Counter()
    for p, n, v in _lines(folder):
        r = brute(v)
        if r is None:
            continue
        if r[1] is None:
            good_want[_norm((p, n, *r[0]))] += 1
        else:
            bad_want[(p, n, v, r[1])] += 1
    checked = cars.validated_cars(spark.read.parquet(f"{folder}/car_json.parquet"))
    got_bad = Counter((r.path, r.line_no, r.value, r._reason) for r in checked.where("_bad").collect())
    assert got_bad == bad_want
    got_good = Counter(_norm(tuple(r)) for r in cars.car_json_validate_quarantine(spark, folder).collect())
    assert got_good == good_want


def test_first_and_last_rows_follow_file_order(spark, folder):
    good = sorted((p, n, *r[0]) for p, n, v in _lines(folder) if (r := brute(v)) is not None and r[1] is None)
    cols = cars.PREVIEW_COLUMNS
    idx = [0, 1] + [2 + FIELDS.index(c) for c in cols[2:]]
    want = [_norm(tuple(g[i] for i in idx)) for g in good]
    assert [_norm(tuple(r)) for r in cars.cars_first_rows(spark, folder).collect()] == want[:10]
    assert [_norm(tuple(r)) for r in cars.cars_last_rows(spark, folder).collect()] == want[-10:]


def test_filters_and_groups(spark, folder):
    rows = [r[0] for _, _, v in _lines(folder) if (r := brute(v)) is not None]
    origin, hp = FIELDS.index("Origin"), FIELDS.index("Horsepower")
    assert cars.cars_usa(spark, folder).count() == sum(1 for r in rows if r[origin] == "USA")
    assert cars.cars_not_usa(spark, folder).count() == sum(1 for r in rows if r[origin] not in (None, "USA"))
    assert cars.cars_usa_powerful(spark, folder).count() == sum(
        1 for r in rows if r[origin] == "USA" and r[hp] is not None and r[hp] > 150
    )
    assert cars.cars_distinct_records(spark, folder).count() == len({_norm(r) for r in rows})
    assert {r.Origin for r in cars.car_origins_distinct(spark, folder).collect()} == {r[origin] for r in rows}
    stats = {r.Origin: r.n_cars for r in cars.cars_origin_stats(spark, folder).collect()}
    assert stats == dict(Counter(r[origin] for r in rows))
    mismatched = cars.car_json_mismatched_schema(spark, folder).collect()
    assert len(mismatched) == len(rows) and all(r.f1 is None and r.f2 is None for r in mismatched)


def test_union_and_lookup(spark, folder):
    lines = _lines(folder)
    n_main = sum(1 for p, _, v in lines if p.startswith("cars/") and brute(v) is not None)
    n_more = sum(1 for p, _, v in lines if p.startswith("more_cars/") and brute(v) is not None)
    by_source = {r.source: r["count"] for r in cars.cars_union_more(spark, folder).groupBy("source").count().collect()}
    assert by_source.get("cars", 0) == n_main and by_source.get("more_cars", 0) == n_more
    markets = dict(cars.ORIGIN_MARKETS)
    looked = cars.cars_origin_lookup(spark, folder).collect()
    assert len(looked) == n_main + n_more
    assert all(r.market == markets.get(r.Origin) for r in looked)


def test_failfast_returns_every_row_of_clean_lines(spark, sf001):
    checked = cars.car_json_load_failfast(spark, sf001)
    declared = cars.read_records(cars.read_table(spark, sf001, "car_json_clean"), cars.CAR_SCHEMA)
    assert checked.columns == declared.columns and checked.count() > 1000
    assert checked.exceptAll(declared).count() == declared.exceptAll(checked).count() == 0


def test_failfast_names_the_bad_line(spark, folder):
    with pytest.raises(Exception, match=r"bad JSON record \((type|malformed)\) at [^ ]+:\d+"):
        cars.car_json_load_failfast(spark, folder, "car_json").select("Name").collect()


def test_odd_lines(spark):
    # Made-up lines covering the parsing rules.
    lines = [
        ("f", 1, '{"Name": "a", "Horsepower": 130, "Acceleration": 12}'),
        ("f", 2, '{"Name": "b", "Horsepower": "130"}'),
        ("f", 3, '{"Name": "c", "Cylinders": 8.5, "Miles_per_Gallon": "NaN"}'),
        ("f", 4, "{'Name': 'd', 'Origin': 'USA'}"),
        ("f", 5, '{"Name": "e", "Horsepower": 1'),
        ("f", 6, " \t "),
        ("f", 7, ""),
        ("f", 8, "[1, 2]"),
        ("f", 9, '{"Name": "f", "Trim": "x", "Year": "1970-01-01"}'),
    ]
    df = spark.createDataFrame(lines, "path string, line_no bigint, value string")
    got = {r.line_no: (r._bad, r._reason, r.Name, r.Horsepower, r.Acceleration, r.Cylinders, r.Miles_per_Gallon)
           for r in cars.validated_cars(df).collect()}
    assert got == {
        1: (False, None, "a", 130, 12.0, None, None),
        2: (True, "type", "b", None, None, None, None),
        3: (True, "type", "c", None, None, None, None),
        4: (False, None, "d", None, None, None, None),
        5: (True, "malformed", None, None, None, None, None),
        8: (True, "malformed", None, None, None, None, None),
        9: (False, None, "f", None, None, None, None),
    }
    clean = df.where("line_no IN (1, 4, 6, 7, 9)")
    rows = cars.read_records_failfast(clean, cars.CAR_SCHEMA, position=("path", "line_no")).collect()
    assert sorted(r.Name for r in rows) == ["a", "d", "f"]
    kg = cars.load_cars(df).select((cars.F.col("Weight_in_lbs") / cars.F.lit(2.2)).alias("kg"))
    assert kg.count() == 7


def test_inferred_read_previews_both_ends(spark, folder):
    good = sorted((p, n) for p, n, v in _lines(folder) if brute(v) is not None)
    rows = cars.car_json_load_inferred(spark, folder).collect()
    first = [(r.path, r.line_no) for r in rows if r.preview == "first"]
    last = [(r.path, r.line_no) for r in rows if r.preview == "last"]
    assert first == good[:10] and last == good[-10:]
    columns = set(rows[0].asDict())
    assert set(cars.CAR_COLUMNS) <= columns
