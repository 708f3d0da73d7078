"""Distributed operators equal simple single-machine versions on random data."""

import datetime as dt
import random

from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from opsledger.operators import assign_ids, nearest_neighbours, points_in_polygons, sessionize
from opsledger.plans.payroll import jobs as payroll
from opsledger.sources import SCHEMAS
from tests.support import geodesic_distance

SLOW = settings(max_examples=4, deadline=None, phases=[Phase.explicit, Phase.generate], database=None)


def _brute_nearest(points):
    out = {}
    for name, group, lat, lon in points:
        best = None
        for other, g2, lat2, lon2 in points:
            if other == name or g2 != group:
                continue
            cand = (geodesic_distance(lat, lon, lat2, lon2), other)
            best = cand if best is None or cand < best else best
        if best is not None:
            out[name] = best
    return out


@SLOW
@given(st.integers(min_value=0, max_value=10 ** 6))
def test_nearest_neighbours_equal_brute_force(spark, seed):
    rnd = random.Random(seed)
    points = []
    for i in range(40):
        lat, lon = 55.6 + rnd.random() * 0.3, 37.4 + rnd.random() * 0.4
        if i % 9 == 0 and points:  # some venues share an exact location
            lat, lon = points[-1][2], points[-1][3]
        points.append((f"v{i:03d}", rnd.choice(["bar", "cafe", "pub"]), lat, lon))
    points.append(("lonely", "museum", 55.7, 37.5))
    for i in range(20):  # a dense cluster a few metres across
        points.append((f"c{i:02d}", "bar", 55.75 + rnd.random() * 1e-4, 37.55 + rnd.random() * 1e-4))
    df = spark.createDataFrame(points, "name string, g string, lat double, lon double")
    got = {r.name: (r.distance_m, r.neighbour)
           for r in nearest_neighbours(df, "g", "name", "lat", "lon", max_per_cell=4).collect()}
    want = _brute_nearest(points)
    assert set(got) == set(want)
    for name, (dist, neighbour) in want.items():
        assert got[name][1] == neighbour
        assert abs(got[name][0] - dist) < 1e-3


def _inside(px, py, rings):
    inside = False
    for ring in rings:
        for (ax, ay), (bx, by) in zip(ring, ring[1:] + ring[:1]):
            if (bx - ax) * (py - ay) - (by - ay) * (px - ax) == 0 and \
                    min(ax, bx) <= px <= max(ax, bx) and min(ay, by) <= py <= max(ay, by):
                return False
            if (ay > py) != (by > py) and px < (bx - ax) * (py - ay) / (by - ay) + ax:
                inside = not inside
    return inside


@SLOW
@given(st.integers(min_value=0, max_value=10 ** 6))
def test_containment_equals_brute_force(spark, seed):
    rnd = random.Random(seed)
    polys = {
        "tri": [[(0.0, 0.0), (2.0, 0.0), (1.0, 2.0)]],
        "concave": [[(2.0, 2.0), (4.0, 2.0), (4.0, 4.0), (3.0, 3.0), (2.0, 4.0)]],
        "holed": [[(0.0, 2.0), (2.0, 2.0), (2.0, 4.0), (0.0, 4.0)],
                  [(0.5, 2.5), (1.5, 2.5), (1.5, 3.5), (0.5, 3.5)]],
        "empty": [[(10.0, 10.0), (11.0, 10.0), (11.0, 11.0)]],
    }
    pts = [(f"p{i}", rnd.choice([0.5, 1.0, 2.0, 3.0]) if i % 5 == 0 else rnd.random() * 4,
            rnd.random() * 4) for i in range(80)]
    pdf = spark.createDataFrame(list(polys.items()),
                                "polygon_id string, rings array<array<struct<lon: double, lat: double>>>")
    df = spark.createDataFrame(pts, "name string, lon double, lat double")
    got = {(r.name, r.polygon_id) for r in points_in_polygons(df, pdf, "lat", "lon", cell_deg=0.7).collect()}
    want = {(n, pid) for n, x, y in pts for pid, rings in polys.items() if _inside(x, y, rings)}
    assert got == want


def test_ids_do_not_depend_on_partitioning(spark):
    base = spark.range(500).select((F.col("id") * 7919 % 500).alias("k"))
    a = {r.k: r.id for r in assign_ids(base.repartition(3), ["k"]).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    try:
        b = {r.k: r.id for r in assign_ids(base.repartition(11), ["k"], start=1).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b == {k: k + 1 for k in range(500)}


@SLOW
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(-60, 80)), max_size=25),
       st.integers(400, 3000))
def test_rate_fold_equals_sequential_loop(spark, changes, start):
    emp = spark.createDataFrame([(k, k, None, start) for k in "ab"], SCHEMAS["employees"])
    batch = spark.createDataFrame([(i, e, c) for i, (e, c) in enumerate(changes)] or [(0, "zz", 0)],
                                  "pos long, employee_id string, rate_change int")
    got = {r.id: r.rate for r in payroll.apply_rate_changes(emp, batch).collect()}
    want = {"a": start, "b": start}
    for e, c in changes:
        if e in want:
            n = want[e] * (100 + c)
            q = (2 * abs(n) + 100) // 200
            want[e] = max(500, q if n >= 0 else -q)
    assert got == want


@SLOW
@given(st.lists(st.tuples(st.sampled_from(["v", "w"]), st.integers(0, 3 * 24 * 60)),
                min_size=1, max_size=40))
def test_chunked_sessions_equal_one_window(spark, events):
    t0 = dt.datetime(2023, 1, 1)
    rows = [(k, t0 + dt.timedelta(minutes=m)) for k, m in events]
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz")
    got = sorted((r.k, r.ts, r.session_start) for r in sessionize(df, "k", "ts", 1800).collect())
    want = []
    for key in {"v", "w"}:
        times = sorted(t for k, t in rows if k == key)
        start, prev = None, None
        for t in times:
            if prev is None or (t - prev).total_seconds() > 1800:
                start = t
            want.append((key, t, start))
            prev = t
    assert got == sorted(want)


@SLOW
@given(st.integers(min_value=0, max_value=10 ** 6), st.booleans())
def test_closest_pair_equals_brute_force(spark, seed, with_copies):
    from opsledger.operators import closest_pair
    rnd = random.Random(seed)
    points = [(f"v{i:03d}", rnd.choice(["bar", "cafe"]), 55.6 + rnd.random() * 0.3,
               37.4 + rnd.random() * 0.4) for i in range(30)]
    if with_copies:
        points.append(("v999", points[3][1], points[3][2], points[3][3]))
    df = spark.createDataFrame(points, "name string, g string, lat double, lon double")
    got = closest_pair(df, "g", "name", "lat", "lon").collect()
    pairs = [(geodesic_distance(a[2], a[3], b[2], b[3]), min(a[0], b[0]), max(a[0], b[0]), a[1])
             for a in points for b in points if a[0] < b[0] and a[1] == b[1]]
    want = min(pairs)
    assert len(got) == 1
    assert (got[0].name1, got[0].name2, got[0].group) == want[1:]
    assert abs(got[0].distance_m - want[0]) < 1e-3
