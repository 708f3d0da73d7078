"""Distributed spatial joins: closest pair and containment.

Spark has no spatial index, so both joins add grid keys and equi-join on
them, then refine the candidates exactly. The closest pair works on
Earth-centred coordinates in metres, whose straight chord never exceeds the
ellipsoidal geodesic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsledger.functions.geo import ecef_metres, with_geodesic_distance
from opsledger.session import ensure_checkpoint_dir

def _cells(df: DataFrame, size: float) -> DataFrame:
    return (df.withColumn("cx", F.floor(F.col("x") / size))
              .withColumn("cy", F.floor(F.col("y") / size))
              .withColumn("cz", F.floor(F.col("z") / size)))


def _first_cell(located: DataFrame, typical: float, max_per_cell: int,
                levels: int = 10, growth: float = 4.0) -> float:
    """The largest cell side, from ``typical`` down by factors of ``growth``,
    at which no cell of one group holds more than ``max_per_cell`` locations
    (the smallest side tried if none does). One aggregation over all sides."""
    sides = [typical / growth ** k for k in range(levels)]
    per = (located.select("g", "x", "y", "z", F.explode(F.array(*[F.lit(v) for v in sides])).alias("side"))
           .groupBy("side", "g", F.floor(F.col("x") / F.col("side")).alias("cx"),
                    F.floor(F.col("y") / F.col("side")).alias("cy"),
                    F.floor(F.col("z") / F.col("side")).alias("cz"))
           .agg(F.count(F.lit(1)).alias("n"))
           .groupBy("side").agg(F.max("n").alias("fullest")))
    fits = [r.side for r in per.collect() if r.fullest <= max_per_cell]
    return max(fits) if fits else min(sides)


def closest_pair(points: DataFrame, group_col: str, name_col: str, lat_col: str,
                 lon_col: str, growth: float = 4.0, max_per_cell: int = 64) -> DataFrame:
    """The single closest pair of differently named points of one group:
    ``name1 < name2``, ``group`` and ``distance_m``; ties go to the smallest
    names. A name may have several points. One row, or none when no group has two names.

    Candidate pairs come from neighbouring grid cells only. The smallest
    candidate distance is exact once it is at most the cell side, since any
    closer pair has a shorter chord and so lies in neighbouring cells;
    otherwise the cells grow and the search repeats.
    """
    spark = points.sparkSession
    pts = points.select(F.col(group_col).alias("g"), F.col(name_col).alias("name"),
                        F.col(lat_col).alias("lat"), F.col(lon_col).alias("lon"))
    loc_keys = ["g", "lat", "lon"]
    first = pts.groupBy(*loc_keys).agg(F.min("name").alias("m1"), F.count(F.lit(1)).alias("n"))
    second = (pts.join(first, loc_keys).where(F.col("name") != F.col("m1"))
              .groupBy(*loc_keys).agg(F.min("name").alias("m2")))
    schema = "name1 string, name2 string, group string, distance_m double"
    shared = first.join(second, loc_keys).agg(F.min(F.struct("m1", "m2", "g")).alias("p")).first()[0]
    if shared is not None:
        return spark.createDataFrame([(shared["m1"], shared["m2"], shared["g"], 0.0)], schema)

    x, y, z = ecef_metres(F.col("lat"), F.col("lon"))
    ensure_checkpoint_dir(spark)
    located = first.select("g", "lat", "lon", "m1", x.alias("x"), y.alias("y"),
                           z.alias("z")).checkpoint()
    stats = located.agg(*[F.max(c) - F.min(c) for c in ("x", "y", "z")], F.count(F.lit(1))).first()
    if not stats[3]:
        return spark.createDataFrame([], schema)
    span = max(1.0, sum((v or 0.0) ** 2 for v in stats[:3]) ** 0.5)
    size = _first_cell(located, max(1.0, span / max(1.0, stats[3] ** 0.5)), max_per_cell,
                       growth=growth)
    offsets = F.array(*[F.lit(v) for v in (-1, 0, 1)])
    while True:
        last = size >= span
        cells = _cells(located, size)
        near = (cells.withColumn("dx", F.explode(offsets)).withColumn("dy", F.explode(offsets))
                .withColumn("dz", F.explode(offsets))
                .select("g", F.col("lat").alias("qlat"), F.col("lon").alias("qlon"),
                        F.col("m1").alias("qname"), (F.col("cx") + F.col("dx")).alias("cx"),
                        (F.col("cy") + F.col("dy")).alias("cy"), (F.col("cz") + F.col("dz")).alias("cz")))
        cands = near.join(cells.select("g", "cx", "cy", "cz", F.col("lat").alias("tlat"),
                                       F.col("lon").alias("tlon"), F.col("m1").alias("tname")),
                          ["g", "cx", "cy", "cz"]).where(F.col("qname") < F.col("tname"))
        best = with_geodesic_distance(cands, "qlat", "qlon", "tlat", "tlon").agg(
            F.min(F.struct("distance_m", "qname", "tname", "g")).alias("b")).first()[0]
        if best is not None and (best["distance_m"] <= size or last):
            return spark.createDataFrame(
                [(best["qname"], best["tname"], best["g"], best["distance_m"])], schema)
        if last:
            return spark.createDataFrame([], schema)
        size *= growth


def _edges(rings: str) -> Column:
    """All edges (a, b) of all rings; each ring closes back to its first point."""
    return F.flatten(F.transform(F.col(rings), lambda r: F.arrays_zip(
        r.alias("a"), F.concat(F.slice(r, 2, F.size(r)), F.slice(r, 1, 1)).alias("b"))))


def points_in_polygons(points: DataFrame, polygons: DataFrame, lat_col: str, lon_col: str,
                       poly_col: str = "polygon_id", rings_col: str = "rings",
                       cell_deg: float = 0.05) -> DataFrame:
    """Pairs of a point row and a polygon that strictly contains it.

    ``rings`` is ``array<array<struct<lon, lat>>>``; the even-odd rule over all
    rings handles holes, and points on any edge are outside. Polygons are
    exploded to the grid cells their bounding box covers and equi-joined with
    the points' cells, so only nearby pairs are tested.
    """
    flat = F.flatten(F.col(rings_col))
    boxes = polygons.select(
        poly_col, rings_col,
        F.array_min(F.transform(flat, lambda p: p["lon"])).alias("x0"),
        F.array_max(F.transform(flat, lambda p: p["lon"])).alias("x1"),
        F.array_min(F.transform(flat, lambda p: p["lat"])).alias("y0"),
        F.array_max(F.transform(flat, lambda p: p["lat"])).alias("y1"))
    covered = (boxes
               .withColumn("cx", F.explode(F.sequence(F.floor(F.col("x0") / cell_deg),
                                                      F.floor(F.col("x1") / cell_deg))))
               .withColumn("cy", F.explode(F.sequence(F.floor(F.col("y0") / cell_deg),
                                                      F.floor(F.col("y1") / cell_deg))))
               .withColumn("_edges", _edges(rings_col))
               .select(poly_col, "cx", "cy", "_edges"))
    keyed = (points.withColumn("cx", F.floor(F.col(lon_col) / cell_deg))
                   .withColumn("cy", F.floor(F.col(lat_col) / cell_deg)))
    px, py = F.col(lon_col), F.col(lat_col)

    def visit(acc, e):
        a, b = e["a"], e["b"]
        crosses = ((a["lat"] > py) != (b["lat"] > py)) & (
            px < (b["lon"] - a["lon"]) * (py - a["lat"]) / (b["lat"] - a["lat"]) + a["lon"])
        on_edge = (((b["lon"] - a["lon"]) * (py - a["lat"]) - (b["lat"] - a["lat"]) * (px - a["lon"]) == 0)
                   & (px >= F.least(a["lon"], b["lon"])) & (px <= F.greatest(a["lon"], b["lon"]))
                   & (py >= F.least(a["lat"], b["lat"])) & (py <= F.greatest(a["lat"], b["lat"])))
        return F.struct((acc["inside"] != crosses).alias("inside"),
                        (acc["edge"] | on_edge).alias("edge"))

    state = F.aggregate(F.col("_edges"),
                        F.struct(F.lit(False).alias("inside"), F.lit(False).alias("edge")), visit)
    return (keyed.join(covered, ["cx", "cy"])
            .withColumn("_state", state)
            .where(F.col("_state.inside") & ~F.col("_state.edge"))
            .drop("cx", "cy", "_edges", "_state"))
