"""Nearest neighbours through a tree of cells that split only where points are dense.

Points become Earth-centred coordinates in metres. A cell of the tree with more than a few points
splits into smaller ones, so a dense cluster has small cells and an empty region large ones. Every
point descends the tree: of the cells it has met it keeps those that can hold a point nearer than
the farthest corner of some other one. It ends with a few cells of a few points each, however near a
dense cluster may be, and only those points are measured exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsledger.functions.geo import ecef_metres, with_geodesic_distance
from opsledger.session import ensure_checkpoint_dir

LEVELS = 14             # splits from the whole extent down; 4**14 is finer than a metre on Earth
SPLIT_BITS = 2          # a cell splits into 4 x 4 x 4
AXES = ("x", "y", "z")
CELL = ["g", "level", "cx", "cy", "cz"]


def _at_level(level: Column) -> list[Column]:
    """Cell numbers of a point at ``level``, from those at the finest one."""
    return [F.expr(f"shiftright(i{a}, {SPLIT_BITS} * ({LEVELS} - level))").alias(f"c{a}") for a in AXES]


def _tree(targets: DataFrame, most: int) -> DataFrame:
    """Cells with their number of points ``n``; all but the first are parts of cells with more than ``most``."""
    counted = targets.select("g", *[f"i{a}" for a in AXES], F.explode(F.sequence(F.lit(0), F.lit(LEVELS))).alias("level")) \
        .select("g", "level", *_at_level(F.col("level"))).groupBy(*CELL).agg(F.count("*").alias("n")) \
        .withColumn("leaf", (F.col("n") <= most) | (F.col("level") == LEVELS))
    up = [F.shiftright(f"c{a}", SPLIT_BITS).alias(f"p{a}") for a in AXES]
    split = counted.where(~F.col("leaf")).select("g", (F.col("level") + 1).alias("level"), *[F.col(f"c{a}").alias(f"p{a}") for a in AXES])
    return counted.where("level = 0").select("*", *up).unionByName(
        counted.select("*", *up).join(split, ["g", "level", "px", "py", "pz"], "left_semi"))


def _arc(chord: Column) -> Column:
    """A length that no path on the ellipsoid between two points this far apart exceeds."""
    tightest = 6_335_000.0
    return F.when(chord < 1.2e7, 2 * tightest * F.asin(F.least(F.lit(1.0), chord / (2 * tightest))) + 1e-3).otherwise(2.1e7)


def _bounded(pairs: DataFrame, side: float) -> DataFrame:
    """Queries with cells, with the least and greatest distance a point of the cell can have; cells without others go."""
    size = F.lit(side) / F.pow(F.lit(2.0), SPLIT_BITS * F.col("level"))
    low = {a: F.col(f"c{a}") * size for a in AXES}
    near = sum(F.pow(F.greatest(low[a] - F.col(f"q{a}"), F.col(f"q{a}") - low[a] - size, F.lit(0.0)), 2) for a in AXES)
    far = sum(F.pow(F.greatest(F.abs(low[a] - F.col(f"q{a}")), F.abs(low[a] + size - F.col(f"q{a}"))), 2) for a in AXES)
    own = F.lit(True)
    for a in AXES:
        own = own & (F.expr(f"shiftright(i{a}, {SPLIT_BITS} * ({LEVELS} - level))") == F.col(f"c{a}"))
    return pairs.where(~(own & (F.col("n") == 1))) \
        .withColumns({"near": F.greatest(F.sqrt(near) - 1e-3, F.lit(0.0)), "far": _arc(F.sqrt(far))})


def nearest_neighbours(points: DataFrame, group_col: str, name_col: str, lat_col: str, lon_col: str,
                       max_per_cell: int = 64) -> DataFrame:
    """For each point, the nearest point of another name in the same group.

    ``points`` holds one row per name. Returns ``name``, ``neighbour`` and ``distance_m`` (WGS84
    geodesic); ties go to the smallest neighbour name. Names alone in their group are absent. Cells
    with more than ``max_per_cell`` locations are split.
    """
    pts = points.select(F.col(group_col).alias("g"), F.col(name_col).alias("name"),
                        F.col(lat_col).alias("lat"), F.col(lon_col).alias("lon"))
    place = ["g", "lat", "lon"]
    first = pts.groupBy(*place).agg(F.min("name").alias("m1"), F.count("*").alias("n"))
    second = pts.join(first, place).where(F.col("name") != F.col("m1")).groupBy(*place).agg(F.min("name").alias("m2"))
    # names sharing a location are 0 m from the smallest other name there
    shared = pts.join(first.where("n > 1").join(second, place), place).select(
        "name", F.when(F.col("name") == F.col("m1"), F.col("m2")).otherwise(F.col("m1")).alias("neighbour"), F.lit(0.0).alias("distance_m"))

    ensure_checkpoint_dir(points.sparkSession)
    located = first.select(*place, "m1", "n", *[c.alias(a) for a, c in zip(AXES, ecef_metres(F.col("lat"), F.col("lon")))]).checkpoint()
    extent = located.agg(*[F.min(a) for a in AXES], *[F.max(a) for a in AXES]).first()
    if extent[0] is None:
        return shared
    origin = dict(zip(AXES, extent[:3]))
    side = 1.0 + max(high - low for low, high in zip(extent[:3], extent[3:]))
    finest = side / 2 ** (SPLIT_BITS * LEVELS)
    targets = located.select(*place, "m1", "n", *[(F.col(a) - origin[a]).alias(f"q{a}") for a in AXES]) \
        .withColumns({f"i{a}": F.floor(F.col(f"q{a}") / finest) for a in AXES})
    tree = _tree(targets, max_per_cell).checkpoint()

    query = ["g", "m1", "lat", "lon", *[f"q{a}" for a in AXES], *[f"i{a}" for a in AXES]]
    met = _bounded(targets.where("n = 1").select(query).join(tree.where("level = 0").drop("px", "py", "pz"), "g"), side)
    for level in range(1, LEVELS + 1):
        open_cells = met.where(~F.col("leaf"))
        if open_cells.isEmpty():
            break
        inside = open_cells.select(*query, *[F.col(f"c{a}").alias(f"p{a}") for a in AXES]) \
            .join(tree.where(F.col("level") == level), ["g", "px", "py", "pz"]).drop("px", "py", "pz")
        reach = F.min("far").over(Window.partitionBy("m1", "g"))        # a query meets few cells
        met = met.where("leaf").unionByName(_bounded(inside, side)).withColumn("reach", reach) \
            .where(F.col("near") <= F.col("reach")).drop("reach").checkpoint()

    leaves = tree.where("leaf").select(CELL)
    members = targets.select("g", F.col("lat").alias("tlat"), F.col("lon").alias("tlon"), F.col("m1").alias("neighbour"), *[f"i{a}" for a in AXES],
                             F.explode(F.sequence(F.lit(0), F.lit(LEVELS))).alias("level")) \
        .select("g", "tlat", "tlon", "neighbour", "level", *_at_level(F.col("level"))).join(leaves, CELL, "left_semi")
    pairs = met.select(*CELL, F.col("m1").alias("name"), F.col("lat").alias("qlat"), F.col("lon").alias("qlon")).join(members, CELL) \
        .where((F.col("qlat") != F.col("tlat")) | (F.col("qlon") != F.col("tlon")))
    best = with_geodesic_distance(pairs, "qlat", "qlon", "tlat", "tlon").groupBy("name") \
        .agg(F.min(F.struct("distance_m", "neighbour")).alias("b"))
    return shared.unionByName(best.select("name", "b.neighbour", "b.distance_m"))
