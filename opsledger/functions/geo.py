"""Geodesy on the WGS84 ellipsoid as JVM column expressions.

The distance is Vincenty's inverse formula written as column expressions, so
it runs inside whole-stage generated code; Earth-centred coordinates give a
chord length that never exceeds the geodesic and so can bound grid searches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# WGS84 ellipsoid: semi-major axis in metres and flattening
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_B = (1 - WGS84_F) * WGS84_A

_ITERATIONS = 6  # unrolled steps; each gains about two and a half digits


def ecef_metres(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Earth-centred, Earth-fixed x, y, z in metres of a point on the surface."""
    phi, lam = F.radians(lat), F.radians(lon)
    e2 = WGS84_F * (2 - WGS84_F)
    n = F.lit(WGS84_A) / F.sqrt(1 - e2 * F.sin(phi) ** 2)
    return (n * F.cos(phi) * F.cos(lam), n * F.cos(phi) * F.sin(lam),
            n * (1 - e2) * F.sin(phi))


def with_geodesic_distance(df: DataFrame, lat1: str, lon1: str, lat2: str, lon2: str,
                           out: str = "distance_m") -> DataFrame:
    """Add ``out``: the WGS84 geodesic distance in metres between two points.

    Vincenty's inverse method, unrolled into a fixed number of steps. Each
    step is a projection of named intermediate columns, so whole-stage code
    generation compiles it and every term is computed once per row. It is
    accurate to well under a millimetre except for nearly antipodal points,
    where the method converges slowly.
    """
    f = WGS84_F
    c = F.col
    staged = df.withColumns({
        "_L": F.radians(c(lon2)) - F.radians(c(lon1)),
        "_u1": F.atan((1 - f) * F.tan(F.radians(c(lat1)))),
        "_u2": F.atan((1 - f) * F.tan(F.radians(c(lat2)))),
    }).withColumns({
        "_su1": F.sin(c("_u1")), "_cu1": F.cos(c("_u1")),
        "_su2": F.sin(c("_u2")), "_cu2": F.cos(c("_u2")), "_lam": c("_L"),
    })

    def terms(frame: DataFrame) -> DataFrame:
        frame = frame.withColumns({"_sl": F.sin(c("_lam")), "_cl": F.cos(c("_lam"))})
        frame = frame.withColumns({
            "_ss": F.sqrt((c("_cu2") * c("_sl")) ** 2
                          + (c("_cu1") * c("_su2") - c("_su1") * c("_cu2") * c("_cl")) ** 2),
            "_cs": c("_su1") * c("_su2") + c("_cu1") * c("_cu2") * c("_cl"),
        })
        sin_alpha = F.when(c("_ss") == 0, F.lit(0.0)).otherwise(
            c("_cu1") * c("_cu2") * c("_sl") / c("_ss"))
        frame = frame.withColumns({"_sg": F.atan2(c("_ss"), c("_cs")), "_sa": sin_alpha,
                                   "_c2a": 1 - sin_alpha * sin_alpha})
        return frame.withColumns({
            "_c2m": F.when(c("_c2a") == 0, F.lit(0.0))
            .otherwise(c("_cs") - 2 * c("_su1") * c("_su2") / c("_c2a")),
            "_C": f / 16 * c("_c2a") * (4 + f * (4 - 3 * c("_c2a")))})

    for _ in range(_ITERATIONS):
        staged = terms(staged)
        staged = staged.withColumn("_lam", F.when(c("_ss") == 0, c("_lam")).otherwise(
            c("_L") + (1 - c("_C")) * f * c("_sa") * (
                c("_sg") + c("_C") * c("_ss") * (c("_c2m") + c("_C") * c("_cs")
                                                 * (-1 + 2 * c("_c2m") ** 2)))))
    staged = terms(staged)
    u_sq = c("_c2a") * (WGS84_A ** 2 - WGS84_B ** 2) / WGS84_B ** 2
    staged = staged.withColumns({
        "_A": 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq))),
        "_B": u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq))),
    })
    d_sigma = c("_B") * c("_ss") * (c("_c2m") + c("_B") / 4 * (
        c("_cs") * (-1 + 2 * c("_c2m") ** 2)
        - c("_B") / 6 * c("_c2m") * (-3 + 4 * c("_ss") ** 2) * (-3 + 4 * c("_c2m") ** 2)))
    dist = F.when(c("_ss") == 0, F.lit(0.0)).otherwise(WGS84_B * c("_A") * (c("_sg") - d_sigma))
    helpers = ["_L", "_u1", "_u2", "_su1", "_cu1", "_su2", "_cu2", "_lam", "_sl", "_cl", "_ss",
               "_cs", "_sg", "_sa", "_c2a", "_c2m", "_C", "_A", "_B"]
    return staged.withColumn(out, dist).drop(*helpers)
