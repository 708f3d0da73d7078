"""Column expressions shared by the jobs; all run inside the JVM."""

from opsledger.functions.numeric import round_half_away, rounded_ratio, exact_mean
from opsledger.functions.dates import anniversary_offset, completed_years, date_key
from opsledger.functions.geo import ecef_metres, with_geodesic_distance
from opsledger.functions.text import split_token, strip_space, UUID_PATTERN

__all__ = ["round_half_away", "rounded_ratio", "exact_mean", "anniversary_offset",
           "completed_years", "date_key", "ecef_metres",
           "with_geodesic_distance", "split_token", "strip_space", "UUID_PATTERN"]
