"""Text helpers shared by the parsers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# canonical lower-case 8-4-4-4-12 hexadecimal UUID
UUID_PATTERN = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"


def strip_space(c: Column) -> Column:
    """Remove surrounding white space of any kind (not only blanks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def split_token(c: Column, sep: str, n: int) -> Column:
    """1-based ``n``-th token of ``c`` split on ``sep``; empty when absent."""
    return F.split_part(c, F.lit(sep), F.lit(n))
