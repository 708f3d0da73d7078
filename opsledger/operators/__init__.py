"""Reusable relational operators built from DataFrame primitives."""

from opsledger.operators.asof import latest_before
from opsledger.operators.keys import assign_ids, uuid_from_key
from opsledger.operators.quality import (count_where, duplicated_keys, orphan_rows,
                                         row_counts, rule_report)
from opsledger.operators.ranking import top_n
from opsledger.operators.neighbours import nearest_neighbours
from opsledger.operators.spatial import closest_pair, points_in_polygons
from opsledger.operators.sessions import sessionize
from opsledger.operators.relational import (except_distinct, lookup_or_default, union_distinct,
                                            update_by_key, update_where, valid_at)

__all__ = ["assign_ids", "uuid_from_key", "count_where", "duplicated_keys", "orphan_rows",
           "row_counts", "rule_report", "top_n", "closest_pair", "nearest_neighbours",
           "points_in_polygons", "sessionize", "latest_before", "except_distinct", "lookup_or_default",
           "union_distinct", "update_by_key", "update_where", "valid_at"]
