"""Reusable DataFrame operators for keyed, irregular event data."""

from bedside.operators.grouping import (
    first_per_key,
    period_presence,
    pivot_period_max,
)
from bedside.operators.temporal import (
    join_band,
    join_before_cutoff,
    join_interval,
    join_nearest,
    join_nearest_multi,
    NearestLookup,
    nearest_matches,
)

__all__ = [
    "first_per_key",
    "join_band",
    "join_before_cutoff",
    "join_interval",
    "join_nearest",
    "join_nearest_multi",
    "NearestLookup",
    "nearest_matches",
    "period_presence",
    "pivot_period_max",
]
