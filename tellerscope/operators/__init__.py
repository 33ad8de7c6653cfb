"""Reusable table operators that the report pipelines are composed of."""

from tellerscope.operators.core import (
    first_per_key,
    keep_large_groups,
    once_per_key,
    once_per_tx,
    summary_with_total,
)
from tellerscope.operators.series import forward_fill, resample_daily
from tellerscope.operators.timegaps import burst_ids, neighbour_gaps
from tellerscope.operators.locations import best_site, resolve_location

__all__ = [
    "best_site",
    "burst_ids",
    "first_per_key",
    "forward_fill",
    "keep_large_groups",
    "neighbour_gaps",
    "once_per_key",
    "once_per_tx",
    "resample_daily",
    "resolve_location",
    "summary_with_total",
]
