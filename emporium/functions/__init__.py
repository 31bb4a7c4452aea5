"""Column expressions shared by the models, marts and checks."""

from emporium.functions.columns import (
    calendar_days,
    compact_id,
    exact_mean,
    full_match,
    month_start,
    more_than_a_cent_apart,
    text_key,
)

__all__ = [
    "calendar_days",
    "compact_id",
    "exact_mean",
    "full_match",
    "month_start",
    "more_than_a_cent_apart",
    "text_key",
]
