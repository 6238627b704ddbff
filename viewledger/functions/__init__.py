"""Column expressions shared by the jobs.

All are built from Spark's own functions so they run inside whole-stage code
generation; none calls back into Python.
"""

from viewledger.functions.items import item_kind, item_id, item_key_text
from viewledger.functions.numeric import (
    round_half_up_ratio,
    percent_watched,
    seconds_to_units,
    exact_mean,
)
from viewledger.functions.text import (
    CI_AI_RTRIM,
    collated,
    plain,
    canonical_enum,
    char_length,
)
from viewledger.functions.time import age_years, month_start, month_range, year_month

__all__ = [
    "item_kind", "item_id", "item_key_text",
    "round_half_up_ratio", "percent_watched", "seconds_to_units", "exact_mean",
    "CI_AI_RTRIM", "collated", "plain", "canonical_enum", "char_length",
    "age_years", "month_start", "month_range", "year_month",
]
