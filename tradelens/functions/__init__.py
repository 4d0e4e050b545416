"""Column expressions shared by the jobs; all run inside the JVM."""

from tradelens.functions.numeric import (
    exact_sum, finite_or_null, no_negative_zero, ratio, round1, round2,
    round_half_up, trunc_toward_zero,
)
from tradelens.functions.text import (
    contains_none_of, keyword_match, list_line, matches_pattern, parse_http_date,
    percent_text, thousands_text,
)
from tradelens.functions.timeparts import (
    utc_day, utc_hour, utc_hour_start, utc_instant, utc_weekday,
    whole_seconds,
)

__all__ = [
    "exact_sum", "finite_or_null", "no_negative_zero", "ratio", "round1",
    "round2", "round_half_up", "trunc_toward_zero", "contains_none_of", "keyword_match",
    "list_line", "matches_pattern", "parse_http_date", "percent_text", "thousands_text",
    "utc_day", "utc_hour", "utc_hour_start", "utc_instant",
    "utc_weekday", "whole_seconds",
]
