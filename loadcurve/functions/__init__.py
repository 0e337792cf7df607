"""Column expressions used across the operators."""

from loadcurve.functions.expressions import (
    days_in_month,
    epoch_seconds,
    file_name,
    parse_number,
    period_hour,
    round_half_up,
    strip_space,
    utc_day,
    utc_month,
    valid_period,
    whole_hours_between,
)

__all__ = [
    "days_in_month",
    "epoch_seconds",
    "file_name",
    "parse_number",
    "period_hour",
    "round_half_up",
    "strip_space",
    "utc_day",
    "utc_month",
    "valid_period",
    "whole_hours_between",
]
