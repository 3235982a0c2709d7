"""Column expressions for flight records."""

from tarmac.functions.columns import (
    NOON,
    date_from_parts,
    encode_line,
    exact_decimals,
    flight_label,
    is_afternoon,
    is_morning,
    is_number,
    is_whole_number,
    leg_delay,
    minute_of_day,
    operated,
    optional_time,
    padded_time,
    route_label,
    to_number,
    two_decimals,
    whole_minutes,
)

__all__ = [
    "NOON",
    "date_from_parts",
    "encode_line",
    "exact_decimals",
    "flight_label",
    "is_afternoon",
    "is_morning",
    "is_number",
    "is_whole_number",
    "leg_delay",
    "minute_of_day",
    "operated",
    "optional_time",
    "padded_time",
    "route_label",
    "to_number",
    "two_decimals",
    "whole_minutes",
]
