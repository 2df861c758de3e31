"""Column expressions shared by the operators. All are built-in Spark expressions."""

from vitalflow.functions.columns import (
    NUMBER_PREFIX,
    WALL_CLOCK_SHAPE,
    WHOLE_NUMBER,
    content_hash,
    content_key_columns,
    exact_sum,
    folder_of,
    lenient_number,
    lenient_sum,
    local_date,
    minutes_rounded,
    month_label,
    parse_range_date,
    rounded_double,
    seconds_between,
    sum_totals,
    total_double,
    total_rounded,
    wall_clock,
    week_end,
    week_label,
    week_start,
    whole_number,
)

__all__ = [
    "NUMBER_PREFIX", "WALL_CLOCK_SHAPE", "WHOLE_NUMBER",
    "content_hash", "content_key_columns", "exact_sum", "folder_of", "lenient_number", "lenient_sum",
    "local_date", "minutes_rounded", "month_label", "parse_range_date", "rounded_double",
    "seconds_between", "sum_totals", "total_double", "total_rounded", "wall_clock", "week_end", "week_label", "week_start", "whole_number",
]
