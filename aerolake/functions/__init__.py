"""Column-level helpers: every function here returns a Spark ``Column``."""

from aerolake.functions.columns import (
    cancellation_reason,
    clock_minutes,
    dep_hour,
    fill_clock,
    fill_delay,
    flag_label,
    flight_date,
    is_delayed,
    month_start,
    valid_date,
)
