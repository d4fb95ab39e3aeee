"""Column expressions with semantics Spark's built-ins do not give directly."""

from tableworks.functions.expressions import (
    all_null_or_sum,
    gross_from_net,
    in_calendar_period,
    integer_average,
    plain_text,
    stamp_literal,
    strictly_after_day,
    text_equals,
)

__all__ = [
    "all_null_or_sum",
    "gross_from_net",
    "in_calendar_period",
    "integer_average",
    "plain_text",
    "stamp_literal",
    "strictly_after_day",
    "text_equals",
]
