"""Column expressions shared by the operators: labels, cleaning rules, keyed draws, rates."""

from ticketlens.functions.columns import (
    cleaned_zip,
    count_where,
    folded,
    is_bad_zip,
    keyed_unit_draw,
    micros,
    outcome,
    rate,
    round_half_even,
    share_or_null,
)

__all__ = [
    "cleaned_zip",
    "count_where",
    "folded",
    "is_bad_zip",
    "keyed_unit_draw",
    "micros",
    "outcome",
    "rate",
    "round_half_even",
    "share_or_null",
]
