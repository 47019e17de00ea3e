"""Column expressions and column-adding helpers shared by the operators."""

from cinestar.functions.draws import draw_hex, draw_hex_sql, draw_slot, draw_slot_sql, uniform_int
from cinestar.functions.calendar import (
    month_abbrev,
    seconds_of_day,
    with_imputed_date,
    with_imputed_time_text,
    with_imputed_timestamp,
)

__all__ = [
    "draw_hex",
    "draw_hex_sql",
    "draw_slot",
    "draw_slot_sql",
    "uniform_int",
    "month_abbrev",
    "seconds_of_day",
    "with_imputed_date",
    "with_imputed_time_text",
    "with_imputed_timestamp",
]
