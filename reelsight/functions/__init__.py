"""Column expressions shared by the operators; all stay inside the JVM."""

from reelsight.functions.columns import (
    dense_hourly_counts,
    format_clock,
    half_up,
    hour_counts_array,
    keep_greatest,
    ntz_literal,
    parse_clock_text,
    ranked,
    top_rows,
)
from reelsight.functions.payload import decode_payload

__all__ = [
    "decode_payload",
    "dense_hourly_counts",
    "format_clock",
    "half_up",
    "hour_counts_array",
    "keep_greatest",
    "ntz_literal",
    "parse_clock_text",
    "ranked",
    "top_rows",
]
