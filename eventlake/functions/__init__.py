"""Column-level building blocks: message decoding and parsing, event time, money."""

from eventlake.functions.messages import (
    decode_value,
    is_json_object,
    message_fault,
    parse_event,
    parse_event_flagged,
)
from eventlake.functions.money import (
    line_revenue,
    money_sum,
    money_sum_or_zero,
    price_cents,
    price_decimal,
)
from eventlake.functions.timestamps import (
    event_instant,
    format_event_time,
    iso_week_monday,
    text_date,
    utc_date,
    utc_floor,
    whole_seconds,
)

__all__ = [
    "decode_value",
    "event_instant",
    "format_event_time",
    "is_json_object",
    "iso_week_monday",
    "line_revenue",
    "message_fault",
    "money_sum",
    "money_sum_or_zero",
    "parse_event",
    "parse_event_flagged",
    "price_cents",
    "price_decimal",
    "text_date",
    "utc_date",
    "utc_floor",
    "whole_seconds",
]
