"""Column functions used across the library."""

from clickpath.functions.attributes import attribute, decode_attributes, decode_attributes_json
from clickpath.functions.calendar import PARTITION_COLUMNS, session_id, with_calendar_columns
from clickpath.functions.money import amount, exact_sum, exact_sum_if
from clickpath.functions.times import epoch_seconds, parse_event_time, truncate_to_second, week_start

__all__ = [
    "PARTITION_COLUMNS",
    "amount",
    "attribute",
    "decode_attributes",
    "decode_attributes_json",
    "epoch_seconds",
    "exact_sum",
    "exact_sum_if",
    "parse_event_time",
    "session_id",
    "truncate_to_second",
    "week_start",
    "with_calendar_columns",
]
