"""Column expressions: all built-in Spark functions, so they stay inside codegen."""

from shoplake.functions.events import decode_messages, encode_event, encode_summary
from shoplake.functions.numbers import to_money, to_whole_int, money_overflow, not_whole_int
from shoplake.functions.timestamps import (
    LANDING_TS_FORMAT, parse_landing_ts, parse_instant, UTC_INSTANTS,
)

__all__ = [
    "decode_messages", "encode_event", "encode_summary",
    "to_money", "to_whole_int", "money_overflow", "not_whole_int",
    "LANDING_TS_FORMAT", "parse_landing_ts", "parse_instant", "UTC_INSTANTS",
]
