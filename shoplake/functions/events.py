"""Clickstream messages: JSON decoding with reject reasons, and JSON encoding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.contracts import (
    EVENT_FIELDS, PRODUCT_EVENT_TYPES, QUANTITY_EVENT_TYPES, SEARCH_EVENT_TYPES,
)
from shoplake.functions.timestamps import UTC_INSTANTS, parse_instant

_JSON_SPACE = " \t\r\n"

# Reject reasons, in the order they are tested.
MALFORMED = "malformed"
MISSING_SESSION_ID = "missing_session_id"
MISSING_EVENT_TYPE = "missing_event_type"
BAD_TIMESTAMP = "bad_timestamp"

EVENT_COLUMNS = [
    "partition", "offset", "arrival", "event_id", "event_type", "customer_id", "session_id",
    "event_time", "user_agent", "ip_address", "product_id", "search_query", "quantity",
]


# Read as text, so that an odd quantity does not make its whole message undecodable.
MESSAGE_TYPE = T.ArrayType(T.StructType([T.StructField(name, T.StringType()) for name, _ in EVENT_FIELDS]))


def decode_messages(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Decode each message value once.

    Returns every input message with ``reason`` (null when the message is a
    valid event, else the first failing reason) next to the decoded event
    fields and ``event_time``. Valid and rejected rows are the two halves of
    this one frame, so no message is lost or counted twice.
    """
    value = F.col(value_col)
    # As the one element of an array, an object with anything behind it does not parse as one.
    parsed = F.from_json(F.concat(F.lit("["), value, F.lit("]")), MESSAGE_TYPE, {"allowSingleQuotes": "false"})
    whole = (F.size(parsed) == 1) & F.btrim(value, F.lit(_JSON_SPACE)).endswith("}")
    decoded = messages.withColumn("_ev", F.when(whole, F.get(parsed, F.lit(0))))
    ev = F.col("_ev")
    event_time = parse_instant(ev["timestamp"])
    reason = (
        F.when(ev.isNull(), F.lit(MALFORMED))
        .when(ev["session_id"].isNull(), F.lit(MISSING_SESSION_ID))
        .when(ev["event_type"].isNull(), F.lit(MISSING_EVENT_TYPE))
        .when(event_time.isNull(), F.lit(BAD_TIMESTAMP))
    )
    fields = [ev[name].try_cast(kind).alias(name) for name, kind in EVENT_FIELDS if name != "timestamp"]
    # The decoded row leaves through a generator: a filter on ``reason`` then
    # stays above it instead of being pushed below with the JSON parse
    # copied into every condition, so each message is parsed once.
    passthrough = [c for c in messages.columns]
    packed = F.struct(*fields, event_time.alias("event_time"), reason.alias("reason"))
    return decoded.select(*passthrough, F.inline(F.array(packed)))


def encode_event(event_type: Column | None = None) -> Column:
    """JSON text of an event in the published event shape.

    ``product_id`` only for the product event types, ``search_query`` only for
    searches and ``quantity`` only for cart additions and checkouts; keys whose
    value is null are omitted. Times are rendered in UTC with microseconds.
    """
    et = F.col("event_type") if event_type is None else event_type

    def only_for(types, name):
        return F.when(et.isin(*types), F.col(name)).alias(name)

    return F.to_json(F.struct(
        F.col("event_id"), et.alias("event_type"), F.col("customer_id"), F.col("session_id"),
        F.col("event_time").alias("timestamp"),
        F.col("user_agent"), F.col("ip_address"),
        only_for(PRODUCT_EVENT_TYPES, "product_id"),
        only_for(SEARCH_EVENT_TYPES, "search_query"),
        only_for(QUANTITY_EVENT_TYPES, "quantity"),
    ), UTC_INSTANTS)


def encode_summary() -> Column:
    """JSON text of a session summary with the sink's four keys."""
    return F.to_json(F.struct("session_id", "event_count", "event_types", "status"))
