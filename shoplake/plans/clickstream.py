"""Batch clickstream jobs over the ``click_messages`` landing table.

Each job reads the raw topic records, decodes them once and aggregates with
built-in expressions; nothing runs in Python per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.events import EVENT_COLUMNS, decode_messages, encode_event, encode_summary
from shoplake.operators import sessions
from shoplake.operators.rows import first_per_key
from shoplake.session import new_run_dir
from shoplake.sources.landing import read_click_messages
from shoplake.sources.stream import write_messages


def decoded(messages: DataFrame) -> DataFrame:
    """Messages with their decoded fields and reject reason (null when valid)."""
    return decode_messages(messages.withColumnRenamed("timestamp", "arrival"))


def valid_events(messages: DataFrame) -> DataFrame:
    return decoded(messages).where(F.col("reason").isNull()).select(*EVENT_COLUMNS)


def rejected(messages: DataFrame) -> DataFrame:
    return (decoded(messages).where(F.col("reason").isNotNull())
            .select("partition", "offset", "value", "reason"))


def decode_click_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed event rows of every decodable message, re-sent copies included."""
    return valid_events(read_click_messages(spark, tables_dir))


def click_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that cannot be decoded, with the first reason that applies."""
    return rejected(read_click_messages(spark, tables_dir))


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per session and 30 s event-time window: count, types in time order, bot flag."""
    return sessions.session_summary(decode_click_events(spark, tables_dir))


def session_summary_arrival_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`session_summary`, with types listed in message arrival order."""
    return sessions.session_summary(decode_click_events(spark, tables_dir),
                                    order_by=sessions.ARRIVAL_ORDER)


def session_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per session and window: count and bot flag, without type lists."""
    return sessions.session_counts(decode_click_events(spark, tables_dir))


def bot_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions flagged bot-like in at least one window."""
    return sessions.bot_sessions(session_counts(spark, tables_dir))


def encode_session_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each summary as the JSON record the summary sink emits."""
    return session_summary(spark, tables_dir).select(
        "session_id", "window_start", encode_summary().alias("value"))


def publish_click_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded events re-encoded as JSON messages in the event shape, and written out.

    The messages go to a text folder, one UTF-8 JSON value a line and no key.
    """
    messages = decode_click_events(spark, tables_dir).select(
        "partition", "offset", encode_event().alias("value"))
    write_messages(messages, f"{new_run_dir(spark, 'published')}/clickstream-events")
    return messages


def distinct_click_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per event id: the earliest-arriving copy."""
    return first_per_key(decode_click_events(spark, tables_dir), ["event_id"],
                         sessions.ARRIVAL_ORDER)


def session_gap_sessions(spark: SparkSession, tables_dir: str,
                         gap: str = "30 minutes") -> DataFrame:
    """Sessions split wherever a session id is inactive for ``gap`` or more."""
    return sessions.gap_sessions(decode_click_events(spark, tables_dir), gap)


def active_sessions_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct active sessions per 30 s event-time window."""
    return sessions.active_sessions(decode_click_events(spark, tables_dir))


# Reference SQL (DuckDB dialect, over the landing tables registered as views
# under their own names) stating what the jobs above return. Tests compare
# each job with its statement.

DECODED_CLICK_EVENTS_CTE = r"""
WITH msg AS (
  SELECT "partition", "offset", timezone('UTC', "timestamp") AS arrival, value,
         CASE WHEN json_valid(value) THEN value END AS txt
  FROM click_messages
), obj AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_type(txt::JSON) = 'OBJECT' THEN txt::JSON END AS j
  FROM msg
), dec AS (
  SELECT *, j->>'session_id' AS session_id, j->>'event_type' AS event_type,
         CASE WHEN regexp_full_match(j->>'timestamp',
              '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})')
              THEN timezone('UTC', try_cast(j->>'timestamp' AS TIMESTAMPTZ)) END AS event_time
  FROM obj
), classified AS (
  SELECT *, CASE WHEN j IS NULL THEN 'malformed'
                 WHEN session_id IS NULL THEN 'missing_session_id'
                 WHEN event_type IS NULL THEN 'missing_event_type'
                 WHEN event_time IS NULL THEN 'bad_timestamp' END AS reason
  FROM dec
), events AS (
  SELECT "partition", "offset", arrival, j->>'event_id' AS event_id, event_type,
         j->>'customer_id' AS customer_id, session_id, event_time,
         j->>'user_agent' AS user_agent, j->>'ip_address' AS ip_address,
         j->>'product_id' AS product_id, j->>'search_query' AS search_query,
         try_cast(j->>'quantity' AS INTEGER) AS quantity
  FROM classified WHERE reason IS NULL
), windowed AS (
  SELECT *, make_timestamp((floor(epoch_us(event_time) / 30000000) * 30000000)::BIGINT) AS window_start
  FROM events
)
"""

DECODED_CLICK_EVENTS_SQL = DECODED_CLICK_EVENTS_CTE + "SELECT * EXCLUDE (window_start) FROM windowed"

CLICK_REJECTS_SQL = DECODED_CLICK_EVENTS_CTE + """
SELECT "partition", "offset", value, reason FROM classified WHERE reason IS NOT NULL"""

SESSION_SUMMARY_SQL = DECODED_CLICK_EVENTS_CTE + """
SELECT session_id, window_start, count(*) AS event_count,
       list(event_type ORDER BY event_time, event_id NULLS FIRST) AS event_types,
       CASE WHEN count(*) > 5 THEN 'SUSPICIOUS (bot-like)' ELSE 'normal' END AS status
FROM windowed GROUP BY session_id, window_start"""

SESSION_SUMMARY_ARRIVAL_ORDER_SQL = DECODED_CLICK_EVENTS_CTE + """
SELECT session_id, window_start, count(*) AS event_count,
       list(event_type ORDER BY arrival, "partition", "offset") AS event_types,
       CASE WHEN count(*) > 5 THEN 'SUSPICIOUS (bot-like)' ELSE 'normal' END AS status
FROM windowed GROUP BY session_id, window_start"""

SESSION_COUNTS_SQL = DECODED_CLICK_EVENTS_CTE + """
SELECT session_id, window_start, count(*) AS event_count,
       CASE WHEN count(*) > 5 THEN 'SUSPICIOUS (bot-like)' ELSE 'normal' END AS status
FROM windowed GROUP BY session_id, window_start"""

BOT_SESSIONS_SQL = DECODED_CLICK_EVENTS_CTE + """
, counts AS (SELECT session_id, window_start, count(*) AS event_count FROM windowed
             GROUP BY session_id, window_start)
SELECT session_id, count(*) FILTER (WHERE event_count > 5) AS flagged_windows,
       sum(event_count) FILTER (WHERE event_count > 5) AS flagged_events,
       min(window_start) FILTER (WHERE event_count > 5) AS first_flagged,
       max(event_count) AS max_event_count
FROM counts GROUP BY session_id HAVING count(*) FILTER (WHERE event_count > 5) > 0"""

DISTINCT_CLICK_EVENTS_SQL = DECODED_CLICK_EVENTS_CTE + """
SELECT * EXCLUDE (window_start) FROM windowed
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival, "partition", "offset") = 1"""

SESSION_GAP_SESSIONS_SQL = DECODED_CLICK_EVENTS_CTE + """
, prev AS (SELECT session_id, event_time,
                  lag(event_time) OVER (PARTITION BY session_id ORDER BY event_time) AS before
           FROM events)
, pieces AS (SELECT *, sum(CASE WHEN before IS NULL OR event_time - before >= INTERVAL 30 MINUTE
                               THEN 1 ELSE 0 END)
                      OVER (PARTITION BY session_id ORDER BY event_time
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS piece
             FROM prev)
SELECT session_id, min(event_time) AS session_start,
       max(event_time) + INTERVAL 30 MINUTE AS session_end, count(*) AS event_count
FROM pieces GROUP BY session_id, piece"""

ACTIVE_SESSIONS_EXACT_SQL = DECODED_CLICK_EVENTS_CTE + """
SELECT window_start, count(DISTINCT session_id)::DOUBLE AS active_sessions
FROM windowed GROUP BY window_start"""
