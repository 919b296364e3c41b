"""Bot flag of a session window."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplake.contracts import BOT_THRESHOLD, NORMAL, SUSPICIOUS


def bot_status(event_count: Column, threshold: int = BOT_THRESHOLD) -> Column:
    """``SUSPICIOUS (bot-like)`` when the count is strictly above the threshold."""
    return F.when(event_count > F.lit(threshold), F.lit(SUSPICIOUS)).otherwise(F.lit(NORMAL))
