"""Event-time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def epoch_seconds(ts: Column) -> Column:
    """Epoch seconds of a timestamp as INT (the catalog's ``dateline`` type)."""
    return F.unix_seconds(ts).cast("int")


def within_ttl(ts: Column, start: Column, ttl_seconds: int) -> Column:
    """``start <= ts < start + ttl``."""
    t, s = F.unix_micros(ts), F.unix_micros(start)
    return (t >= s) & (t < s + F.lit(ttl_seconds * MICROS))
