"""Streaming jobs over the logs of a tables folder, run to completion on what is available.

State (progress ledger, stored batch outputs, query checkpoint) lives in a new folder under the
session's checkpoint folder; pass ``state`` to resume an earlier run instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contentlake.session import fresh_dir
from contentlake.sources.tables import Catalog, read_table, table_path
from contentlake.streaming import redeem, sessions, views


def hit_stream(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Hit counters maintained from the view log read as a stream."""
    return views.hit_stream(spark, Catalog.load(spark, tables_dir), table_path(tables_dir, "view_events"), state or fresh_dir(spark, "hit_stream"))


def daily_views_stream(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Daily views from the view log read as a stream, days finalized after an allowance."""
    return views.daily_views_stream(
        spark, Catalog.load(spark, tables_dir), table_path(tables_dir, "view_events"), state or fresh_dir(spark, "daily_views_stream")
    )


def redeem_stream(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Block redemption served from the request log read as a stream."""
    return redeem.redeem_stream(
        spark, read_table(spark, tables_dir, "hidden_blocks"), table_path(tables_dir, "redeem_requests"), state or fresh_dir(spark, "redeem_stream")
    )


def session_stream(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Session audit of the access log read as a stream."""
    return sessions.session_stream(spark, table_path(tables_dir, "admin_requests"), state or fresh_dir(spark, "session_stream"))
