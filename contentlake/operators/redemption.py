"""One-time redemption of hidden content blocks.

A block is available to a request at ``ts`` when ``issued_at <= ts < issued_at + ttl`` and no
earlier request took it; requests are ordered by ``(ts, seq, position in the token list)``.
Each block therefore goes to its first verified, in-time asker: a per-token minimum, computed
with partial aggregation so a block asked for very often is still combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contentlake import BLOCK_TTL_SECONDS
from contentlake.functions.time import within_ttl


def request_pieces(redeem_requests: DataFrame) -> DataFrame:
    """One row per token piece of each distinct request: ``seq, ts, verified, piece, token``."""
    requests = redeem_requests.dropDuplicates(["seq"])
    return requests.select(
        "seq", "ts", "verified", F.posexplode(F.split(F.col("tokens"), ",", -1)).alias("piece", "token")
    )


def redeem_blocks(redeem_requests: DataFrame, hidden_blocks: DataFrame, ttl_seconds: int = BLOCK_TTL_SECONDS) -> DataFrame:
    """Every handed-out block: ``seq, token, topic_id, pos, tag, content``."""
    asks = request_pieces(redeem_requests).where(F.col("verified"))
    issued = hidden_blocks.select("token", "issued_at")
    in_time = asks.join(issued, "token", "inner").where(within_ttl(F.col("ts"), F.col("issued_at"), ttl_seconds))
    first = in_time.groupBy("token").agg(F.min(F.struct("ts", "seq", "piece")).alias("_w"))
    return first.join(hidden_blocks, "token", "inner").select(
        F.col("_w.seq").alias("seq"), "token", "topic_id", "pos", "tag", "content"
    )


def redeem_errors(redeem_requests: DataFrame, handed_out: DataFrame) -> DataFrame:
    """Requests that received nothing, with a reason: ``unverified`` or ``nothing_available``."""
    requests = redeem_requests.dropDuplicates(["seq"]).select("seq", "ts", "tokens", "verified")
    served = handed_out.select("seq").distinct()
    return requests.join(served, "seq", "left_anti").select(
        "seq", "ts", "tokens",
        F.when(F.col("verified"), F.lit("nothing_available")).otherwise(F.lit("unverified")).alias("reason"),
    )


def redemption_rates(redeem_requests: DataFrame, hidden_blocks: DataFrame, ttl_seconds: int = BLOCK_TTL_SECONDS) -> DataFrame:
    """Per article: hidden blocks issued, redeemed in time, and left unredeemed."""
    handed = redeem_blocks(redeem_requests, hidden_blocks.select("token", "topic_id", "pos", "tag", "content", "issued_at"), ttl_seconds)
    redeemed = handed.groupBy("topic_id").agg(F.count(F.lit(1)).alias("redeemed"))
    issued = hidden_blocks.groupBy("topic_id").agg(F.count(F.lit(1)).alias("issued"))
    return issued.join(redeemed, "topic_id", "left").select(
        "topic_id", "issued",
        F.coalesce("redeemed", F.lit(0)).cast("long").alias("redeemed"),
        (F.col("issued") - F.coalesce("redeemed", F.lit(0))).cast("long").alias("expired"),
    )
