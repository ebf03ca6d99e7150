"""Streaming redemption of hidden blocks.

Requests more than one block lifetime behind the log's progress are dropped and listed apart. The others become
candidates: verified, in-time asks for known tokens. The state holds the best candidate so far, the one with
the smallest ``(ts, seq, position)``, of every token that can still be claimed. Once the progress has passed
the end of a block's lifetime by a further lifetime, no later request can be in time: its winner is final, and
the token leaves the state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contentlake import BLOCK_TTL_SECONDS
from contentlake.functions.time import within_ttl
from contentlake.operators.redemption import request_pieces
from contentlake.sources.schemas import REDEEM_REQUESTS
from contentlake.streaming.state import State, last_state, read_all, run_with_state

OPEN_SCHEMA = "token string, issued_at timestamp, winner struct<ts:timestamp,seq:long,piece:int>"
FINAL_SCHEMA = "token string, seq long"


def redeem_stream(
    spark: SparkSession,
    hidden_blocks: DataFrame,
    source: str,
    state: str,
    ttl_seconds: int = BLOCK_TTL_SECONDS,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Serve the request stream; returns handed-out blocks ``seq, token, topic_id, pos, tag, content``."""
    issued = hidden_blocks.select("token", "issued_at")
    # No later request can be in time once the progress passes issue time plus two lifetimes.
    closes = F.unix_micros("issued_at") + F.lit(2 * ttl_seconds * 1_000_000)

    def step(before: State, requests: DataFrame, latest: int) -> dict[str, DataFrame]:
        asks = request_pieces(requests).where("verified").join(issued, "token").where(within_ttl(F.col("ts"), F.col("issued_at"), ttl_seconds))
        new = asks.select("token", "issued_at", F.struct("ts", "seq", F.col("piece").cast("int").alias("piece")).alias("winner"))
        best = before.read("open", OPEN_SCHEMA).unionByName(new).groupBy("token", "issued_at").agg(F.min("winner").alias("winner"))
        return {"final": best.where(closes <= latest).select("token", "winner.seq"), "open": best.where(closes > latest)}

    run_with_state(spark, source, REDEEM_REQUESTS, state, "redeem_stream", ttl_seconds, step, files_per_batch)
    still_open = last_state(spark, state).read("open", OPEN_SCHEMA).select("token", "winner.seq")
    return read_all(spark, state, "final", FINAL_SCHEMA).unionByName(still_open).join(hidden_blocks, "token").select(
        "seq", "token", "topic_id", "pos", "tag", "content"
    )


def dropped_requests(spark: SparkSession, state: str) -> DataFrame:
    return read_all(spark, state, "dropped", "seq long, ts timestamp, tokens string, verified boolean").dropDuplicates(["seq"])
