"""Streaming session audit over the back-office access log.

Rows more than one session lifetime behind the log's progress are dropped and listed apart. A request's status
depends only on logins and logouts at or before its own time, all of which have arrived once the progress is
more than a lifetime past it. Then the request is audited, written as final, and forgotten.

The state holds requests that wait for this, the logins and logouts of the last lifetime, and of older logins
the last one of each token: without it, an expired session could not be told from an unknown token.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contentlake import SESSION_COOKIE, SESSION_TTL_SECONDS
from contentlake.operators.sessions import closed_logins, logins, logouts, session_audit
from contentlake.sources.schemas import ADMIN_REQUESTS
from contentlake.streaming.state import State, last_state, read_all, run_with_state

ROW_SCHEMA = "seq long, ts timestamp, method string, path string, cookie string, username string, issued_token string"
AUDIT_SCHEMA = "seq long, ts timestamp, path string, token string, status string"
LOGIN_SCHEMA = "token string, login_ts timestamp, closed_at timestamp"
LOGOUT_SCHEMA = "token string, logout_ts timestamp"


def _closed(before: State, new_logins: DataFrame, ends: DataFrame) -> DataFrame:
    """All logins of the state and new ones, each with its earliest logout so far."""
    known = before.read("logins", LOGIN_SCHEMA)
    starts = known.select("token", "login_ts").unionByName(new_logins.select("token", "login_ts"))
    both = closed_logins(starts, ends).unionByName(known)
    return both.groupBy("token", "login_ts").agg(F.min("closed_at").alias("closed_at"))


def session_stream(
    spark: SparkSession, source: str, state: str, ttl_seconds: int = SESSION_TTL_SECONDS, files_per_batch: int | None = None
) -> DataFrame:
    """Audit the stream; returns ``seq, ts, path, token, status`` for every kept audited request."""
    ttl = ttl_seconds * 1_000_000

    def step(before: State, rows: DataFrame, latest: int) -> dict[str, DataFrame]:
        ends = before.read("logouts", LOGOUT_SCHEMA).unionByName(logouts(rows, SESSION_COOKIE)).distinct()
        sessions = _closed(before, logins(rows), ends)
        waiting = before.read("waiting", ROW_SCHEMA).unionByName(rows.where(F.col("path").startswith("/admin"))).dropDuplicates(["seq"])

        def old(ts: str) -> Column:
            return F.unix_micros(ts) + ttl < latest

        last_old = sessions.where(old("login_ts")).groupBy("token").agg(F.max(F.struct("login_ts", "closed_at")).alias("_last")).select("token", "_last.*")
        return {
            "final": session_audit(waiting.where(old("ts")), ttl_seconds, sessions=sessions),
            "waiting": waiting.where(~old("ts")),
            "logins": sessions.where(~old("login_ts")).unionByName(last_old),
            "logouts": ends.where(~old("logout_ts")),
        }

    run_with_state(spark, source, ADMIN_REQUESTS, state, "session_stream", ttl_seconds, step, files_per_batch)
    end = last_state(spark, state)
    rest = session_audit(end.read("waiting", ROW_SCHEMA), ttl_seconds, sessions=end.read("logins", LOGIN_SCHEMA))
    return read_all(spark, state, "final", AUDIT_SCHEMA).unionByName(rest)


def dropped_rows(spark: SparkSession, state: str) -> DataFrame:
    return read_all(spark, state, "dropped", ROW_SCHEMA).dropDuplicates(["seq"])
