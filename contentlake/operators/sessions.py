"""Back-office session audit over the access log.

A session starts at each ``/login`` row that issued a token and lasts a fixed lifetime; reads
never extend it, and a ``/logout`` carrying the token ends it. Requests are matched to the
latest login of their cookie's token by an equi-join on the token with a time residual, so no
per-token window has to hold a whole busy session in one task. Each login is first given its
earliest logout, so a request meets logins only, however often its token was logged out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contentlake import SESSION_COOKIE, SESSION_TTL_SECONDS
from contentlake.functions.text import cookie_value
from contentlake.functions.time import MICROS


def _requests(admin_requests: DataFrame, cookie_name: str) -> DataFrame:
    return admin_requests.dropDuplicates(["seq"]).withColumn("token", cookie_value(F.col("cookie"), cookie_name))


def logins(admin_requests: DataFrame) -> DataFrame:
    """Session starts: ``token, username, login_ts``."""
    return admin_requests.dropDuplicates(["seq"]).where(
        (F.col("path") == "/login") & F.col("issued_token").isNotNull()
    ).select(F.col("issued_token").alias("token"), "username", F.col("ts").alias("login_ts"))


def logouts(admin_requests: DataFrame, cookie_name: str = SESSION_COOKIE) -> DataFrame:
    """Session ends: ``token, logout_ts``."""
    return _requests(admin_requests, cookie_name).where(
        (F.col("path") == "/logout") & F.col("token").isNotNull() & (F.col("token") != "")
    ).select("token", F.col("ts").alias("logout_ts"))


def closed_logins(starts: DataFrame, ends: DataFrame) -> DataFrame:
    """``token, login_ts, closed_at``: each login with its earliest logout at or after it (null if none)."""
    starts = starts.select("token", "login_ts").distinct()
    closed = (
        starts.join(ends.select("token", "logout_ts"), "token", "inner")
        .where(F.col("logout_ts") >= F.col("login_ts"))
        .groupBy("token", "login_ts")
        .agg(F.min("logout_ts").alias("closed_at"))
    )
    return starts.join(closed, ["token", "login_ts"], "left")


def _audit(
    admin_requests: DataFrame,
    ttl_seconds: int,
    cookie_name: str,
    sessions: DataFrame | None = None,
) -> DataFrame:
    """Audited requests with method, status and the login they fall under (``login_ts``).

    Sessions come from ``admin_requests`` unless given (see :func:`closed_logins`), which lets a
    caller audit a slice of the log against all sessions.
    """
    audited = _requests(admin_requests, cookie_name).where(F.col("path").startswith("/admin")).select(
        "seq", "ts", "method", "path", "token"
    )
    has_token = F.col("token").isNotNull() & (F.col("token") != "")
    if sessions is None:
        sessions = closed_logins(logins(admin_requests), logouts(admin_requests, cookie_name))
    matched = (
        audited.where(has_token)
        .join(sessions, "token", "inner")
        .where(F.col("login_ts") <= F.col("ts"))
        .groupBy("seq")
        .agg(F.max(F.struct("login_ts", "closed_at")).alias("_login"))
        .select("seq", "_login.login_ts", "_login.closed_at")
    )
    expired = F.unix_micros("ts") >= F.unix_micros("login_ts") + F.lit(ttl_seconds * MICROS)
    status = (
        F.when(~has_token | F.col("token").isNull(), F.lit("no_cookie"))
        .when(F.col("login_ts").isNull(), F.lit("unknown"))
        .when(F.col("closed_at") <= F.col("ts"), F.lit("logged_out"))
        .when(expired, F.lit("expired"))
        .otherwise(F.lit("valid"))
    )
    return audited.join(matched, "seq", "left").select(
        "seq", "ts", "method", "path", "token", "login_ts", status.alias("status")
    )


def session_audit(
    admin_requests: DataFrame,
    ttl_seconds: int = SESSION_TTL_SECONDS,
    cookie_name: str = SESSION_COOKIE,
    sessions: DataFrame | None = None,
) -> DataFrame:
    """Each audited request (path under ``/admin``) with its session status."""
    return _audit(admin_requests, ttl_seconds, cookie_name, sessions).select("seq", "ts", "path", "token", "status")


def session_summary(admin_requests: DataFrame, ttl_seconds: int = SESSION_TTL_SECONDS, cookie_name: str = SESSION_COOKIE) -> DataFrame:
    """One row per login: who, when, requests served, last valid request, and how it ended."""
    valid = (
        _audit(admin_requests, ttl_seconds, cookie_name)
        .where(F.col("status") == "valid")
        .groupBy("token", "login_ts")
        .agg(F.count(F.lit(1)).alias("valid_requests"), F.max("ts").alias("last_valid_ts"))
    )
    starts = logins(admin_requests)
    ends = logouts(admin_requests, cookie_name)
    in_time = F.unix_micros("closed_at") < F.unix_micros("login_ts") + F.lit(ttl_seconds * MICROS)
    ended_by_logout = closed_logins(starts, ends).where(in_time).select("token", "login_ts", F.lit(True).alias("_logout"))
    return (
        starts.join(valid, ["token", "login_ts"], "left")
        .join(ended_by_logout, ["token", "login_ts"], "left")
        .select(
            "token", "username", "login_ts",
            F.coalesce("valid_requests", F.lit(0)).cast("long").alias("valid_requests"),
            "last_valid_ts",
            F.when(F.coalesce(F.col("_logout"), F.lit(False)), F.lit("logout")).otherwise(F.lit("expiry")).alias("ended"),
        )
    )


def article_editors(
    admin_requests: DataFrame, ttl_seconds: int = SESSION_TTL_SECONDS, cookie_name: str = SESSION_COOKIE
) -> DataFrame:
    """Per article and editor: how often its edit form was opened and saved in a live session, and when.

    The editor is the username of the login that started the session (of the later log row, if two
    logins issued the token at one time). Articles unknown to the catalog are kept.
    """
    editors = (
        admin_requests.where((F.col("path") == "/login") & F.col("issued_token").isNotNull())
        .groupBy(F.col("issued_token").alias("token"), F.col("ts").alias("login_ts"))
        .agg(F.max(F.struct("seq", "username")).alias("_last"))
        .select("token", "login_ts", "_last.username")
    )
    article = F.regexp_extract("path", r"^/admin/topic/edit/([0-9]+)\z", 1).try_cast("bigint")
    edits = (
        _audit(admin_requests, ttl_seconds, cookie_name)
        .where((F.col("status") == "valid") & F.col("method").isin("GET", "POST"))
        .withColumn("topic_id", article)
        .where(F.col("topic_id").isNotNull())
    )
    return (
        edits.join(editors, ["token", "login_ts"], "inner")
        .groupBy("topic_id", "username")
        .agg(
            F.count_if(F.col("method") == "GET").alias("opened"),
            F.count_if(F.col("method") == "POST").alias("saved"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
