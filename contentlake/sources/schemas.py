"""Declared schemas of the catalog, the change logs and the event logs.

Tables are always read with these schemas, never inferred. Length limits (in characters)
are the store's declared column sizes; the constraint report and the change jobs check them.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, B, TS = T.StringType(), T.IntegerType(), T.LongType(), T.BooleanType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SUBJECT = _schema(("id", I), ("name", S), ("slug", S), ("summary", S), ("is_del", B))
TOPIC = _schema(
    ("id", L), ("title", S), ("subject_id", I), ("slug", S), ("summary", S), ("author", S),
    ("src", S), ("hit", I), ("dateline", I), ("is_del", B),
)
TOPIC_CONTENT = _schema(("topic_id", L), ("md", S), ("html", S))
TAG = _schema(("id", I), ("name", S), ("is_del", B))
TOPIC_TAG = _schema(("topic_id", L), ("tag_id", I), ("is_del", B))
ADMIN_ACCOUNT = _schema(("id", I), ("username", S), ("password", S), ("is_sys", B), ("is_del", B))

TOPIC_CHANGES = _schema(
    ("seq", L), ("op", S), ("id", L), ("subject_id", S), ("title", S), ("slug", S), ("summary", S),
    ("src", S), ("author", S), ("md", S), ("tags", S), ("submitted_at", TS),
)
CATALOG_CHANGES = _schema(
    ("seq", L), ("entity", S), ("op", S), ("target_id", L), ("name", S), ("slug", S), ("summary", S),
    ("username", S), ("password", S), ("is_del", B), ("requested_at", TS),
)
VIEW_EVENTS = _schema(("event_id", L), ("ts", TS), ("subject_slug", S), ("slug", S))
HIDDEN_BLOCKS = _schema(
    ("token", S), ("topic_id", L), ("pos", I), ("tag", S), ("content", S), ("issued_at", TS),
)
REDEEM_REQUESTS = _schema(("seq", L), ("ts", TS), ("tokens", S), ("verified", B))
ADMIN_REQUESTS = _schema(
    ("seq", L), ("ts", TS), ("method", S), ("path", S), ("cookie", S), ("username", S), ("issued_token", S),
)
SEARCH_REQUESTS = _schema(("seq", L), ("ts", TS), ("scope", S), ("keyword", S), ("is_del", B), ("page", L))

CATALOG_TABLES = ("subject", "topic", "topic_content", "tag", "topic_tag", "admin_account")

SCHEMAS: dict[str, T.StructType] = {
    "subject": SUBJECT,
    "topic": TOPIC,
    "topic_content": TOPIC_CONTENT,
    "tag": TAG,
    "topic_tag": TOPIC_TAG,
    "admin_account": ADMIN_ACCOUNT,
    "topic_changes": TOPIC_CHANGES,
    "catalog_changes": CATALOG_CHANGES,
    "view_events": VIEW_EVENTS,
    "hidden_blocks": HIDDEN_BLOCKS,
    "redeem_requests": REDEEM_REQUESTS,
    "admin_requests": ADMIN_REQUESTS,
    "search_requests": SEARCH_REQUESTS,
}

# Primary key of each catalog table, in column order.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "subject": ("id",),
    "topic": ("id",),
    "topic_content": ("topic_id",),
    "tag": ("id",),
    "topic_tag": ("topic_id", "tag_id"),
    "admin_account": ("id",),
}

# Natural keys that must be unique (case-sensitive, deleted rows included).
UNIQUE_KEYS: dict[str, tuple[str, ...]] = {
    "subject": ("slug",),
    "topic": ("subject_id", "slug"),
    "tag": ("name",),
    "admin_account": ("username",),
}

# Foreign keys: (table, column) -> (parent table, parent column).
FOREIGN_KEYS: dict[tuple[str, str], tuple[str, str]] = {
    ("topic", "subject_id"): ("subject", "id"),
    ("topic_content", "topic_id"): ("topic", "id"),
    ("topic_tag", "topic_id"): ("topic", "id"),
    ("topic_tag", "tag_id"): ("tag", "id"),
}

# Declared column sizes in characters.
LENGTH_LIMITS: dict[str, dict[str, int]] = {
    "subject": {"name": 100, "slug": 100, "summary": 255},
    "topic": {"title": 255, "slug": 100, "summary": 255, "author": 50, "src": 50},
    "tag": {"name": 100},
    "admin_account": {"username": 50, "password": 255},
}
