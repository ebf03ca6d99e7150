"""Small hand-built tables for rule tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from contentlake.sources.schemas import SCHEMAS
from contentlake.sources.tables import Catalog

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 1, 10, 12, 0, 0, tzinfo=UTC)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def table(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, SCHEMAS[name])


def catalog(
    spark: SparkSession,
    subject=(),
    topic=(),
    topic_content=(),
    tag=(),
    topic_tag=(),
    admin_account=(),
) -> Catalog:
    return Catalog(
        subject=table(spark, "subject", list(subject)),
        topic=table(spark, "topic", list(topic)),
        topic_content=table(spark, "topic_content", list(topic_content)),
        tag=table(spark, "tag", list(tag)),
        topic_tag=table(spark, "topic_tag", list(topic_tag)),
        admin_account=table(spark, "admin_account", list(admin_account)),
    )


def topic_row(id, subject_id=1, slug=None, title=None, hit=0, dateline=0, is_del=False):
    return (id, title or f"title {id}", subject_id, slug or f"t-{id}", f"summary {id}", "author", "src", hit, dateline, is_del)
