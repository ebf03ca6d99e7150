"""Content jobs: block extraction, sampling, masking, restoring and rendering."""

from __future__ import annotations

import secrets
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contentlake.operators import content
from contentlake.operators.changes import latest_bodies
from contentlake.session import fresh_dir
from contentlake.sources.tables import read_table

DEFAULT_SEED = "0"
SECRET_SETTING = "spark.contentlake.mask.secret"
DEFAULT_ISSUED_AT = datetime(2026, 2, 1, tzinfo=timezone.utc)


def extract_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every paragraph and preformatted block of every stored page, in order."""
    return content.extract_blocks(read_table(spark, tables_dir, "topic_content"))


def sample_blocks(spark: SparkSession, tables_dir: str, seed: str = DEFAULT_SEED) -> DataFrame:
    """The blocks each page hides, chosen reproducibly from a seed."""
    return content.sample_blocks(read_table(spark, tables_dir, "topic_content"), seed)


def _mask_and_store(spark: SparkSession, tables_dir: str, seed: str, secret: str | None, issued_at: datetime, template: str):
    secret = secret or spark.conf.get(SECRET_SETTING, None) or secrets.token_hex(32)
    pages = read_table(spark, tables_dir, "topic_content").select("topic_id", "html")
    masked, hidden = content.mask_corpus(pages, seed, secret, F.lit(issued_at), template)
    out = fresh_dir(spark, "masked")
    content.write_masked(masked, hidden, out)
    return spark.read.parquet(f"{out}/masked_html.parquet"), spark.read.parquet(f"{out}/hidden_blocks.parquet")


def mask_corpus(
    spark: SparkSession,
    tables_dir: str,
    seed: str = DEFAULT_SEED,
    secret: str | None = None,
    issued_at: datetime = DEFAULT_ISSUED_AT,
    template: str = content.DEFAULT_TEMPLATE,
) -> DataFrame:
    """Mask every page, store masked pages and hidden blocks, and return the stored blocks.

    Without a ``secret``, the session's ``spark.contentlake.mask.secret`` is used, and a random one
    where that is unset, so tokens can't be guessed.
    """
    _, hidden = _mask_and_store(spark, tables_dir, seed, secret, issued_at, template)
    return hidden.select("topic_id", "pos", "tag", "content", "size", "token", "issued_at")


def restore_blocks(
    spark: SparkSession,
    tables_dir: str,
    seed: str = DEFAULT_SEED,
    secret: str | None = None,
    template: str = content.DEFAULT_TEMPLATE,
) -> DataFrame:
    """Mask the corpus, then restore it from the stored blocks: the original pages come back."""
    masked, hidden = _mask_and_store(spark, tables_dir, seed, secret, DEFAULT_ISSUED_AT, template)
    return content.restore_blocks(masked, hidden, template)


def render_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bodies after the latest update requests, rendered only where the Markdown changed."""
    stored = read_table(spark, tables_dir, "topic_content")
    topics = read_table(spark, tables_dir, "topic")
    updates = latest_bodies(read_table(spark, tables_dir, "topic_changes"), topics)
    bodies = stored.select("topic_id", "md").join(updates, "topic_id", "left_anti").unionByName(updates)
    return content.render_corpus(bodies, stored)
