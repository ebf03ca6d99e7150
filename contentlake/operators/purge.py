"""Remove soft-deleted rows for good, with all that hangs on them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contentlake.operators.changes import Change
from contentlake.sources.schemas import PRIMARY_KEYS
from contentlake.sources.tables import Catalog


def _marked(table: DataFrame, ids: DataFrame, key: str, mark: str) -> DataFrame:
    """``table`` with a boolean ``mark``: whether ``ids`` (distinct) holds the row's ``key``."""
    listed = ids.select(F.col("id").alias(key), F.lit(True).alias(mark))
    return table.join(listed, key, "left").withColumn(mark, F.col(mark).isNotNull())


def catalog_purge(cat: Catalog, hidden_blocks: DataFrame) -> Change:
    """One outcome per removed row, ``table_name, row_key``, and the seven tables without these rows.

    Deleted articles go with their bodies, links and hidden blocks, deleted tags with their links, and
    deleted links as well. System accounts stay. A deleted series stays while articles name it, since restoring
    it brings them back.
    """
    gone_topics = cat.topic.where("is_del").select("id").distinct()
    gone_tags = cat.tag.where("is_del").select("id").distinct()
    filed_under = cat.topic.where("not is_del").select(F.col("subject_id").alias("id")).distinct()
    links = _marked(_marked(cat.topic_tag, gone_topics, "topic_id", "_no_topic"), gone_tags, "tag_id", "_no_tag")
    marked = {
        "topic": cat.topic.withColumn("_gone", F.col("is_del")),
        "topic_content": _marked(cat.topic_content, gone_topics, "topic_id", "_gone"),
        "hidden_blocks": _marked(hidden_blocks, gone_topics, "topic_id", "_gone"),
        "topic_tag": links.withColumn("_gone", F.col("is_del") | F.col("_no_topic") | F.col("_no_tag")),
        "tag": cat.tag.withColumn("_gone", F.col("is_del")),
        "admin_account": cat.admin_account.withColumn("_gone", F.col("is_del") & ~F.col("is_sys")),
        "subject": _marked(cat.subject, filed_under, "id", "_used").withColumn("_gone", F.col("is_del") & ~F.col("_used")),
    }
    columns = {name: df.columns for name, df in (cat.tables() | {"hidden_blocks": hidden_blocks}).items()}
    keys = PRIMARY_KEYS | {"hidden_blocks": ("token",)}
    removed = [
        df.where("_gone").select(F.lit(name).alias("table_name"), F.concat_ws(",", *[F.col(k).cast("string") for k in keys[name]]).alias("row_key"))
        for name, df in marked.items()
    ]
    tables = {name: df.where("not _gone").select(*columns[name]) for name, df in marked.items()}
    return Change(reduce(DataFrame.unionByName, removed), tables)
