"""Change jobs: each applies a batch from the change logs, writes the resulting tables to a
fresh folder, and returns the per-request outcomes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contentlake.functions.text import tag_pieces
from contentlake.operators import articles, catalog_log, changes, constraints, pages, purge
from contentlake.operators import tag_merge as tag_merging
from contentlake.operators.batches import distinct_requests, next_ids
from contentlake.operators.content import render_corpus
from contentlake.session import fresh_dir, materialize
from contentlake.sources import backup, ingest, snapshot
from contentlake.sources.schemas import CATALOG_TABLES, SCHEMAS
from contentlake.sources.tables import Catalog, current_version, read_table, switch_readers, table_path


def _inputs(spark: SparkSession, tables_dir: str, log: str) -> tuple[Catalog, DataFrame]:
    return Catalog.load(spark, tables_dir), read_table(spark, tables_dir, log)


def _write_tables(spark: SparkSession, label: str, tables: dict[str, DataFrame]) -> str:
    """Write changed tables (names without a leading underscore) to a new folder."""
    folder = fresh_dir(spark, label)
    for name, df in tables.items():
        if not name.startswith("_"):
            df.write.mode("errorifexists").parquet(table_path(folder, name))
    return folder


def _apply(
    spark: SparkSession, tables_dir: str, store: str | None, label: str, work: Callable[[Catalog, DataFrame], changes.Change],
    log: str = "catalog_changes",
) -> DataFrame:
    """Apply a batch (or another table that the job needs) to the current catalog, write outcomes and changed tables, then switch readers to them.

    Readers of ``store`` (see :meth:`Catalog.load_current`) see all tables of a change at once. A job starts from
    the version that they see, and is refused if another job switches them meanwhile, so no change undoes
    another. A new store begins with the catalog in ``tables_dir``; without ``store``, each run has its own.
    """
    store = store or fresh_dir(spark, "catalog-store")
    version, locations = current_version(spark, store)
    locations = {name: tables_dir for name in (*CATALOG_TABLES, "hidden_blocks")} | locations
    change = work(Catalog.load_from(spark, locations), read_table(spark, locations.get(log, tables_dir), log))
    folder = _write_tables(spark, label, {**change.tables, "outcomes": change.outcomes})
    switch_readers(spark, store, version, locations | {name: folder for name in change.tables if name in SCHEMAS})
    return spark.read.parquet(table_path(folder, "outcomes"))


def assign_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids for tag create requests: the k-th smallest seq gets the largest tag id + k."""
    cat, log = _inputs(spark, tables_dir, "catalog_changes")
    creates = distinct_requests(log).where((F.col("entity") == "tag") & (F.col("op") == "create")).select("seq")
    return next_ids(creates, cat.tag, "int").select("seq", F.col("new_id").alias("id"))


def subject_create(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Create series from the back-office log; one outcome per request."""
    return _apply(spark, tables_dir, store, "subject_create", lambda cat, log: changes.subject_create(cat.subject, log))


def subject_update(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Update series from the back-office log, refusing slugs held by others."""
    return _apply(spark, tables_dir, store, "subject_update", lambda cat, log: changes.subject_update(cat.subject, log))


def tag_create(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Create tags from the back-office log; one outcome per request."""
    return _apply(spark, tables_dir, store, "tag_create", lambda cat, log: changes.tag_create(cat.tag, log))


def tag_rename(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Rename tags from the back-office log, refusing names held by others."""
    return _apply(spark, tables_dir, store, "tag_rename", lambda cat, log: changes.tag_rename(cat.tag, log))


def admin_create(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Create non-system accounts from the back-office log."""
    return _apply(spark, tables_dir, store, "admin_create", lambda cat, log: changes.admin_create(cat.admin_account, log))


def admin_update(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Replace password hashes from the back-office log."""
    return _apply(spark, tables_dir, store, "admin_update", lambda cat, log: changes.admin_update(cat.admin_account, log))


def soft_delete(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Delete or restore series and tags, without cascading to articles."""
    return _apply(spark, tables_dir, store, "soft_delete", lambda cat, log: changes.soft_delete(cat.subject, cat.tag, log))


def admin_soft_delete(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Delete or restore accounts, skipping system accounts."""
    return _apply(spark, tables_dir, store, "admin_soft_delete", lambda cat, log: changes.admin_soft_delete(cat.admin_account, log))


def topic_soft_delete(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Delete or restore articles together with all their links."""
    return _apply(spark, tables_dir, store, "topic_soft_delete", lambda cat, log: changes.topic_soft_delete(cat.topic, cat.topic_tag, log))


def apply_catalog_changes(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Apply the whole back-office log; one outcome per request."""
    return _apply(spark, tables_dir, store, "apply_catalog_changes", catalog_log.apply_catalog_changes)


def content_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The new article-body table after the latest update requests, written to a fresh folder."""
    cat, log = _inputs(spark, tables_dir, "topic_changes")
    new_content = changes.content_upsert(cat.topic_content, cat.topic, log, lambda b: render_corpus(b))
    folder = _write_tables(spark, "content_upsert", {"topic_content": new_content})
    return read_table(spark, folder, "topic_content")


def tag_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag ids for every typed tag name; new names are created and the tag table written."""
    cat, log = _inputs(spark, tables_dir, "topic_changes")
    ids, new_tag = articles.tag_upsert(cat.tag, tag_pieces(distinct_requests(log)))
    folder = _write_tables(spark, "tag_upsert", {"tag": new_tag, "tag_ids": ids})
    return spark.read.parquet(table_path(folder, "tag_ids"))


def topic_tag_link(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The link table with links named in update requests added."""
    cat, log = _inputs(spark, tables_dir, "topic_changes")
    return articles.topic_tag_link(cat, log)


def topic_tag_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The link table with each updated article's links replaced."""
    cat, log = _inputs(spark, tables_dir, "topic_changes")
    change = articles.topic_tag_replace(cat, log)
    folder = _write_tables(spark, "topic_tag_replace", change.tables)
    return read_table(spark, folder, "topic_tag")


def publish_topics(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Apply the article create requests; one outcome per request."""
    return _apply(spark, tables_dir, store, "publish_topics", articles.publish_topics, "topic_changes")


def revise_topics(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Apply the article update requests; one outcome per request."""
    return _apply(spark, tables_dir, store, "revise_topics", articles.revise_topics, "topic_changes")


def tag_merge(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Merge live tags that differ only in letter case or outer white space; one row per merged tag."""
    return _apply(spark, tables_dir, store, "tag_merge", lambda cat, log: tag_merging.tag_merge(cat.tag, cat.topic_tag))


def catalog_purge(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Remove soft-deleted rows for good, with all that hangs on them; one row per removed row."""
    return _apply(spark, tables_dir, store, "catalog_purge", purge.catalog_purge, "hidden_blocks")


def change_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode article requests; accepted and rejected ones are also written apart."""
    log = read_table(spark, tables_dir, "topic_changes")
    ingest.write_ingest(log, fresh_dir(spark, "change_ingest"))
    return ingest.change_ingest(log)


def quarantine_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check both change logs; clean and quarantined requests are also written apart."""
    topic_log = read_table(spark, tables_dir, "topic_changes")
    catalog_log_df = read_table(spark, tables_dir, "catalog_changes")
    ingest.write_quarantine(topic_log, catalog_log_df, fresh_dir(spark, "quarantine"))
    report, _, _ = ingest.quarantine_changes(topic_log, catalog_log_df)
    return report


def constraint_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every violation of the catalog's keys, references, not-null rules and lengths."""
    return constraints.constraint_report(Catalog.load(spark, tables_dir))


def snapshot_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the catalog to a fresh folder, restore it and compare."""
    return snapshot.snapshot_roundtrip(spark, Catalog.load(spark, tables_dir), fresh_dir(spark, "snapshot"))


def incremental_backup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save what the back-office log changes in the catalog, and restore the catalog from that; counts per table."""
    cat, log = _inputs(spark, tables_dir, "catalog_changes")
    folder = _write_tables(spark, "changed-catalog", catalog_log.apply_catalog_changes(cat, log).tables)
    current = Catalog.load_from(spark, {name: folder for name in CATALOG_TABLES})
    return backup.incremental_backup(spark, tables_dir, current, fresh_dir(spark, "incremental-backup"))


def refresh_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply both change logs and build the public pages that they alter; one row per new, changed or gone page.

    The pages' documents are written to a fresh folder, and nothing is written for pages that stay as they are.
    """
    store = fresh_dir(spark, "catalog-store")
    apply_catalog_changes(spark, tables_dir, store)
    publish_topics(spark, tables_dir, store)
    rewritten = revise_topics(spark, tables_dir, store).where("status = 'ok'").select("id")
    found = materialize(pages.altered_pages(Catalog.load(spark, tables_dir), Catalog.load_current(spark, store), rewritten), "altered-pages")
    documents = found.where("change <> 'gone'").select(*pages.KEY, "content")
    documents.write.mode("errorifexists").partitionBy("kind").parquet(fresh_dir(spark, "pages"))
    return found.drop("content")
