"""Incremental backups: the rows that changed since a full snapshot, and the catalog restored from both.

Tables are compared by primary key in one join each. Only added, changed and removed rows are written, so a
backup is as large as the changes, not as the catalog. Values compare exactly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from contentlake.sources.schemas import CATALOG_TABLES, PRIMARY_KEYS, SCHEMAS
from contentlake.sources.snapshot import compare_rows
from contentlake.sources.tables import Catalog, read_table, table_path


def changed_rows(old: DataFrame, new: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """The rows of ``new`` that are ``added`` or ``changed``, and those of ``old`` that are ``removed``, with that ``change``."""
    before = old.select(*keys, F.struct(*new.columns).alias("_old"))
    after = new.select(*keys, F.struct(*new.columns).alias("_new"))
    change = (
        F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed")
        .when(~F.col("_old").eqNullSafe(F.col("_new")), "changed")
    )
    both = before.join(after, list(keys), "full").withColumn("change", change).where(F.col("change").isNotNull())
    return both.select("change", F.coalesce("_new", "_old").alias("_row")).select("change", "_row.*")


def save_changes(snapshot: Catalog, current: Catalog, folder: str) -> None:
    """Write what changed in every table to a new folder, a subfolder for each kind of change."""
    for name, df in current.tables().items():
        changes = changed_rows(getattr(snapshot, name), df, PRIMARY_KEYS[name])
        changes.write.mode("errorifexists").partitionBy("change").parquet(table_path(folder, name))


def read_changes(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The saved changes of one table, with the column ``change``."""
    schema = StructType([*SCHEMAS[name].fields, StructField("change", StringType())])
    return spark.read.schema(schema).parquet(table_path(folder, name))


def restore(spark: SparkSession, snapshot_dir: str, changes_dir: str) -> Catalog:
    """The catalog as it was when the changes were saved."""

    def table(name: str) -> DataFrame:
        changes, keys = read_changes(spark, changes_dir, name), list(PRIMARY_KEYS[name])
        kept = read_table(spark, snapshot_dir, name).join(changes.select(*keys), keys, "left_anti")
        return kept.select(*SCHEMAS[name].names).unionByName(changes.where(F.col("change") != "removed").drop("change"))

    return Catalog(**{name: table(name) for name in CATALOG_TABLES})


def incremental_backup(spark: SparkSession, snapshot_dir: str, current: Catalog, folder: str) -> DataFrame:
    """Save the changes to ``folder``, restore the catalog from them, and compare it with ``current``.

    One row per table: ``table_name, added, changed, removed, unchanged, equal``.
    """
    save_changes(Catalog.load(spark, snapshot_dir), current, folder)
    restored = restore(spark, snapshot_dir, folder)
    reports = []
    for name, df in current.tables().items():
        kinds = ("added", "changed", "removed")
        counts = read_changes(spark, folder, name).agg(*[F.count_if(F.col("change") == kind).alias(kind) for kind in kinds])
        compared = compare_rows(df, getattr(restored, name), name)
        reports.append(counts.crossJoin(compared).select(
            "table_name", *kinds, (F.col("source_rows") - F.col("added") - F.col("changed")).alias("unchanged"), "equal"
        ))
    return reduce(DataFrame.unionByName, reports)
