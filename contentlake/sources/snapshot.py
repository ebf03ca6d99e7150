"""Export the catalog to a fresh folder and restore it with the declared schemas.

Restored tables are compared with their sources as multisets: every distinct row is counted on
both sides, in one shuffle, and all counts must agree.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contentlake.sources.schemas import CATALOG_TABLES
from contentlake.sources.tables import Catalog, read_table


def compare_rows(source: DataFrame, restored: DataFrame, name: str) -> DataFrame:
    """One row: the table's name, the rows of both sides, and whether they hold the same multiset."""
    marked = source.withColumn("_side", F.lit(0)).unionByName(restored.withColumn("_side", F.lit(1)))
    counts = marked.groupBy(*source.columns).agg(
        F.count_if(F.col("_side") == 0).alias("_source"), F.count_if(F.col("_side") == 1).alias("_restored")
    )
    return counts.agg(
        F.coalesce(F.sum("_source"), F.lit(0)).alias("source_rows"),
        F.coalesce(F.sum("_restored"), F.lit(0)).alias("restored_rows"),
        F.coalesce(F.every(F.col("_source") == F.col("_restored")), F.lit(True)).alias("equal"),
    ).select(F.lit(name).alias("table_name"), "source_rows", "restored_rows", "equal")


def snapshot(cat: Catalog, folder: str) -> None:
    """Write every table as ``<folder>/<table>.parquet``; fails if the folder already holds one."""
    cat.write(folder)


def restore(spark: SparkSession, folder: str) -> Catalog:
    """Read a snapshot back with the declared schemas (no inference)."""
    return Catalog.load(spark, folder)


def snapshot_roundtrip(spark: SparkSession, cat: Catalog, folder: str) -> DataFrame:
    """Export, restore and compare: ``table_name, source_rows, restored_rows, equal``."""
    snapshot(cat, folder)
    return reduce(
        DataFrame.unionByName,
        [compare_rows(getattr(cat, name), read_table(spark, folder, name), name) for name in CATALOG_TABLES],
    )
