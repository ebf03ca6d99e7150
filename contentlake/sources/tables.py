"""Reading tables of a folder with their declared schemas, and the catalog bundle."""

from __future__ import annotations

import json
from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession

from contentlake.session import exists, list_names, read_text, write_text
from contentlake.sources.schemas import CATALOG_TABLES, SCHEMAS


def table_path(folder: str, name: str) -> str:
    """A table is one Parquet dataset named ``<name>.parquet`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table with its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


@dataclass(frozen=True)
class Catalog:
    """The six catalog tables. Immutable: changes return a new ``Catalog``."""

    subject: DataFrame
    topic: DataFrame
    topic_content: DataFrame
    tag: DataFrame
    topic_tag: DataFrame
    admin_account: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Catalog":
        return cls(**{name: read_table(spark, folder, name) for name in CATALOG_TABLES})

    @classmethod
    def load_from(cls, spark: SparkSession, locations: dict[str, str]) -> "Catalog":
        """The catalog whose tables lie in the given folders, one per table."""
        return cls(**{name: read_table(spark, locations[name], name) for name in CATALOG_TABLES})

    @classmethod
    def load_current(cls, spark: SparkSession, store: str) -> "Catalog":
        """The catalog that readers of ``store`` are switched to."""
        return cls.load_from(spark, current_version(spark, store)[1])

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}

    def with_tables(self, **changed: DataFrame) -> "Catalog":
        return replace(self, **changed)

    def write(self, folder: str) -> None:
        """Write every table as ``<folder>/<name>.parquet``; the folder must be new."""
        for name, df in self.tables().items():
            df.write.mode("errorifexists").parquet(table_path(folder, name))


POINTERS = "_pointers"


class StaleCatalog(RuntimeError):
    """Readers were switched while a job ran, so its result would undo the other change."""


def current_version(spark: SparkSession, store: str) -> tuple[int, dict[str, str]]:
    """The number of a catalog store's current version, and the folder of each table in it.

    Before the first switch this is version 0, without tables.
    """
    names = sorted(list_names(spark, f"{store.rstrip('/')}/{POINTERS}"))
    if not names:
        return 0, {}
    return int(names[-1]), json.loads(read_text(spark, f"{store.rstrip('/')}/{POINTERS}/{names[-1]}"))


def switch_readers(spark: SparkSession, store: str, version: int, locations: dict[str, str]) -> None:
    """Add the version that follows ``version``; its tables must have been written completely before.

    A version is a small file that is created once and never rewritten. If another job has added that
    version already, this one is refused: it started from tables that are no longer current.
    """
    pointer = f"{store.rstrip('/')}/{POINTERS}/{version + 1:010d}"
    if exists(spark, pointer):
        raise StaleCatalog(f"{store} has a version {version + 1} already")
    write_text(spark, pointer, json.dumps(locations))
