"""Integrity report: every violation of the catalog's declared keys, references and limits.

Report only; no table is changed. Not-null and length rules are checked in one scan per table,
each key rule with one windowed count on its key, each reference with one anti-join; all are
combined with ``unionByName`` into ``table_name, rule, column_name, row_key``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contentlake.functions.text import within_limit
from contentlake.sources.schemas import FOREIGN_KEYS, LENGTH_LIMITS, PRIMARY_KEYS, UNIQUE_KEYS
from contentlake.sources.tables import Catalog


def _violations(rows: DataFrame, table: str, rule: str, column: str) -> DataFrame:
    key = PRIMARY_KEYS[table][0]
    return rows.select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.lit(column).alias("column_name"),
        F.col(key).cast("string").alias("row_key"),
    )


def _row_rules(df: DataFrame, table: str) -> DataFrame:
    """Not-null and length violations of every row, found in one scan of the table."""
    key = PRIMARY_KEYS[table][0]
    checks = [F.when(F.col(c).isNull(), F.struct(F.lit("not_null").alias("rule"), F.lit(c).alias("column_name"))) for c in df.columns]
    checks += [
        F.when(~within_limit(F.col(c), n), F.struct(F.lit("length").alias("rule"), F.lit(c).alias("column_name")))
        for c, n in LENGTH_LIMITS.get(table, {}).items()
    ]
    found = F.filter(F.array(*checks), lambda v: v.isNotNull())
    return df.select(F.col(key).cast("string").alias("row_key"), F.explode(found).alias("_v")).select(
        F.lit(table).alias("table_name"), F.col("_v.rule").alias("rule"), F.col("_v.column_name").alias("column_name"), "row_key"
    )


def _duplicates(df: DataFrame, table: str, cols: tuple[str, ...], rule: str) -> DataFrame:
    """Rows whose (non-null) key is shared with another row: one shuffle on the key."""
    key = PRIMARY_KEYS[table][0]
    present = df.select(*set(cols) | {key}).where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
    counted = present.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*cols)))
    return _violations(counted.where(F.col("_n") > 1), table, rule, ",".join(cols))


def constraint_report(cat: Catalog) -> DataFrame:
    tables = cat.tables()
    parts: list[DataFrame] = []
    for table, df in tables.items():
        parts.append(_duplicates(df, table, PRIMARY_KEYS[table], "pk"))
        if table in UNIQUE_KEYS:
            parts.append(_duplicates(df, table, UNIQUE_KEYS[table], "unique"))
        parts.append(_row_rules(df, table))
    for (table, column), (parent, parent_col) in FOREIGN_KEYS.items():
        key = PRIMARY_KEYS[table][0]
        child = tables[table].select(*{column, key}).where(F.col(column).isNotNull())
        parents = tables[parent].select(F.col(parent_col).alias(column))
        parts.append(_violations(child.join(parents, column, "left_anti"), table, "fk", column))
    return reduce(DataFrame.unionByName, parts)
