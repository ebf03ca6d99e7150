"""Exact per-group row numbers that never put a whole hot group into one task.

A plain ``row_number().over(partitionBy(g).orderBy(o))`` sorts each group in one task, so a
group holding a third of the rows becomes a third of the job. Here rows are first split into
ordered buckets (a bucket value must never decrease along the order); each ``(group, bucket)``
is numbered on its own, and a small table of bucket sizes, prefix-summed per group, supplies the
offset of every bucket. The result equals the plain row number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bucketed_row_number(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[Column],
    bucket: Column,
    out_col: str = "rn",
    total_col: str | None = None,
) -> DataFrame:
    """Add ``out_col``, the 1-based row number of each row within its group in ``order_cols``.

    With ``total_col``, also add the group's row count, taken from the same bucket sizes.
    """
    with_bucket = df.withColumn("_bucket", bucket)
    sizes = with_bucket.groupBy(*group_cols, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    spec = Window.partitionBy(*group_cols) if group_cols else Window
    before = spec.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    extra = [F.sum("_n").over(spec.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias(total_col)] if total_col else []
    offsets = sizes.select(*group_cols, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"), *extra)
    inner = Window.partitionBy(*group_cols, "_bucket").orderBy(*order_cols)
    numbered = with_bucket.withColumn("_inner_rn", F.row_number().over(inner))
    keys = [*group_cols, "_bucket"]
    return (
        numbered.join(offsets, keys, "inner")
        .withColumn(out_col, (F.col("_offset") + F.col("_inner_rn")).cast("long"))
        .drop("_bucket", "_inner_rn", "_offset")
    )


def dense_ids(df: DataFrame, order_cols: list[Column], bucket: Column, base: Column, out_col: str = "id") -> DataFrame:
    """Ids ``base + k`` for the k-th row in ``order_cols`` order; ``base`` is a scalar column."""
    numbered = bucketed_row_number(df, [], order_cols, bucket, out_col="_k")
    return numbered.withColumn(out_col, base + F.col("_k")).drop("_k")


def running_max_before(
    df: DataFrame, order_col: str, value: Column, bucket_width: int = 1 << 16, initial: Column | None = None
) -> DataFrame:
    """Add ``_prior``: the largest ``value`` among rows with a smaller ``order_col`` (and ``initial``).

    Computed per ``order_col`` bucket with a small prefix maximum over earlier buckets, so no
    single task has to scan the whole log in order. ``_prior`` is null when nothing precedes.
    """
    staged = df.withColumn("_v", value).withColumn("_b", F.floor(F.col(order_col) / bucket_width))
    bucket_max = staged.groupBy("_b").agg(F.max("_v").alias("_bmax"))
    earlier = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    starts = bucket_max.select("_b", F.max("_bmax").over(earlier).alias("_start"))
    inner = Window.partitionBy("_b").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    prior = F.greatest(F.col("_prev"), F.col("_start"))
    if initial is not None:
        prior = F.greatest(prior, initial)
    return (
        staged.withColumn("_prev", F.max("_v").over(inner))
        .join(starts, "_b", "inner")
        .withColumn("_prior", prior)
        .drop("_b", "_prev", "_start")
    )
