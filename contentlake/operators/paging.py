"""Paging: one zero-based page of an ordered result, with the result's totals.

A page holds ``PAGE_SIZE`` rows; page ``p`` holds positions ``p*size+1 .. p*size+size``.
Totals come from one count over the whole result, attached as a scalar subquery, so they are
available even when the page itself is empty (:attr:`Page.totals`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contentlake import PAGE_SIZE
from contentlake.functions.ranking import bucketed_row_number


@dataclass(frozen=True)
class Page:
    """``rows``: the page with ``pos``, ``total_records``, ``total_pages``; ``totals``: one row."""

    rows: DataFrame
    totals: DataFrame


def page_totals(df: DataFrame, size: int = PAGE_SIZE) -> DataFrame:
    """One row: ``total_records`` and ``total_pages = ceil(total_records / size)`` (0 for no rows)."""
    n = F.count(F.lit(1))
    return df.agg(n.alias("total_records")).select(
        "total_records", ((F.col("total_records") + (size - 1)) / size).cast("long").alias("total_pages")
    )


def paginate(df: DataFrame, order: list[Column], page: int = 0, size: int = PAGE_SIZE) -> Page:
    """Cut page ``page`` of ``df`` in ``order`` (which must be a total order)."""
    if page < 0:
        raise ValueError("page must be >= 0")
    totals = page_totals(df, size)
    # A top-k of offset + size rows per task, then one small merge.
    cut = df.orderBy(*order).offset(page * size).limit(size)
    numbered = cut.withColumn("pos", F.row_number().over(Window.orderBy(*order)).cast("int"))
    rows = numbered.withColumn("total_records", totals.select("total_records").scalar()).withColumn(
        "total_pages", totals.select("total_pages").scalar()
    )
    return Page(rows=rows, totals=totals)


def page_positions(
    df: DataFrame, group_cols: list[str], order_col: str = "id", size: int = PAGE_SIZE, bucket_width: int = 4096
) -> DataFrame:
    """Every row's page within its group's listing, for all groups at once.

    Adds ``page`` (0-based), ``pos`` (1..size), ``total_records`` and ``total_pages`` per group.
    Row numbers come from :func:`bucketed_row_number`, so one very large group is numbered by
    many tasks.
    """
    numbered = bucketed_row_number(
        df, group_cols, [F.col(order_col)], F.floor(F.col(order_col) / bucket_width), out_col="_rn",
        total_col="total_records",
    )
    return (
        numbered.withColumn("total_records", F.col("total_records").cast("long"))
        .withColumn("page", ((F.col("_rn") - 1) / size).cast("int"))
        .withColumn("pos", (((F.col("_rn") - 1) % size) + 1).cast("int"))
        .withColumn("total_pages", ((F.col("total_records") + (size - 1)) / size).cast("long"))
        .drop("_rn")
    )
