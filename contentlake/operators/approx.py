"""Bounded-memory summaries of the view log: heavy hitters and per-series quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contentlake.operators.events import counted_views, views_per_article
from contentlake.operators.views import published_ids
from contentlake.sources.tables import Catalog


def hot_topics_approx(cat: Catalog, view_events: DataFrame, counters: int = 10_000, share: float = 0.0075) -> DataFrame:
    """Articles with more than ``share`` of all counted views, with estimated counts.

    A sketch of ``counters`` counters per partition sees every counted view once. Its error is at
    most ``3.5 / counters`` of all views, so with the defaults every article over 1% of views is
    reported, none at or under 0.5%, and each estimate is within 0.05% of the total.
    """
    views = counted_views(cat, view_events).select("id")
    listed = min(counters, int(2 / share))
    sketch = views.agg(F.expr(f"approx_top_k(id, {listed}, {counters})").alias("_top"), F.count(F.lit(1)).alias("_total"))
    return (
        sketch.select(F.explode("_top").alias("_t"), "_total")
        .where(F.col("_t.count") > F.col("_total") * F.lit(share))
        .select(F.col("_t.item").alias("id"), F.col("_t.count").alias("views_est"))
    )


def view_quantiles_approx(cat: Catalog, view_events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per live series: article count and approximate median / 90th percentile of views per article.

    Articles never viewed count as 0. ``percentile_approx`` keeps a bounded quantile summary per
    group (rank error ``1 / accuracy``), merged across partitions.
    """
    views = views_per_article(cat, view_events)
    per_article = published_ids(cat).select("id", "subject_id").join(views, "id", "left").select(
        "subject_id", F.coalesce("views", F.lit(0)).cast("long").alias("views")
    )
    return per_article.groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("articles"),
        F.percentile_approx("views", [0.5, 0.9], accuracy).alias("_q"),
    ).select("subject_id", "articles", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
