"""Redirects from article addresses that revisions left dead to where the articles are now."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contentlake.operators.views import _published_base
from contentlake.sources.tables import Catalog


def permalink_redirects(held: DataFrame, current: Catalog) -> DataFrame:
    """``old_subject_slug, old_slug, id, subject_slug, slug`` for every dead address with a published article.

    ``held`` tells which article took which address when: ``id, subject_id, slug, since``. Of several articles that
    held an address in turn, the last one counts. Since every redirect leads to the article's present address,
    which is in use, no redirect leads to another.
    """
    series = current.subject.select(F.col("id").alias("subject_id"), F.col("slug").alias("subject_slug"))
    in_use = current.topic.select("subject_id", "slug")
    last_holders = (
        held.join(in_use, ["subject_id", "slug"], "left_anti")
        .groupBy("subject_id", "slug").agg(F.max_by("id", F.struct("since", "id")).alias("id"))
        .join(series, "subject_id")
        .select(F.col("subject_slug").alias("old_subject_slug"), F.col("slug").alias("old_slug"), "id")
    )
    return last_holders.join(_published_base(current).select("id", "subject_slug", "slug"), "id").select(
        "old_subject_slug", "old_slug", "id", "subject_slug", "slug"
    )
