"""Physical plans: listings never read article bodies; read jobs stay in the JVM."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from contentlake.operators import events, listings, views
from contentlake.sources.tables import Catalog, read_table
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def cat(spark):
    return Catalog.load(spark, data_dir("sf0.01"))


@pytest.mark.parametrize(
    "build",
    [
        lambda c: views.published_topics(c),
        lambda c: listings.published_listing(c),
        lambda c: listings.page_manifest(c),
        lambda c: listings.filtered_count(c),
        lambda c: listings.permalinks(c),
    ],
)
def test_listings_never_read_bodies(cat, build):
    plan = _plan(build(cat))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan) + re.findall(r"struct<([^>]*)>", plan)
    assert schemas
    assert not any(re.search(r"\b(md|html):string", s) for s in schemas)


def test_filters_reach_the_scan(cat):
    plan = _plan(views.published_topics(cat))
    assert "PushedFilters: [IsNotNull(is_del), Not(EqualTo(is_del,true))" in plan


def test_read_jobs_run_without_python(spark, cat):
    ve = read_table(spark, data_dir("sf0.01"), "view_events")
    for df in (
        views.topic_detail(cat),
        listings.page_manifest(cat),
        events.hit_display(cat, ve),
        events.late_view_report(ve),
        events.trending_topics(cat, ve).where(F.col("rank") <= 3),
    ):
        plan = _plan(df)
        assert not any(node in plan for node in PYTHON_NODES)


def test_top_k_per_group_is_limited_before_the_shuffle(spark, cat):
    ve = read_table(spark, data_dir("sf0.01"), "view_events")
    assert "WindowGroupLimit" in _plan(events.trending_topics(cat, ve))
