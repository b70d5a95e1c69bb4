"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import pytest

from compare import data_dir
from pulsewire.plans import accounts, orders, posts


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.001")


def test_scoring_uses_one_arrow_batch_udf_and_no_row_udf(spark, base):
    for df in (posts.post_polarity(spark, base), posts.top_negative_posts(spark, base),
               posts.polarity_percentiles_approx(spark, base)):
        p = plan(df)
        assert "BatchEvalPython" not in p
        assert p.count("ArrowEvalPython") == 1


def test_timelines_are_take_ordered(spark, base):
    assert "TakeOrderedAndProject" in plan(posts.polarity_timeline(spark, base))
    assert "TakeOrderedAndProject" in plan(posts.latest_scored_posts(spark, base))


def test_per_group_top_k_limits_before_the_shuffle(spark, base):
    p = plan(posts.top_negative_posts(spark, base))
    assert p.count("WindowGroupLimit") == 2


def test_order_payload_is_parsed_once(spark, base):
    p = plan(orders.invoice_totals(spark, base))
    assert p.count("from_json") == 1


def test_scans_read_only_needed_columns_and_push_filters(spark, base):
    assert "ReadSchema: struct<value:binary>" in plan(orders.invoice_totals(spark, base))
    rows = plan(accounts.segment_rows(spark, base))
    assert "EqualTo(job,management)" in rows


def test_aggregates_are_partial_before_their_shuffle(spark, base):
    p = plan(orders.product_revenue_top(spark, base))
    assert "partial_sum" in p


def test_timelines_score_only_the_posts_they_show(spark, base):
    p = plan(posts.polarity_timeline(spark, base))
    assert p.index("ArrowEvalPython") < p.rindex("TakeOrderedAndProject")
