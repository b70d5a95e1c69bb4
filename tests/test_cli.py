"""The command line on small tables, within the session of the tests."""

from __future__ import annotations

import pytest

from compare import data_dir
from pulsewire import cli
from pulsewire.catalog import read_table
from pulsewire.plans import accounts, orders, posts
from pulsewire.plans.streams import current_totals, scored_table
from pulsewire.sinks.days import read_days, store_by_day
from pulsewire.streaming.jobs import start_landing
from pulsewire.sources.topics import Topic

BASE = data_dir("sf0.001")
LEXICON = f"{BASE}/lexicon.parquet"


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr("pulsewire.session.build_session", lambda **_: spark)
    monkeypatch.setattr(type(spark), "stop", lambda self: None)
    return lambda *words: cli.main([str(w) for w in words])


def same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_streams_take_what_is_there_and_end(spark, run, tmp_path):
    for topic in ("post_topic", "order_topic"):
        read_table(spark, BASE, topic).repartition(2).write.parquet(f"{tmp_path}/{topic}")
    run("sentiment-stream", "posts", tmp_path / "scored", tmp_path / "cp1", "--folder", tmp_path / "post_topic", "--from", "earliest", "--once", "--lexicon", LEXICON)
    want = posts.scored_messages(spark, BASE).selectExpr("tweet_created", "text", "cast(polarity as float) as polarity")
    assert same(scored_table(spark, f"{tmp_path}/scored"), want)
    for _ in range(2):  # the second run finds nothing new
        run("invoice-stream", "orders", tmp_path / "totals", tmp_path / "cp2", "--folder", tmp_path / "order_topic", "--from", "earliest", "--once")
        assert same(current_totals(spark, f"{tmp_path}/totals"), orders.invoice_totals(spark, BASE))


def test_accounts_are_loaded_and_days_scored_anew(spark, run, tmp_path):
    table = read_table(spark, BASE, "accounts")
    table.write.options(header="true", ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false").csv(f"{tmp_path}/csv")
    run("load-accounts", tmp_path / "csv", tmp_path / "loaded")
    assert spark.read.parquet(f"{tmp_path}/loaded/accounts").count() == table.count()
    assert spark.read.parquet(f"{tmp_path}/loaded/segment_kpis").count() == accounts.segment_kpi_report(spark, BASE).count()

    scored = posts.scored_messages(spark, BASE).selectExpr("tweet_created", "text", "cast(polarity as float) as polarity")
    store_by_day(scored.selectExpr("tweet_created", "text", "cast(null as float) as polarity"), f"{tmp_path}/days")
    run("rescore-days", tmp_path / "days", "2026-01-01", "2026-12-31", tmp_path / "staging", "--lexicon", LEXICON)
    assert same(read_days(spark, f"{tmp_path}/days").drop("day").where("tweet_created >= '2026-01-01'"), scored.where("tweet_created >= '2026-01-01'"))


def test_landing_from_the_latest_offsets_leaves_out_what_was_there(spark, tmp_path):
    topic = read_table(spark, BASE, "post_topic")
    source = Topic("posts", folder=f"{tmp_path}/in")
    for part in range(3):
        topic.where(f"offset % 3 = {part}").write.mode("append").parquet(f"{tmp_path}/in")
        start_landing(spark, [source], f"{tmp_path}/landed", f"{tmp_path}/cp", available_now=True).awaitTermination()
    assert same(spark.read.parquet(f"{tmp_path}/landed").select("partition", "offset"), topic.where("offset % 3 > 0").select("partition", "offset"))
    with pytest.raises(ValueError, match="latest"):
        start_landing(spark, [source, Topic("orders", folder=f"{tmp_path}/in", starting_offsets="earliest")], f"{tmp_path}/x", f"{tmp_path}/cpx")
