"""Jobs without one fixed answer, checked against brute force, bounds, round trips or accuracy."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from pulsewire.catalog import read_table
from pulsewire.operators.itemsets import closed_frequent_sets
from pulsewire.plans import accounts, classifier, orders, posts, streams

MEDIUM = "sf0.01"


def _close(est: int, truth: int) -> bool:
    return abs(est - truth) <= (2 if truth < 40 else 0.05 * truth)


def test_distinct_posters_within_bound(spark):
    base = data_dir(MEDIUM)
    got = {r.airline: (r.rows, r.posters) for r in posts.distinct_posters_approx(spark, base).collect()}
    truth = read_table(spark, base, "post_archive").groupBy("airline").agg(
        F.count("*").alias("rows"), F.count_distinct("name").alias("n")).collect()
    assert len(got) == len(truth)
    for r in truth:
        rows, est = got[r.airline]
        assert rows == r.rows and _close(est, r.n)


def test_distinct_customers_within_bound(spark):
    base = data_dir(MEDIUM)
    est = orders.distinct_customers_approx(spark, base)
    lines = orders._cleansed(spark, base).where(F.col("InvoiceDate").isNotNull())
    truth = lines.groupBy("Country", F.trunc(F.to_date("InvoiceDate"), "month").alias("month")).agg(
        F.count("*").alias("lines_t"), F.count_distinct("CustomerID").alias("n"))
    j = est.join(truth, [est.Country.eqNullSafe(truth.Country), est.month == truth.month], "full").collect()
    assert all(r.lines == r.lines_t and _close(r.customers, r.n) for r in j)
    assert est.count() == truth.count()


def _rank_ok(values: list, q: float, v) -> bool:
    n = len(values)
    s = sorted(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, x in enumerate(s) if x == v]
    return bool(ranks) and min(abs(target - ranks[0]), abs(target - ranks[-1]),
                               0 if ranks[0] <= target <= ranks[-1] else n) <= 0.01 * n


def test_balance_quantiles_within_rank_bound(spark):
    base = data_dir(MEDIUM)
    got = accounts.balance_quantiles_approx(spark, base).collect()
    groups: dict = {}
    for r in read_table(spark, base, "accounts").select("job", "balance").collect():
        groups.setdefault(r.job, []).append(r.balance)
    assert len(got) == len(groups)
    for r in got:
        vals = groups[r.job]
        assert r.accounts == len(vals)
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.9, r.p90)):
            assert _rank_ok(vals, q, v), (r.job, q, v)


def test_polarity_percentiles_within_rank_bound(spark):
    base = data_dir(MEDIUM)
    got = posts.polarity_percentiles_approx(spark, base).collect()
    groups: dict = {}
    for r in posts.post_polarity(spark, base).join(
            read_table(spark, base, "post_archive").select("tweet_id", "text", "airline").distinct(),
            ["tweet_id", "text"]).where(F.col("polarity").isNotNull()).collect():
        groups.setdefault(r.airline, []).append(r.polarity)
    for r in got:
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            assert _rank_ok(groups[r.airline], q, v)


def test_heavy_hitters_meet_the_bounds(spark):
    base = data_dir(MEDIUM)
    exact = {r.word: r["count"] for r in posts.word_count_clean(spark, base).collect()}
    n = sum(exact.values())
    got = {r.word: r["count"] for r in posts.heavy_hitter_words_approx(spark, base).collect()}
    assert {w for w, c in exact.items() if c >= 0.001 * n} <= set(got)
    assert all(exact[w] >= 0.0005 * n and abs(c - exact[w]) <= 0.0005 * n for w, c in got.items())


def test_archive_dedup_keeps_highest_retweet_count(spark):
    base = data_dir("odd")
    got = posts.archive_dedup(spark, base).collect()
    rows = read_table(spark, base, "post_archive").collect()
    best: dict = {}
    for r in rows:
        rc = r.retweet_count
        key = (True, int(rc)) if rc is not None and rc.lstrip("+-").isdigit() else (False, 0)
        best[r.tweet_id] = max(best.get(r.tweet_id, key), key)
    assert len(got) == len(best) == len({r.tweet_id for r in got})
    for r in got:
        rc = r.retweet_count
        key = (True, int(rc)) if rc is not None and rc.lstrip("+-").isdigit() else (False, 0)
        assert key == best[r.tweet_id]
        assert r.asDict() in [x.asDict() for x in rows if x.tweet_id == r.tweet_id]


def test_frequent_itemsets_match_brute_force(spark):
    base = data_dir(MEDIUM)
    got = {tuple(r["items"]): r.freq for r in orders.frequent_itemsets(spark, base).collect()}
    baskets: dict = {}
    for r in orders.sale_baskets(spark, base).collect():
        baskets.setdefault(r.Invoice, set()).add(r.StockCode)
    n = len(baskets)
    need = math.ceil(0.02 * n - 1e-9)
    frequent: dict = {}
    level = Counter(frozenset([i]) for b in baskets.values() for i in b)
    k = 1
    while level:
        keep = {s: c for s, c in level.items() if c >= need}
        frequent.update(keep)
        items = sorted({i for s in keep for i in s})
        k += 1
        level = Counter()
        for b in baskets.values():
            common = sorted(b.intersection(items))
            for combo in combinations(common, k):
                if all(frozenset(sub) in keep for sub in combinations(combo, k - 1)):
                    level[frozenset(combo)] += 1
    want = {tuple(sorted(s)): c for s, c in frequent.items() if not any(s < t and c == d for t, d in frequent.items())}
    assert got == want


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_item_sets_of_few_baskets(spark, size):
    # The threshold may be a single basket here. The closed sets are the baskets and all that baskets have in common.
    found = orders.frequent_itemsets(spark, data_dir(size)).collect()
    baskets: dict = {}
    for r in orders.sale_baskets(spark, data_dir(size)).collect():
        baskets.setdefault(r.Invoice, set()).add(r.StockCode)
    closed: set = set()
    for b in baskets.values():
        closed |= {frozenset(b)} | {s & b for s in closed}
    counts = {tuple(sorted(s)): sum(s <= b for b in baskets.values()) for s in closed if s}
    assert {tuple(r["items"]): r.freq for r in found} == {s: c for s, c in counts.items() if c >= 0.02 * len(baskets) - 1e-9}
    assert all(r.support == r.freq / len(baskets) for r in found)


def test_closed_sets_of_small_baskets(spark):
    rows = [("a", i) for i in "wxyz"] + [("b", i) for i in "wxy"] + [("c", i) for i in "wx"] + [("d", "w")]
    found = closed_frequent_sets(spark.createDataFrame(rows, "b string, i string"), "b", "i", 0.5).collect()
    assert {("".join(r["items"]), r.freq, r.support) for r in found} == {("w", 4, 1.0), ("wx", 3, 0.75), ("wxy", 2, 0.5)}
    assert closed_frequent_sets(spark.createDataFrame([], "b string, i string"), "b", "i", 0.5).count() == 0


def test_kmeans_gives_every_customer_one_segment(spark):
    base = data_dir(MEDIUM)
    seg = orders.customer_segments_kmeans(spark, base, k=4)
    rfm = orders.customer_rfm(spark, base).where(F.col("recency_days").isNotNull())
    assert seg.count() == rfm.count() == seg.select("CustomerID").distinct().count()
    assert {r.segment for r in seg.select("segment").distinct().collect()} <= {0, 1, 2, 3}


def test_classifier_beats_majority_on_held_out_posts(spark):
    base = data_dir("sf0.1")
    archive = read_table(spark, base, "post_archive")
    train, held = classifier.split_archive(archive)
    pred = classifier.sentiment_classifier_train(spark, base).join(held, "tweet_id")
    n = pred.count()
    assert n == held.count() and n >= 1000
    acc = pred.where(F.col("predicted") == F.col("airline_sentiment")).count() / n
    counts = train.groupBy("airline_sentiment").count().collect()
    majority = max(r["count"] for r in counts) / sum(r["count"] for r in counts)
    recall = pred.groupBy("airline_sentiment").agg(
        F.avg((F.col("predicted") == F.col("airline_sentiment")).cast("double")).alias("r")).agg(F.avg("r")).first()[0]
    assert acc >= majority + 0.02 and recall >= 0.42


def test_fan_out_gives_each_sink_every_row(spark):
    base = data_dir("sf0.001")
    out = streams.stream_fan_out(spark, base)
    table = out.where("sink = 'table'").drop("sink")
    console = out.where("sink = 'console'").drop("sink")
    batch = posts.scored_messages(spark, base).select(
        "tweet_created", "text", F.col("polarity").cast("float").alias("polarity"))
    for side in (table, console):
        assert side.exceptAll(batch).count() == 0 and batch.exceptAll(side).count() == 0


def test_hourly_windows_close_once_and_agree_with_batch(spark):
    base = data_dir("sf0.001")
    win = streams.hourly_polarity_stream(spark, base)
    assert 0 < win.count() == win.select("hour").distinct().count()
    batch = {r.hour: r.posts for r in posts.hourly_polarity(spark, base).collect()}
    assert all(r.posts <= batch[r.hour] for r in win.collect())


def test_invoice_changelog_latest_rows_are_the_totals(spark):
    base = data_dir("sf0.001")
    log = streams.invoice_changelog(spark, base)
    latest = streams.current_totals(spark, log.inputFiles()[0].rsplit("/batch_id=", 1)[0])
    total = orders.invoice_totals(spark, base)
    assert latest.exceptAll(total).count() == 0 and total.exceptAll(latest).count() == 0


def test_invoice_totals_upserted_into_a_database_equal_the_batch_totals(spark):
    from pulsewire.plans.streams import order_source
    from pulsewire.session import run_folder
    from pulsewire.streaming import jobs as J

    base = data_dir("sf0.001")
    run = run_folder(spark, "upsert-test")
    url = f"jdbc:derby:memory:{run.rsplit('/', 1)[-1].replace('-', '_')};create=true"
    src = order_source(spark, base)
    src = type(src)(name=src.name, folder=src.folder, glob=src.glob, starting_offsets="earliest",
                    max_files_per_trigger=1)
    J.start_invoice_job(spark, src, f"{run}/changelog", f"{run}/checkpoint", available_now=True,
                        jdbc={"url": url, "table": "invoice_totals"}).awaitTermination()
    J.start_invoice_job(spark, src, f"{run}/changelog", f"{run}/checkpoint", available_now=True,
                        jdbc={"url": url, "table": "invoice_totals"}).awaitTermination()
    table = spark.read.format("jdbc").option("url", url).option("dbtable", "invoice_totals").load().drop("row_key")
    total = orders.invoice_totals(spark, base)
    assert table.exceptAll(total).count() == 0 and total.exceptAll(table).count() == 0


def test_results_do_not_depend_on_partitioning(spark):
    base = data_dir("odd")
    jobs = (orders.invoice_totals, orders.customer_sessions, orders.revenue_rollup, posts.hourly_polarity)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append([sorted(map(tuple, job(spark, base).collect()), key=repr) for job in jobs])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_stream_runs_leave_the_shuffle_setting_alone(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    streams.post_message_dedup(spark, data_dir("sf0.001")).count()
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
