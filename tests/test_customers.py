"""As-of joins against comparing all rows, offers against held-out purchases, and CSV files with other headers."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from pulsewire.operators.asof import latest_before
from pulsewire.plans.customers import customer_sales, last_invoices, product_recommendations
from pulsewire.sources.files import read_csv_typed


@pytest.mark.parametrize("hours", [1, 24])
def test_latest_before_equals_comparing_all_rows(spark, hours):
    rng = random.Random(hours)

    def rows(n: int, letter: str) -> list[tuple]:
        # Half of the rows have one key; times repeat, and gaps are longer than a block.
        return [(rng.choice(["hot", "hot", "b", "c"]), rng.choice([0, 7, 3_600, 90_000, 400_000]) + rng.randint(-2, 2), f"{letter}{i:03}") for i in range(n)]

    asks, facts = [("hot", -9_000_000, "early"), *rows(299, "a")], rows(200, "f")
    schema = "k string, s long, name string"

    def table(data):
        return spark.createDataFrame(data, schema).withColumn("t", F.timestamp_seconds("s"))

    found = latest_before(table(asks), table(facts), ["k"], "t", "name", hours)
    best = {}
    for k, s, name in asks:
        best[name] = max(((fs, fn) for fk, fs, fn in facts if fk == k and fs <= s), default=(None, None))[1]
    assert {r.name: r.fact and r.fact.name for r in found.collect()} == best and None in best.values()
    assert latest_before(table(asks), table([]), ["k"], "t", "name").where("fact is null").count() == 300


def test_offers_are_new_to_the_customer_and_often_bought_next(spark):
    base = data_dir("sf0.1")
    offers = product_recommendations(spark, base).persist()
    sales = customer_sales(spark, base).where("Invoice is not null and StockCode is not null").select("CustomerID", "Invoice", "StockCode").persist()
    last = last_invoices(customer_sales(spark, base).where("Invoice is not null and StockCode is not null")).persist()
    bought_next = sales.join(last, ["CustomerID", "Invoice"]).select("CustomerID", "StockCode").distinct()
    learned = sales.join(last, ["CustomerID", "Invoice"], "left_anti").select("CustomerID", "StockCode").distinct().persist()

    assert offers.join(learned, ["CustomerID", "StockCode"]).isEmpty()
    shapes = offers.groupBy("CustomerID").agg(F.sort_array(F.collect_list("rank")).alias("ranks"), F.count_distinct("StockCode").alias("n"))
    assert shapes.select("ranks", "n").distinct().collect() == [(list(range(1, 11)), 10)]
    assert shapes.count() == learned.select("CustomerID").distinct().count()

    def customers_hit(offered) -> int:
        return offered.join(bought_next, ["CustomerID", "StockCode"]).select("CustomerID").distinct().count()

    top = learned.groupBy("StockCode").count().orderBy(F.desc("count"), "StockCode").limit(10).select("StockCode")
    popular = learned.select("CustomerID").distinct().withColumn("StockCode", F.explode(F.lit([r.StockCode for r in top.collect()])))
    assert last.count() >= 1000
    assert customers_hit(offers) >= 0.9 * customers_hit(popular.join(learned, ["CustomerID", "StockCode"], "left_anti"))


def test_csv_columns_are_found_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text('b,unused,a\n"x, ""y""\nz",1,7\n ,2,\n"",3,seven\n')
    rows = read_csv_typed(spark, str(tmp_path / "a.csv"), "a int, b string").collect()
    assert [tuple(r) for r in rows] == [(7, 'x, "y"\nz'), (None, " "), (None, None)]


def test_csv_files_with_different_headers_are_refused(spark, tmp_path):
    (tmp_path / "a.csv").write_text("a,b\n1,2\n")
    (tmp_path / "b.csv").write_text("b,a\n1,2\n3,4\n5,6\n")
    with pytest.raises(Exception, match="header"):
        read_csv_typed(spark, str(tmp_path), "a int, b int").collect()
