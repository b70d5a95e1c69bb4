"""Forecasts against what sold, influence against plain rounds, and the profile and warehouse on odd input. Small inputs are made up."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from compare import data_dir, duck, rows_of_spark, rows_of_sql
from pulsewire.functions.messages import to_json_value
from pulsewire.operators.influence import influence
from pulsewire.plans.products import FORECAST_FROM, product_demand_forecast, product_sales
from pulsewire.plans.products_sql import ACCOUNT_MENTIONS_SQL
from pulsewire.plans.profiles import account_influence, profile_columns


def test_forecast_beats_last_week_and_nothing(spark):
    base = data_dir("sf0.1")
    start = F.lit(FORECAST_FROM).cast("timestamp")

    def units(sales, name):
        return sales.groupBy("StockCode").agg(F.sum("quantity_dec").cast("double").alias(name))

    sales = product_sales(spark, base).persist()
    week = F.make_interval(days=F.lit(7))
    sold = units(sales.where((F.col("InvoiceDate") >= start) & (F.col("InvoiceDate") < start + week)), "sold")
    before = units(sales.where((F.col("InvoiceDate") < start) & (F.col("InvoiceDate") >= start - week)), "before")
    judged = product_demand_forecast(spark, base).join(sold, "StockCode", "left").join(before, "StockCode", "left").fillna(0.0)
    r = judged.agg(F.count("*").alias("n"), F.min("forecast_units").alias("least"), *[
        F.sum((F.col("sold") - guess) ** 2).alias(name) for name, guess in
        (("own", F.col("forecast_units")), ("repeat", F.col("before")), ("zero", F.lit(0.0)))]).first()
    assert r.n >= 1000 and r.least >= 0
    assert r.own <= 0.9 * r["repeat"] and r.own <= 0.9 * r.zero


def test_influence_equals_plain_rounds(spark):
    rng = random.Random(4)
    n = 60
    links = {(a, b) for a in range(40) for b in rng.sample(range(n), rng.randint(0, 4)) if a != b} | {(58, 59), (59, 58)}
    move = np.zeros((n, n))
    for a in range(n):
        targets = [b for s, b in links if s == a]
        move[targets or range(n), a] = 1 / len(targets or range(n))
    plain = np.full(n, 1 / n)
    for _ in range(500):
        plain = 0.15 / n + 0.85 * move @ plain
    found = influence(spark.createDataFrame(list(links), "source long, target long"), spark.range(n).toDF("node")).collect()
    assert len(found) == n and all(abs(r.influence / plain[r.node] - 1) < 1e-4 for r in found)
    assert influence(spark.createDataFrame([], "source long, target long"), spark.range(0).toDF("node")).collect() == []


def test_mentions_beside_the_influence(spark):
    base = data_dir("odd")
    found = account_influence(spark, base).persist()
    assert rows_of_spark(found.select("account", "mentions", "mentioned_by")) == rows_of_sql(duck(base), ACCOUNT_MENTIONS_SQL)
    assert abs(found.agg(F.sum("influence")).first()[0] - 1) < 1e-9


def test_profile_of_an_empty_table_and_of_odd_values(spark):
    rows = [("", -5), ("  ", None), ("b", 30), ("B", 30), (None, 4), ("\t", -5)]
    table = spark.createDataFrame(rows, "t string, n long")
    empty = [("x", "n", 0, 0, 0, 0, None, None, None, 0), ("x", "t", 0, 0, 0, 0, None, None, None, 0)]
    assert sorted(map(tuple, profile_columns(table.where("false"), "x").collect())) == empty
    assert sorted(map(tuple, profile_columns(table, "x").collect())) == [
        ("x", "n", 6, 1, 0, 3, "-5", "30", "-5", 2), ("x", "t", 6, 1, 2, 5, "", "b", "", 1)]
