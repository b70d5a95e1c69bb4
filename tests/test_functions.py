"""Column functions and small jobs on rows built here. All inputs are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from pulsewire.functions import messages as M
from pulsewire.functions import text as X
from pulsewire.functions.numbers import round_half_away_ratio, round_half_even_ratio
from pulsewire.functions.orders import cleanse_orders
from pulsewire.functions.sentiment import load_lexicon, token_scorer
from pulsewire.plans.accounts import segment_kpi_report_csv

LEXICON = [("good", "word", 70, None), ("great", "word", 80, None), ("happy", "word", 80, None),
           ("bad", "word", -70, None), ("terrible", "word", -100, None), ("very", "intensifier", None, 130),
           ("no", "negator", None, None), ("not", "negator", None, None), ("never", "negator", None, None),
           ("Good", "word", 50, None), (" bad", "word", 90, None), ("", "word", 10, None),
           ("meh", "word", None, None)]
LEX_SCHEMA = "word string, kind string, score int, intensity int"

CLEANER_CASES = [
    ("RT @air_1: Good crew!!! #win https://example.com/x", "rt good crew"),
    ("Don't go to the gate", "dont go gate"),
    ("don’t", "don t"),
    ("bags &amp; seats", "bags amp seats"),
    ("x [one] y [two] z", "x y z"),
    ("x [one\ntwo] y", "x one two y"),
    ("x [one\rtwo] y", "x y"),
    ("[see http://example.com] ok", "see ok"),
    ("http://example.com next", "next"),
    ("http@x ok", "http ok"),
    ("me@example.com", "me com"),
    ("Café naïve 2", "caf na ve 2"),
    ("go go GO", "go go go"),
    ("@only #tags", ""),
    (None, None),
]

SCORE_CASES = [
    ("Good flight!", 0.70), ("very good crew", 0.91), ("not good.", -0.35), ("Bad delay (again)", -0.70),
    ("not very bad", 0.46), ("great seats, terrible food", -0.10), ("[ad] it is on time", 0.0),
    ("happy &amp; good", 0.75), ("@only #tags", None), (None, None), ("meh", 0.0),
]


def test_cleaner_edge_cases(spark):
    df = spark.createDataFrame(CLEANER_CASES, "text string, want string")
    got = df.select("want", X.clean_text(F.col("text")).alias("got")).collect()
    assert [(r.got, r.want) for r in got if r.got != r.want] == []


def test_cleaned_text_holds_only_words_and_single_spaces(spark):
    rng = random.Random(7)
    alphabet = "aZ09_@#'()!?[]\n\r\t .,:;/ é’İ\U0001F44D" + "http"
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 40))) for _ in range(300)]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    bad = df.select(X.clean_text(F.col("text")).alias("c")).where(
        ~F.col("c").rlike("^([a-z0-9]+( [a-z0-9]+)*)?$")).count()
    assert bad == 0


def test_polarity_examples(spark):
    lex = spark.createDataFrame(LEXICON, LEX_SCHEMA)
    scorer = token_scorer(load_lexicon(lex))
    df = spark.createDataFrame(SCORE_CASES, "text string, want double")
    got = df.select("text", "want", scorer(X.clean_tokens(F.col("text"))).alias("got")).collect()
    assert [(r.text, r.got, r.want) for r in got if r.got != r.want] == []


def test_exact_rounding_helpers(spark):
    rng = random.Random(11)
    pairs = [(rng.randint(-10**12, 10**12), rng.randint(1, 10**6)) for _ in range(500)]
    pairs += [(5, 2), (-5, 2), (7, 2), (-7, 2), (1, 3), (0, 5), (3, 0)]
    df = spark.createDataFrame(pairs, "n long, d long").select(
        "n", "d", round_half_even_ratio(F.col("n"), F.col("d")).alias("even"),
        round_half_away_ratio(F.col("n"), F.col("d")).alias("away"))
    for r in df.collect():
        if r.d == 0:
            assert r.even is None and r.away is None
            continue
        q = Fraction(r.n, r.d)
        assert r.even == round(q)
        away = int(abs(q) + Fraction(1, 2)) * (1 if q >= 0 else -1)
        assert r.away == away


def _messages(spark, payloads):
    rows = [(None if p is None else p.encode("utf-8"), 0, i, dt.datetime(2026, 1, 1)) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "value binary, partition int, offset long, timestamp timestamp")


def test_post_messages(spark):
    payloads = [
        json.dumps({"tweet_created": "2015-02-21 15:42:29 -0800", "text": "hi", "airline": "x"}),
        json.dumps({"time": 1681390439, "text": "hi"}),
        json.dumps({"tweet_created": "junk", "text": "hi"}),
        json.dumps({"tweet_created": "2/21/2015 15:42", "text": "hi"}),
        json.dumps({"tweet_created": "", "time": 1681390439, "text": " hi "}),
        "hola", "", "[]", "null", "{}", '{"text": "x"', None,
    ]
    got = M.parse_posts(_messages(spark, payloads)).orderBy("offset").collect()
    assert [(r.tweet_created, r.text) for r in got] == [
        (dt.datetime(2015, 2, 21, 23, 42, 29), "hi"),
        (dt.datetime(2023, 4, 13, 12, 53, 59), "hi"),
        (None, "hi"), (None, "hi"),
        (dt.datetime(2023, 4, 13, 12, 53, 59), " hi "),
        (None, None), (None, None), (None, None), (None, None), (None, None), (None, None), (None, None),
    ]


def _order(invoice="1", price="2.55", qty="6", customer="17850", desc="MUG", date="2025-12-01 08:26:00"):
    return json.dumps({"Invoice": invoice, "StockCode": "A", "Description": desc, "Quantity": qty,
                       "InvoiceDate": date, "Price": price, "CustomerID": customer, "Country": "UK"})


def test_order_cleansing(spark):
    payloads = [
        _order(), _order(invoice="C1", qty="-2"), _order(invoice="c1"), _order(customer=None),
        _order(customer=""), _order(desc="NaN"), _order(desc=None), _order(price="abc"),
        _order(date="12/1/2010 8:26"), _order(price=".5", qty="4"), _order(price="", qty="4"),
        _order(price=" 2.10", qty="+3"), _order(price="1,25"), _order(price="0.125", qty="1"),
        '{"Invoice": "9", "Description": NaN, "CustomerID": "1", "Price": "1", "Quantity": "1"}',
    ]
    got = cleanse_orders(M.parse_orders(_messages(spark, payloads))).orderBy("offset").collect()
    by = {r.offset: r for r in got}
    assert 3 not in by
    assert by[0].Total == 15.30 and by[0].Cancelled == "0"
    assert by[1].Cancelled == "1" and by[1].Total == 0.0 and by[1].Quantity == 0.0
    assert by[2].Cancelled == "0"
    assert by[4].CustomerID == ""
    assert by[5].Description == "Description Not Provided" and by[6].Description is None
    assert by[7].Total is None and by[7].Price is None
    assert by[8].InvoiceDate is None and by[0].InvoiceDate == dt.datetime(2025, 12, 1, 8, 26)
    assert by[9].Total == 2.0 and by[10].Total is None
    assert by[11].Total == 6.30 and by[12].Price is None
    assert by[13].Total == 0.13
    assert by[14].Description == "Description Not Provided"


@pytest.mark.parametrize("text,want", [
    ("Hi. How are you?  Fine!", ["Hi.", "How are you?", "Fine!"]),
    ("", [""]),
    ("  lead. ", ["  lead.", ""]),
    ("no split.here", ["no split.here"]),
])
def test_sentences(spark, text, want):
    got = spark.createDataFrame([(text,)], "text string").select(X.sentences(F.col("text")).alias("s")).first().s
    assert got == want


def test_sessions_match_brute_force(spark):
    from decimal import Decimal

    from pulsewire.operators.sessions import sessionize

    rng = random.Random(5)
    base = dt.datetime(2026, 1, 1)
    gap = dt.timedelta(minutes=30)
    rows = []
    # one hot customer with many purchases, a few quiet ones, exact-gap and tied times
    t = base
    for i in range(400):
        t += rng.choice([dt.timedelta(minutes=30), dt.timedelta(minutes=31), dt.timedelta(0),
                         dt.timedelta(minutes=5), dt.timedelta(hours=3), dt.timedelta(minutes=29, seconds=59)])
        rows.append(("hot", f"h{i}", t, Decimal("1.25")))
    for c in ("a", "b", "c"):
        for i in range(5):
            rows.append((c, f"{c}{i}", base + dt.timedelta(minutes=rng.randint(0, 200)), Decimal("2.00")))
    df = spark.createDataFrame(rows, "c string, inv string, t timestamp, rev decimal(20,2)")
    got = {(r.c, r.session_start): (r.session_end, r.invoices, r.revenue)
           for r in sessionize(df, "c", "t", 1800, {"rev": "revenue"}).collect()}
    want = {}
    for c in {r[0] for r in rows}:
        times = sorted((r[2], r[3]) for r in rows if r[0] == c)
        start, prev, n, rev = None, None, 0, Decimal(0)
        for tt, rv in times:
            if prev is None or tt - prev > gap:
                if start is not None:
                    want[(c, start)] = (prev, n, float(rev))
                start, n, rev = tt, 0, Decimal(0)
            prev, n, rev = tt, n + 1, rev + rv
        want[(c, start)] = (prev, n, float(rev))
    assert got == want


def test_csv_archive_round_trips_through_a_topic(spark, tmp_path):
    from pulsewire.functions.messages import ARCHIVE_SCHEMA, POST_FIELDS, decode
    from pulsewire.plans.publish import publish_csv_archive
    from pulsewire.sources.topics import Topic

    # Made-up archive rows: a quoted comma, a doubled quote, a line break and empty fields.
    rows = [["1", "negative", "1.0", "Late Flight", "0.7", "Air X", "", "user_1", "", "0",
             'late, "again"\nreally', "", "2015-02-21 15:42:29 -0800", "", "Quito"],
            ["2", "positive", "1.0", "", "", "Air Y", "", "user_2", "", "1", "great crew", "", "", "", ""]]

    def cell(v):
        return '"' + v.replace('"', '""') + '"' if any(c in v for c in ',"\n') else v

    path = tmp_path / "archive.csv"
    path.write_text(",".join(POST_FIELDS) + "\n" + "".join(",".join(cell(v) for v in r) + "\n" for r in rows))
    topic = Topic(name="posts", folder=str(tmp_path / "topic"))
    publish_csv_archive(spark, str(path), topic)
    back = topic.read_batch(spark).select(F.from_json(decode("value"), ARCHIVE_SCHEMA).alias("m")).select("m.*")
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in rows)


def test_typed_csv_and_text_lines(spark, tmp_path):
    from pulsewire.sources.files import read_csv_typed, read_lines

    # Made-up account rows.
    (tmp_path / "accounts.csv").write_text("age,job,balance\n30,admin.,969\n,blue-collar,-374\n")
    df = read_csv_typed(spark, str(tmp_path / "accounts.csv"))
    assert dict(df.dtypes) == {"age": "int", "job": "string", "balance": "int"}
    assert df.where(F.col("age").isNull()).count() == 1
    (tmp_path / "t.txt").write_text("a b\n\nc\n")
    assert [r.value for r in read_lines(spark, str(tmp_path / "t.txt")).collect()] == ["a b", "", "c"]


def test_invoice_time_extra_formats(spark):
    df = spark.createDataFrame([("2025-12-01 08:26:00",), ("12/1/2010 8:26",), ("junk",)], "d string")
    got = [r.t for r in df.select(M.invoice_time(F.col("d"), ("M/d/yyyy H:mm",)).alias("t")).collect()]
    assert got == [dt.datetime(2025, 12, 1, 8, 26), dt.datetime(2010, 12, 1, 8, 26), None]


def test_invoice_watermark_drops_lines_older_than_the_bound(spark, tmp_path):
    from pulsewire.functions.messages import TOPIC_SCHEMA
    from pulsewire.sinks.tables import latest_per_key, read_batches
    from pulsewire.sources.topics import Topic
    from pulsewire.streaming import jobs as J

    def piece(name, lines):
        rows = [(None, _order(invoice=inv, date=d, qty="1", price=p).encode(), "orders", 0, i,
                 dt.datetime(2026, 3, 1), 0) for i, (inv, d, p) in enumerate(lines)]
        spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.parquet(str(tmp_path / "topic" / name))

    # Made-up order lines: invoice 1 is old, invoice 2 is current; the second piece
    # brings one more line for each, and a line without a date.
    piece("p0", [("1", "2026-01-01 10:00:00", "1.00"), ("2", "2026-02-20 10:00:00", "2.00")])
    topic = Topic(name="orders", folder=str(tmp_path / "topic" / "*"), starting_offsets="earliest",
                  max_files_per_trigger=1)
    cp, log, undated = str(tmp_path / "cp"), str(tmp_path / "log"), str(tmp_path / "undated")
    J.start_invoice_job(spark, topic, log, cp, watermark="2 days", available_now=True).awaitTermination()
    J.start_undated_lines(spark, topic, undated, f"{cp}-undated", available_now=True).awaitTermination()
    piece("p1", [("1", "2026-01-01 10:00:00", "5.00"), ("2", "2026-02-20 10:00:00", "7.00"),
                 ("3", None, "1.00")])
    J.start_invoice_job(spark, topic, log, cp, watermark="2 days", available_now=True).awaitTermination()
    J.start_undated_lines(spark, topic, undated, f"{cp}-undated", available_now=True).awaitTermination()
    totals = {r.Invoice: r.total_amount for r in latest_per_key(
        read_batches(spark, log, J.INVOICE_SCHEMA), ["Invoice"], ["total_amount"]).collect()}
    assert totals == {"1": 1.0, "2": 9.0}
    assert [r.Invoice for r in spark.read.parquet(undated).collect()] == ["3"]


def test_messages_that_are_not_one_object_or_have_a_huge_time(spark):
    # Payloads made up for the test.
    payloads = ['{"text":"a","time":1767225600}', '{"text":"b"} junk', '{"text":"c"},{"text":"d"}',
                '{"text":"e","time":9223372036854775807}', "null", "[]", "", None, "hola", '{"text":"f"']
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "offset long, value string")
    got = M.parse_posts(df.withColumn("value", F.col("value").cast("binary")), keep=("offset",)).orderBy("offset").collect()
    assert [r.text for r in got] == ["a", None, None, "e", None, None, None, None, None, None]
    assert got[0].tweet_created is not None and got[3].tweet_created is None


def test_csv_columns_are_found_by_name_and_empty_text_is_not_null(spark, tmp_path):
    from pulsewire.sources.files import read_csv_strings
    from pulsewire.streaming.jobs import CSV_OPTIONS, read_csv_folder

    (tmp_path / "in.csv").write_text("b,a\n2,1\n")
    assert read_csv_strings(spark, str(tmp_path / "in.csv"), ["a", "b"]).collect() == [("1", "2")]
    df = spark.createDataFrame([("",), (None,), ("x, \"y\"\n",)], "text string")
    df.write.options(**CSV_OPTIONS).csv(str(tmp_path / "out"))
    back = read_csv_folder(spark, str(tmp_path / "out"), df.schema).collect()
    assert sorted(back, key=repr) == sorted(df.collect(), key=repr)


def test_segment_kpis_of_a_csv_file(spark, tmp_path):
    (tmp_path / "accounts.csv").write_text("balance,job,marital,age\n100,admin,married,30\n-40,admin,single,41\n7,,married,50\n")
    row, = segment_kpi_report_csv(spark, str(tmp_path / "accounts.csv")).collect()
    assert (row.job, row.accounts, row.mean_age, row.age_kpi, row.married_count, row.mean_balance) == ("admin", 2, 35.5, 36, 1, 30.0)


def test_amounts_of_any_length_are_kept_and_rounded_once(spark):
    # Made-up lines: long and tiny numbers, a product just under half a cent, and a trailing line break.
    payloads = [_order(price="123456789012345", qty="2"), _order(price="0.0000004", qty="1"),
                _order(price="0.000001", qty="4999.999999"), _order(price="12\n", qty="1"),
                _order(price="9" * 40, qty="9" * 40)]
    got = cleanse_orders(M.parse_orders(_messages(spark, payloads))).orderBy("offset").collect()
    assert [r.Price for r in got] == [123456789012345.0, 4e-7, 1e-6, None, 1e40]
    assert [r.Total for r in got] == [246913578024690.0, 0.0, 0.0, None, None]


def test_a_quoted_nan_keeps_its_quotes(spark):
    payloads = [_order(desc='"NaN"'), '{"Description": NaN, "Country": "\\"Infinity\\"", "CustomerID": "1"}']
    got = M.parse_orders(_messages(spark, payloads)).orderBy("offset").collect()
    assert [r.Description for r in got] == ['"NaN"', "NaN"]
    assert got[1].Country == '"Infinity"'


def test_every_published_message_has_its_own_offset(spark, tmp_path):
    from pulsewire.sinks.topics import publish
    from pulsewire.sources.topics import Topic

    topic = Topic(name="posts", folder=str(tmp_path / "topic"))
    for _ in range(2):
        publish(spark.range(0, 20, 1, 3).select(F.col("id").cast("string").cast("binary").alias("value")), topic)
    sent = topic.read_batch(spark)
    assert sent.count() == 40 == sent.select("partition", "offset").distinct().count()


def test_invoice_job_from_latest_totals_only_later_lines(spark, tmp_path):
    from pulsewire.sinks.tables import read_batches
    from pulsewire.sources.topics import Topic
    from pulsewire.streaming import jobs as J

    topic = Topic(name="orders", folder=str(tmp_path / "topic" / "*"))
    for piece, invoice in enumerate(("old", "new", "newer")):
        _messages(spark, [_order(invoice=invoice)]).write.parquet(str(tmp_path / "topic" / str(piece)))
        J.start_invoice_job(spark, topic, str(tmp_path / "log"), str(tmp_path / "cp"),
                            available_now=True).awaitTermination()
        J.start_undated_lines(spark, topic, str(tmp_path / "undated"), str(tmp_path / "undated-cp"),
                              available_now=True).awaitTermination()
    got = read_batches(spark, str(tmp_path / "log"), J.INVOICE_SCHEMA).collect()
    assert sorted(r.Invoice for r in got) == ["new", "newer"]


def test_a_failing_sink_stops_the_job(spark, tmp_path):
    from pyspark.errors import StreamingQueryException

    from pulsewire.sources.topics import Topic
    from pulsewire.streaming import jobs as J

    _messages(spark, [_order()]).write.parquet(str(tmp_path / "topic"))
    topic = Topic(name="orders", folder=str(tmp_path / "topic"), starting_offsets="earliest")
    query = J.start_invoice_job(spark, topic, str(tmp_path / "log"), str(tmp_path / "cp"), available_now=True,
                                jdbc={"url": "jdbc:none:nowhere", "table": "t"})
    with pytest.raises(StreamingQueryException):
        query.awaitTermination()


def test_quarantines_hold_raw_values_and_the_cleansed_table_the_rest(spark, tmp_path):
    from pulsewire.plans.orders import order_line_quarantine
    from pulsewire.plans.posts import post_message_quarantine

    # Messages made up for the test.
    _messages(spark, [_order(), _order(price="abc"), "hola", None]).write.parquet(str(tmp_path / "order_topic.parquet"))
    _messages(spark, ['{"text": "a", "time": 1}', '{"text": "b"}', "[]"]).write.parquet(str(tmp_path / "post_topic.parquet"))
    status = order_line_quarantine(spark, str(tmp_path), str(tmp_path / "orders")).orderBy("offset").collect()
    assert [r.status for r in status] == ["ok", "bad_price", "no_payload", "no_payload"]
    bad = spark.read.parquet(str(tmp_path / "orders/checked/usable=false")).orderBy("offset").collect()
    assert [bytes(r.value) if r.value else None for r in bad] == [_order(price="abc").encode(), b"hola", None]
    assert [r.Total for r in spark.read.parquet(str(tmp_path / "orders/cleansed")).collect()] == [15.3]
    status = post_message_quarantine(spark, str(tmp_path), str(tmp_path / "posts")).orderBy("offset").collect()
    assert [r.status for r in status] == ["ok", "no_time", "not_object"]
    bad = spark.read.parquet(str(tmp_path / "posts/checked/usable=false")).orderBy("offset").collect()
    assert [bytes(r.value) for r in bad] == [b'{"text": "b"}', b"[]"]


def test_a_topic_of_many_files_is_read_in_batches_without_a_shuffle(spark, tmp_path):
    from dataclasses import replace

    from pulsewire.sinks.tables import BATCH_COLUMN, latest_per_key, read_batches
    from pulsewire.sources.topics import table_topic
    from pulsewire.streaming import jobs as J

    lines = [_order(invoice=str(i % 3), price="1", qty="1") for i in range(60)]
    _messages(spark, lines).repartition(60).write.parquet(str(tmp_path / "order_topic.parquet"))
    before = spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.openCostInBytes", str(1 << 27))
    try:
        topic = table_topic(spark, str(tmp_path), "order_topic", "orders")
    finally:
        spark.conf.set("spark.sql.files.openCostInBytes", before)
    assert topic.min_partitions is None
    J.start_invoice_job(spark, replace(topic, max_files_per_trigger=25), str(tmp_path / "log"), str(tmp_path / "cp"),
                        available_now=True).awaitTermination()
    log = read_batches(spark, str(tmp_path / "log"), J.INVOICE_SCHEMA)
    assert log.select(BATCH_COLUMN).distinct().count() > 1
    assert {r.total_amount for r in latest_per_key(log, ["Invoice"], ["total_amount"]).collect()} == {20.0}


@pytest.mark.parametrize("payload", [
    '{"text":"b"}] junk', '{"text":"b"}]', '{"text":"b"},{"text":"c"}', "{'text':'q'}", '{"text":"b"} x', '{"text":"b"}{}', '[{"text":"b"}]',
    '{"text":"b"', "", "null", '{"text":"b"},', '{"text":"b"}] [{}', None,
])
def test_a_payload_that_is_not_one_object_has_no_fields(spark, payload):
    row = spark.createDataFrame([(payload,)], "p string").select(
        M.parse_json(F.col("p"), M.POST_MESSAGE_SCHEMA).alias("m"), M.is_json_object(F.col("p")).alias("o")).first()
    assert row.m is None and row.o is False


@pytest.mark.parametrize("payload,text", [('{"text":"it\'s] }, {"}', "it's] }, {"), (' {"text" : null, "x": [1]}\n', None), ("{}", None)])
def test_one_object_is_read_whatever_it_holds(spark, payload, text):
    row = spark.createDataFrame([(payload,)], "p string").select(
        M.parse_json(F.col("p"), M.POST_MESSAGE_SCHEMA).alias("m"), M.is_json_object(F.col("p")).alias("o")).first()
    assert row.m is not None and row.m.text == text and row.o is True
