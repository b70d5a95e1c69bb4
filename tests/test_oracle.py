"""Every query with a stated answer, compared with its DuckDB SQL on the small and the odd tables.

The odd tables hold NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from compare import data_dir, diff, duck, rows_of_spark, rows_of_sql
from pulsewire.plans import (accounts, accounts_sql, customers, lexicon, live, live_sql,
                             orders_sql, posts, posts_sql, streams)

STREAMS = {
    "sentiment_stream": (streams.sentiment_stream, posts_sql.SENTIMENT_STREAM_SQL),
    "console_preview": (streams.console_preview, posts_sql.SENTIMENT_STREAM_SQL),
    "scored_posts_db_round_trip": (streams.scored_posts_db_round_trip, posts_sql.SENTIMENT_STREAM_SQL),
    "csv_sink_compact": (streams.csv_sink_compact, posts_sql.SENTIMENT_STREAM_SQL),
    "polarity_by_airline_stream": (streams.polarity_by_airline_stream, posts_sql.POLARITY_BY_AIRLINE_STREAM_SQL),
    "post_message_dedup": (streams.post_message_dedup, posts_sql.POST_MESSAGE_DEDUP_SQL),
    "hashtag_windows": (streams.hashtag_windows, posts_sql.HASHTAG_WINDOWS_SQL),
    "invoice_totals_stream": (streams.invoice_totals_stream, orders_sql.INVOICE_TOTALS_SQL),
    "topic_to_landing": (streams.topic_to_landing, orders_sql.TOPIC_TO_LANDING_SQL),
    "live_feed_scored": (live.live_feed_scored, live_sql.LIVE_FEED_SCORED_SQL),
    "negative_spike_alerts": (live.negative_spike_alerts, live_sql.NEGATIVE_SPIKE_ALERTS_SQL),
    "posts_end_to_end": (live.posts_end_to_end, live_sql.POSTS_END_TO_END_SQL),
    "word_count_stream": (streams.word_count_stream, accounts_sql.WORD_COUNT_SQL),
}

DATASETS = ["sf0.001", "odd"]


def _folder(name: str) -> str:
    path = data_dir(name)
    if not os.path.isdir(path):
        pytest.skip(f"no tables folder {name}")
    return path


@pytest.fixture(scope="module")
def cons():
    return {}


def _check(spark, cons, dataset, name, fn, sql):
    folder = _folder(dataset)
    con = cons.setdefault(dataset, duck(folder))
    got = rows_of_spark(fn(spark, folder))
    want = rows_of_sql(con, sql)
    assert got == want, f"{name} on {dataset}:\n{diff(got, want)}"


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(STREAMS))
def test_stream_query_matches_sql(spark, cons, dataset, name):
    fn, sql = STREAMS[name]
    _check(spark, cons, dataset, name, fn, sql)
