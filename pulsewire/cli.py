"""Command-line jobs for ``spark-submit``.

    spark-submit pulsewire/cli.py word-count <input text files> <output folder>
    spark-submit pulsewire/cli.py invoice-totals <tables folder> <output folder>
    spark-submit pulsewire/cli.py timeline <tables folder>
    spark-submit pulsewire/cli.py segment-kpis <accounts CSV> <output folder>
    spark-submit pulsewire/cli.py load-accounts <CSV files> <folder>
    spark-submit pulsewire/cli.py rescore-days <table by day> <first day> <last day> <staging folder> --lexicon <Parquet>
    spark-submit pulsewire/cli.py sentiment-stream <topic> <table> <checkpoint> --lexicon <Parquet> [source]
    spark-submit pulsewire/cli.py invoice-stream <topic> <table> <checkpoint> [source]

``word-count`` reads text files (a file, folder or glob) line by line and
writes every space-separated token with its count as Parquet; ``invoice-totals``
writes the total per invoice; ``timeline`` prints the ten earliest scored posts;
``segment-kpis`` writes one row of KPIs per job segment of a CSV file with a header.
``load-accounts`` keeps the typed accounts and their KPIs as tables in a folder, and
``rescore-days`` scores the stored posts of some days anew; both replace what they made before.
The two streams run until they are stopped and append scored posts, or the changed
invoice totals of every batch, to ``table``. Their source is ``--servers <Kafka servers>``
or ``--folder <message files>``; ``--from earliest`` also takes the messages that are
there already, and ``--once`` stops when all are done. ``--jdbc <URL>`` and
``--jdbc-table <name>`` also append the posts, or upsert the totals, to a database.
For the other jobs, an output folder that already exists is an error.
"""

from __future__ import annotations

import argparse
import os
import sys


def main(argv: list[str] | None = None) -> None:
    if __package__ in (None, ""):
        sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    from pulsewire.plans import accounts, corpus, orders, posts
    from pulsewire.session import build_session, use_utc
    from pulsewire.sinks.days import rescore_days
    from pulsewire.sources.topics import Topic
    from pulsewire.streaming import jobs

    parser = argparse.ArgumentParser(prog="pulsewire")
    sub = parser.add_subparsers(dest="job", required=True)
    wc = sub.add_parser("word-count")
    wc.add_argument("input")
    wc.add_argument("output")
    it = sub.add_parser("invoice-totals")
    it.add_argument("tables")
    it.add_argument("output")
    tl = sub.add_parser("timeline")
    tl.add_argument("tables")
    sk = sub.add_parser("segment-kpis")
    sk.add_argument("input")
    sk.add_argument("output")
    la = sub.add_parser("load-accounts")
    la.add_argument("input")
    la.add_argument("folder")
    rd = sub.add_parser("rescore-days")
    for name in ("table", "first", "last", "staging"):
        rd.add_argument(name)
    rd.add_argument("--lexicon", required=True)
    for job in ("sentiment-stream", "invoice-stream"):
        stream = sub.add_parser(job)
        for name in ("topic", "table", "checkpoint"):
            stream.add_argument(name)
        source = stream.add_mutually_exclusive_group(required=True)
        source.add_argument("--servers")
        source.add_argument("--folder")
        stream.add_argument("--from", dest="start", choices=("latest", "earliest"), default="latest")
        stream.add_argument("--once", action="store_true")
        stream.add_argument("--jdbc")
        stream.add_argument("--jdbc-table")
        if job == "sentiment-stream":
            stream.add_argument("--lexicon", required=True)
    args = parser.parse_args(argv)

    spark = build_session(app_name=f"pulsewire-{args.job}")
    if args.job == "word-count":
        corpus.word_count_files(spark, args.input).write.parquet(args.output)
    elif args.job == "invoice-totals":
        orders.invoice_totals(spark, args.tables).write.parquet(args.output)
    elif args.job == "segment-kpis":
        accounts.segment_kpi_report_csv(spark, args.input).write.parquet(args.output)
    elif args.job == "load-accounts":
        accounts.load_accounts_csv(spark, args.input, args.folder)
    elif args.job == "rescore-days":
        use_utc(spark)
        rescore_days(spark, args.table, spark.read.parquet(args.lexicon), args.first, args.last, args.staging)
    elif args.job.endswith("-stream"):
        use_utc(spark)
        topic = Topic(args.topic, servers=args.servers, folder=args.folder, starting_offsets=args.start)
        jdbc = {"url": args.jdbc, "table": args.jdbc_table or args.job.replace("-", "_")} if args.jdbc else None
        options = {"console": True, "jdbc": jdbc, "available_now": args.once}
        if args.job == "sentiment-stream":
            lexicon = spark.read.parquet(args.lexicon)
            query = jobs.start_sentiment_job(spark, topic, lexicon, args.table, args.checkpoint, **options)
        else:
            query = jobs.start_invoice_job(spark, topic, args.table, args.checkpoint, **options)
        query.awaitTermination()
    else:
        posts.polarity_timeline(spark, args.tables).show(truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
