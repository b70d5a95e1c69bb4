"""pulsewire: Spark jobs for streams and tables of short posts and retail orders.

The package parses JSON messages from a topic, cleans post text and scores its
sentiment with a lexicon, counts words, keeps running invoice totals and builds
timeline and per-segment reports. Every transformation is a plain
``Column -> Column`` or ``DataFrame -> DataFrame`` function, so batch jobs and
Structured Streaming jobs share the same code.

Layout:

* ``functions``  column expressions: text cleaning, JSON parsing, order cleansing,
  lexicon scoring, exact rounding.
* ``operators``  reusable DataFrame operators: keep-latest, top-k, sessions,
  item pairs and itemsets, sketches, clustering.
* ``sources`` / ``sinks``  topic, file and JDBC readers and writers.
* ``plans``  the jobs, each a function of ``(spark, tables_dir)``, and DuckDB SQL
  (``*_sql.py``) stating what the checkable ones return.
* ``streaming``  the streaming jobs and their exactly-once sinks.
"""

__all__ = ["catalog", "cli", "session", "udfs"]
