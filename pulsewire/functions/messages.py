"""Message schemas, payload decoding and JSON encoding.

Topic rows carry the broker's columns (``value`` bytes, ``timestamp``,
``partition``, ``offset``). Payloads are parsed with explicit schemas, never
inferred, so a stream and a batch over the same topic agree. Anything that is
not a JSON object (NULL, ``hola``, ``[]``, truncated JSON) parses to NULL fields
instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The fifteen string fields of an archived post, in archive order.
POST_FIELDS = (
    "tweet_id", "airline_sentiment", "airline_sentiment_confidence", "negativereason",
    "negativereason_confidence", "airline", "airline_sentiment_gold", "name",
    "negativereason_gold", "retweet_count", "text", "tweet_coord", "tweet_created",
    "tweet_location", "user_timezone",
)

# The eight string fields of an order line.
ORDER_FIELDS = (
    "Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price",
    "CustomerID", "Country",
)

TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Archived posts and live messages share the posts topic: the archive sends the
# fifteen fields (post time in ``tweet_created``), the live feed sends ``time``
# in epoch seconds. ``airline`` is read for per-carrier views.
POST_MESSAGE_SCHEMA = T.StructType([
    T.StructField("tweet_created", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("time", T.LongType()),
    T.StructField("airline", T.StringType()),
])

ORDER_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in ORDER_FIELDS])

ARCHIVE_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in POST_FIELDS])

FEED_SCHEMA = T.StructType([
    T.StructField("data", T.StructType([
        T.StructField("created_at", T.StringType()),
        T.StructField("edit_history_tweet_ids", T.ArrayType(T.StringType())),
        T.StructField("geo", T.MapType(T.StringType(), T.StringType())),
        T.StructField("id", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("text", T.StringType()),
    ])),
    T.StructField("matching_rules", T.ArrayType(T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("tag", T.StringType()),
    ]))),
])

LIVE_MESSAGE_SCHEMA = T.StructType([
    T.StructField("time", T.LongType()),
    T.StructField("text", T.StringType()),
])

# Post time as archived: ``2015-02-21 15:42:29 -0800``.
POST_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} [+-]\d{4}\z"
POST_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss Z"
# Seconds since 1970 up to which a time fits a timestamp of microseconds; later ones are NULL.
LARGEST_EPOCH = 9_223_372_036_854
# Name of a member that no sender uses; it marks the end of a payload while it is parsed.
_END = "pulsewire_end_of_payload"
# Invoice date as sent: ``2025-12-01 01:19:00``, a UTC wall time.
INVOICE_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def schema_of(ddl: str) -> T.StructType:
    """The schema that ``name type, ...`` describes."""
    return T.StructType.fromDDL(ddl)


def decode(value: Column | str = "value") -> Column:
    """The payload bytes as a UTF-8 string."""
    c = F.col(value) if isinstance(value, str) else value
    return c.cast("string")


def is_json_object(payload: Column) -> Column:
    """True when the payload text is a JSON object (possibly empty); bare NaN members are allowed."""
    return _single(payload, "map<string,string>", lambda members: members).isNotNull()


def _mark_quoted_words(payload: Column) -> Column:
    # A string member that holds "NaN" with its quotes gets a control character in front,
    # as the parser also puts a bare NaN or Infinity between quotes.
    marked = F.regexp_replace(
        payload, r'(:\s*")((?:\\"|\\u0022)(?:[+-]?Infinity|NaN)(?:\\"|\\u0022)")', r"$1\\u0001$2")
    return F.when(payload.rlike(r"NaN\\|Infinity\\"), marked).otherwise(payload)


def _bare_number_word(c: Column) -> Column:
    # A bare NaN or Infinity without its quotes; a marked string without its mark.
    return F.regexp_replace(c, r'^(?:"([+-]?Infinity|NaN)"|\x01("(?:[+-]?Infinity|NaN)"))\z', "$1$2")


def _single(payload: Column, element: str, object_of: Callable[[Column], Column]) -> Column:
    # Read as the first of two elements of an array, of which the second one says where the payload ends:
    # text after the object, further objects or a bracket then make the payload invalid.
    text = F.concat(F.lit("["), payload, F.lit(f',{{"{_END}":"1"}}]'))
    elements = F.from_json(text, f"array<{element}>", {"allowSingleQuotes": "false"})

    def only_object(a: Column) -> Column:
        complete = (F.size(a) == 2) & (F.get(a, F.lit(1))[_END] == "1") & a[0].isNotNull()
        return F.when(complete, object_of(a[0]))

    return F.transform(F.array(elements), only_object)[0]


def parse_json(payload: Column, schema: T.StructType) -> Column:
    """Parse with an explicit schema; NULL if the payload is not one JSON object and nothing else."""
    with_end = T.StructType([*schema.fields, T.StructField(_END, T.StringType())])
    return _single(payload, with_end.simpleString(), lambda o: F.struct(*[o[name].alias(name) for name in schema.names]))


def parsed_fields(df: DataFrame, keep: tuple[str, ...], payload: Column, schema: T.StructType) -> DataFrame:
    """``keep`` plus one column per schema field, parsed once per row.

    The struct is expanded through a one-element ``inline`` so that filters on
    the parsed fields stay above the parse instead of being pushed below it,
    which would parse every payload again per filter. Every input row gives
    exactly one output row; unparseable payloads give NULL fields.
    """
    return df.select(*keep, F.inline(F.array(parse_json(payload, schema))))


def utc_time(text: Column, pattern: str, fmt: str) -> Column:
    """Parse ``text`` with ``fmt`` only when it has the exact shape ``pattern``; else NULL."""
    return F.when(text.rlike(pattern), F.try_to_timestamp(text, F.lit(fmt)))


def post_time(tweet_created: Column, epoch_seconds: Column) -> Column:
    """The post's UTC instant: the archived time with its offset, else the live epoch time."""
    archived = utc_time(tweet_created, POST_TIME_PATTERN, POST_TIME_FORMAT)
    live = F.when(epoch_seconds.between(-LARGEST_EPOCH, LARGEST_EPOCH), F.timestamp_seconds(epoch_seconds))
    return F.coalesce(archived, live)


def invoice_time(text: Column, extra_formats: tuple[str, ...] = ()) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` read as UTC, independent of the session zone; else NULL.

    ``extra_formats`` (e.g. ``"M/d/yyyy H:mm"``) are tried in order when the
    standard form does not match; they are read in the session time zone.
    """
    standard = utc_time(F.concat(text, F.lit(" +0000")), POST_TIME_PATTERN, POST_TIME_FORMAT)
    return F.coalesce(standard, *[F.try_to_timestamp(text, F.lit(f)) for f in extra_formats])


def parse_posts(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Decode post messages into ``tweet_created`` (UTC) and raw ``text``.

    Keeps the listed broker columns and the payload's ``airline``.
    """
    m = parsed_fields(messages, keep, decode("value"), POST_MESSAGE_SCHEMA)
    return m.select(
        *keep,
        post_time(F.col("tweet_created"), F.col("time")).alias("tweet_created"),
        "text",
        "airline",
    )


def parse_orders(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset"),
                 is_object: str | None = None) -> DataFrame:
    """Decode order-line messages into the eight raw strings plus the broker timestamp.

    With ``is_object``, a column of that name says whether the payload is a JSON object.
    """
    line = parse_json(_mark_quoted_words(decode("value")), ORDER_SCHEMA).alias("line_")
    o = messages.select(*keep, "timestamp", F.inline(F.array(F.struct(line))))
    return o.select(
        *keep,
        *[_bare_number_word(F.col("line_")[f]).alias(f) for f in ORDER_FIELDS],
        "timestamp",
        *([F.col("line_").isNotNull().alias(is_object)] if is_object else []),
    )


def parse_feed(lines: DataFrame, keep: tuple[str, ...] = ("received_at",)) -> DataFrame:
    """Parse captured feed envelopes into typed post rows, beside the ``keep`` columns.

    Keep-alive (empty) lines, error objects without ``data`` and unparseable
    lines give no row; replayed lines give a row each.
    """
    e = parsed_fields(lines, keep, F.col("line"), FEED_SCHEMA)
    return e.where(F.col("data").isNotNull()).select(
        *keep,
        F.col("data.id").alias("id"),
        F.try_to_timestamp(F.col("data.created_at"), F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX")).alias("created_at"),
        F.col("data.lang").alias("lang"),
        F.col("data.text").alias("text"),
        F.when(F.col("data.edit_history_tweet_ids").isNotNull(),
               F.size("data.edit_history_tweet_ids")).cast("int").alias("edits"),
        F.transform("matching_rules", lambda r: r["id"]).alias("rule_ids"),
        F.col("data.edit_history_tweet_ids").alias("edit_ids"),
    )


def to_json_value(*cols: str) -> Column:
    """Encode the named columns as one UTF-8 JSON object, NULL members kept as null."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).cast("binary")
