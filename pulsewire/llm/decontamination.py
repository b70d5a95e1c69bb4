"""Benchmark questions in documents, also with other numbers, names and units in them.

Texts are turned into templates: numbers, units after them and names within a
sentence become typed placeholders. Windows of eight template words meet in a
hash join; those with few literal words meet only if all their words are equal.
A question of fewer words is one window. A question counts as found where windows in a row match at the same
distance; if they hold placeholders, each value of the question must stand for
one value of the document and the other way round. Only DataFrame functions are
used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsewire.llm.components import stored

#: Words of a window, and how many of them must be literal.
WINDOW, LITERALS = 8, 5
#: Matching windows that make a question found, or all of them if it has fewer: ten words in a row.
LEAST_WINDOWS = 3
#: Windows of the benchmark, about 50 bytes each, up to which every executor gets a copy of them.
SHIPPED_WINDOWS = 1_000_000

PLACEHOLDER = "<(?:name|number|unit)>"
UNITS = "mm|cm|m|km|mg|g|kg|t|ml|l|s|ms|min|h|hours?|minutes?|seconds?|days?|weeks?|months?|years?|miles?|feet|inches|pounds?|dollars?|euros?|cents?|percent|%|°c|°f|kmh|mph|w|kw|v|hz|khz|mhz|ghz|kb|mb|gb|tb"


MARKS = ".,;:!?\"'()"
BLANKS = "\t\n\u000b\f\r"


def stripped(text: Column) -> Column:
    """``text`` with blanks for other white space and without punctuation."""
    return F.trim(F.translate(text, BLANKS + MARKS, " " * len(BLANKS)))


def template(text: Column) -> Column:
    """``text`` in lower case with placeholders for numbers, units after them and names within a sentence.

    It has as many words as the stripped text, so positions hold for both.
    """
    out = stripped(F.regexp_replace(text, r"(?=\p{Lu})(?<=[\p{Ll},;] )\p{Lu}[\p{L}'’-]*", "<name>"))
    out = F.lower(F.regexp_replace(out, r"(?<![^ ])[^\p{L} ]?\d[^\p{L} ]*(?![^ ])", "<number>"))
    return F.when(out.contains("<number>"), F.regexp_replace(out, rf"(?<=<number> )(?:{UNITS})(?![^ ])", "<unit>")).otherwise(out)


def windows(rows: DataFrame, key: str, size: int = WINDOW, exact: bool = False) -> DataFrame:
    """``key, place, window, slots, literal``: every window of ``size`` words of ``text``.

    ``slots`` has the words behind its placeholders. A ``literal`` window stands
    for its very words: those with too few literal words, and with ``exact`` a
    second one for every window with placeholders.
    """
    templates = rows.select(key, "text", template(F.col("text")).alias("template")).where("template != ''")
    typed = F.col("template").rlike(PLACEHOLDER)
    words = templates.select(
        key, F.split("template", " +").alias("t"), F.when(typed, F.split(F.lower(stripped(F.col("text"))), " +")).alias("w"), typed.alias("typed"))
    # Each word is hashed, and looked at for placeholders, once and not in every window that it is in.
    text = F.struct(
        "t", "w", "typed", F.transform("t", lambda word: F.xxhash64(word)).alias("h"),
        F.when(F.col("typed"), F.transform("t", lambda word: word.contains("<") & word.rlike(PLACEHOLDER))).alias("p"))
    arrays = words.select(F.col(key), F.array(text).alias("texts"))

    def window(x: Column, i: Column) -> Column:
        typed = x["typed"] & F.array_contains(F.slice(x["p"], i, size), True)
        return F.struct(
            i.alias("place"), F.xxhash64(F.slice(x["h"], i, size)).alias("window"),
            F.when(typed, F.slice(x["w"], i, size)).alias("words"), F.when(typed, F.slice(x["p"], i, size)).alias("open"))

    def of(x: Column) -> Column:
        n = F.size(x["t"]) - size + 1
        return F.when(n > 0, F.transform(F.sequence(F.lit(1), n), lambda i: window(x, i)))

    exploded = arrays.select(key, F.explode(F.transform("texts", of)[0]).alias("x")).select(key, "x.*")
    slots = F.transform(F.filter(F.arrays_zip("words", "open"), lambda z: z["open"]), lambda z: z["words"])
    found = exploded.select(key, "place", "window", "words", slots.alias("slots"))
    few = F.col("slots").isNotNull() & (F.size("slots") > max(size - LITERALS, 0))
    if exact:
        both = F.when(F.col("slots").isNull(), F.array(F.lit(False))).when(few, F.array(F.lit(True))).otherwise(F.array(F.lit(False), F.lit(True)))
        found = found.withColumn("literal", F.explode(both))
    else:
        found = found.withColumn("literal", few)
    return found.select(
        key, "place", F.when(F.col("literal"), F.xxhash64("words")).otherwise(F.col("window")).alias("window"),
        F.when(~F.col("literal"), F.col("slots")).alias("slots"), "literal")


def find_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, n_windows, verbatim`` for each question of ``benchmark`` found in a document.

    ``n_windows`` counts matching windows; ``verbatim`` tells whether all values
    are those of the question. Null or blank texts and null ids are never found.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    items = benchmark.where("item_id is not null").select("item_id", "text").distinct()
    items = items.withColumn("length", F.size(F.split(stripped(F.col("text")), " +")))
    asked, told = windows(items, "item_id", exact=True).withColumn("length", F.lit(WINDOW)), windows(docs, "doc_id").withColumn("length", F.lit(WINDOW))
    short = items.where((F.col("length") < WINDOW) & (stripped(F.col("text")) != "")).select("length").distinct().collect()
    for n in sorted(row["length"] for row in short):
        asked = asked.union(windows(items.where(F.col("length") == n), "item_id", n, exact=True).withColumn("length", F.lit(n)))
        told = told.union(windows(docs, "doc_id", n, exact=True).withColumn("length", F.lit(n)))
    asked = stored(asked, "benchmark-windows")
    # Windows that can match with other values decide how many are needed, if there are any.
    sizes = asked.groupBy("item_id").agg(
        F.count_distinct("place").alias("all"), F.count_distinct(F.when(~F.col("literal"), F.col("place"))).alias("open"))
    sizes = sizes.select("item_id", F.when(F.col("open") > 0, F.col("open")).otherwise(F.col("all")).alias("size"))
    asked = asked.select("item_id", F.col("place").alias("item_place"), "window", F.col("slots").alias("item_slots"), "length").join(sizes, "item_id")
    if asked.count() <= SHIPPED_WINDOWS:
        asked = F.broadcast(asked)
    met = told.join(asked, ["window", "length"]).select(
        "doc_id", "item_id", (F.col("place") - F.col("item_place")).alias("shift"), "item_place", "size",
        F.zip_with("item_slots", "slots", lambda a, b: F.struct(a.alias("asked"), b.alias("told"))).alias("values"))
    runs = met.groupBy("doc_id", "item_id", "shift").agg(
        F.count_distinct("item_place").alias("n_windows"), F.first("size").alias("size"),
        F.array_distinct(F.flatten(F.collect_set("values"))).alias("values"))
    consistent = (F.size("values") == F.size(F.array_distinct("values.asked"))) & (F.size("values") == F.size(F.array_distinct("values.told")))
    found = runs.where(consistent & (F.col("n_windows") >= F.least(F.lit(LEAST_WINDOWS), "size")))
    same = F.forall("values", lambda v: v["asked"] == v["told"])
    return found.groupBy("doc_id", "item_id").agg(F.max("n_windows").alias("n_windows"), F.max(same).alias("verbatim"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which no question of ``benchmark`` is found; columns stay as they are."""
    found = find_benchmark(docs, benchmark).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)
