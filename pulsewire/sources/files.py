"""File and relational sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_csv_strings(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """A header CSV with every field a string, as an exported archive is read.

    Quoted fields may span lines and hold doubled quotes; an empty field is
    ``""``, never NULL. ``columns`` are found by their header names, in any order.
    """
    df = spark.read.option("header", "true").option("multiLine", "true").option("escape", '"').csv(path)
    return df.select([F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(c) for c in columns or df.columns])


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Header CSV files with given column types, or types inferred from the data when none are given.

    Columns of ``schema`` are found by their header names, in any order; others are left out. All files need
    the same header, or reading them fails. An empty field, quoted or not, is NULL, as is
    text that is not of a column's type; other text stays as it is, blanks included. Quoted fields may span
    lines, so each file is read by one task: export large tables as many files.
    """
    r = spark.read.option("header", "true").option("multiLine", "true").option("escape", '"')
    if schema is None:
        return r.option("inferSchema", "true").csv(path)
    fields = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    header = T.StructType([T.StructField(c, T.StringType()) for c in r.csv(path).columns])
    text = r.schema(header).option("enforceSchema", "false").csv(path)
    return text.select([F.nullif(F.col(f"`{f.name}`"), F.lit("")).try_cast(f.dataType).alias(f.name) for f in fields])


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files as one ``value`` row per line."""
    return spark.read.text(path)
