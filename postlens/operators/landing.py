"""Operators over landed JSON lines: typed rows, quarantine, record count, schema.

All take a DataFrame of lines with a ``value`` column (plus ``line_id``,
``source_file`` and ``line_no`` where the output carries them).
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.sources.landed import (
    BLANK,
    MALFORMED,
    MISTYPED,
    is_blank,
    parse_lines,
    read_landed_files,
    starts_object,
)


def record_count(lines: DataFrame) -> DataFrame:
    """Every non-blank landed line, posts or not: ``record_count``."""
    return lines.agg(F.count_if(~is_blank(F.col("value"))).alias("record_count"))


def ingest_rows(lines: DataFrame) -> DataFrame:
    """One typed row per non-blank line; notices and bad lines stay, flagged.

    Wrong-typed fields are null and set ``is_corrupt``; a line that is not a JSON object
    has all post fields null and ``is_corrupt`` true. Lists keep order, repeats and
    null elements.
    """
    parsed = parse_lines(lines).where(F.col("kind") != BLANK)
    return parsed.select(
        "line_id",
        F.col("j.id").alias("tweet_id"),
        F.col("j.created_at").alias("created_at"),
        F.col("j.lang").alias("lang"),
        F.col("j.place.country").alias("country"),
        F.col("j.user.id").alias("user_id"),
        F.col("j.user.verified").alias("verified"),
        F.col("j.user.followers_count").cast("long").alias("followers_count"),
        F.col("j.user.created_at").alias("user_created_at"),
        F.col("j.entities.hashtags.text").alias("hashtags"),
        F.col("j.entities.user_mentions.name").alias("mentions"),
        F.col("kind").isin(MALFORMED, MISTYPED).alias("is_corrupt"),
    )


def corrupt_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not valid post or notice JSON, with the reason.

    ``reason`` is 'malformed' (not one complete JSON object) or 'mistyped' (a typed
    field of the post layout holds a value of the wrong JSON type). Blank lines are
    neither rows nor errors.
    """
    return (
        parse_lines(lines).where(F.col("kind").isin(MALFORMED, MISTYPED))
        .select("line_id", "source_file", "line_no", F.col("kind").alias("reason"), "value")
    )


def good_lines(lines: DataFrame) -> DataFrame:
    """Lines that continue to ingest: neither blank, malformed nor mistyped."""
    return (
        parse_lines(lines).where(~F.col("kind").isin(BLANK, MALFORMED, MISTYPED))
        .drop("j", "kind")
    )


# -- schema discovery ----------------------------------------------------------------

def merged_variant_schema(lines: DataFrame) -> DataFrame:
    """The merged schema of all JSON-object lines, as one row ``schema`` (variant DDL).

    ``schema_of_variant_agg`` merges per-partition schemas in a partial aggregation,
    so the whole input is read once and only small schema strings are shuffled.
    """
    wrapped = F.concat(F.lit('{"object":'), F.col("value"), F.lit("}"))
    return (
        # Inside an outer object, a line with text behind its own object does not parse or adds fields.
        lines.where(starts_object(F.col("value")) & (F.json_object_keys(wrapped) == F.array(F.lit("object"))))
        .select(F.try_parse_json(wrapped).alias("line"))
        .where(F.col("line").isNotNull())
        .select(F.variant_get("line", "$.object", "variant").alias("doc"))
        .agg(F.expr("schema_of_variant_agg(doc)").alias("schema"))
    )


# Variant type names that Spark's DDL parser does not take, at type positions only
# (after ': ' or directly inside ARRAY<); field names are never rewritten.
_TYPE_POS = r"(^|: |ARRAY<)"


def _variant_ddl_to_struct_ddl(ddl: str) -> str:
    ddl = re.sub(_TYPE_POS + r"OBJECT<", r"\1STRUCT<", ddl)
    ddl = re.sub(_TYPE_POS + r"(VARIANT|VOID)\b", r"\1STRING", ddl)
    ddl = re.sub(_TYPE_POS + r"STRUCT<>", r"\1STRING", ddl)
    return ddl


def _type_name(dt: T.DataType) -> str:
    if isinstance(dt, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return "bigint"
    # Integers arrive as bigint; a decimal had a fraction or exponent, even if it was ``.0``.
    if isinstance(dt, (T.DecimalType, T.DoubleType, T.FloatType)):
        return "double"
    if isinstance(dt, T.BooleanType):
        return "boolean"
    return "string"


def _leaves(dt: T.DataType, path: str):
    if isinstance(dt, T.StructType):
        for f in dt.fields:
            yield from _leaves(f.dataType, f"{path}.{f.name}" if path else f.name)
    elif isinstance(dt, T.ArrayType):
        yield from _leaves(dt.elementType, f"{path}[]")
    else:
        yield path, _type_name(dt)


def discover_schema(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Every leaf path of the merged JSON schema with its type: ``path, data_type``.

    Paths use dots, and ``[]`` for list elements. Integers only give 'bigint'; any
    fraction or exponent gives 'double'; true/false gives 'boolean'; text, mixed types,
    null-only paths, empty lists and paths that are objects in some lines but not in
    others give 'string'. The one merged schema string is the only value brought to
    the driver; it grows with the number of distinct paths, not with the data.
    """
    row = merged_variant_schema(lines).first()
    out_schema = "path STRING, data_type STRING"
    ddl = row["schema"] if row is not None else None
    if not ddl or not ddl.startswith("OBJECT<"):
        return spark.createDataFrame([], out_schema)
    struct_ddl = _variant_ddl_to_struct_ddl(ddl)
    parsed = spark.range(0).select(F.from_json(F.lit(None).cast("string"), struct_ddl).alias("s"))
    leaves = list(_leaves(parsed.schema["s"].dataType, ""))
    return spark.createDataFrame(leaves, out_schema)


def discover_file_schema(spark: SparkSession, path: str) -> DataFrame:
    """``discover_schema`` over landed ``.jsonl`` files (a file, folder or glob)."""
    return discover_schema(spark, read_landed_files(spark, path))
