"""Raw lines landed by the streaming collector, parsed with a fixed layout.

A landed line is one of: a post (a JSON object with a numeric ``id``), a deletion
notice (``{"delete": {"status": {"id": ..., "user_id": ...}, "timestamp_ms": ...}}``),
a rate-limit notice (``{"limit": {...}}``), a blank line, a malformed line (not one
complete JSON object) or a mistyped line (a JSON object in which a typed field of the
post layout holds a value of the wrong JSON type).

Lines are parsed on the JVM with ``from_json`` and a fixed schema, never by inference.
Spark keeps partial results: a wrong-typed field becomes null, the line's other
fields survive, and the corrupt-record column flags the line.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.schema import CORRUPT_COLUMN, LANDED_LINE_SCHEMA, REPORT_POST_SCHEMA

_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN,
                  "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

BLANK, MALFORMED, MISTYPED, DELETE, LIMIT, POST, OTHER = (
    "blank", "malformed", "mistyped", "delete", "limit", "post", "other")


def read_landed_files(spark: SparkSession, path: str) -> DataFrame:
    """Landed ``.jsonl`` files as lines: ``source_file, value``."""
    return spark.read.text(path).select(F.input_file_name().alias("source_file"), "value")


def is_blank(value: Column) -> Column:
    """Empty or white space only (any Unicode white space, tabs included)."""
    return value.rlike(r"(?U)^\s*$")


def starts_object(value: Column) -> Column:
    return value.rlike(r"(?U)^\s*\{")


def parse_strictly(value: Column, schema: T.StructType) -> Column:
    """``object, line_end`` and a corrupt flag: a line parsed as one JSON object, in one pass.

    The line is put into an outer object in front of the field ``line_end``, a hash of the
    line. ``is_whole`` tells whether the line is one complete object; if so and the flag is
    set, a field has the wrong type.
    """
    wrapped = T.StructType([T.StructField("object", schema), T.StructField("line_end", T.LongType()),
                            T.StructField(CORRUPT_COLUMN, T.StringType())])
    return F.from_json(_wrapped(value), wrapped, _PARSE_OPTIONS)


def _wrapped(value: Column) -> Column:
    return F.concat(F.lit('{"object":'), value, F.lit(',"line_end":'), F.xxhash64(value).cast("string"), F.lit("}"))


def is_whole(value: Column, line: Column) -> Column:
    """Whether a line, parsed as ``line`` by ``parse_strictly``, is one complete JSON object.

    A line that is cut off never gets to ``line_end``. One that goes on after its object
    adds fields of its own, or brings a ``line_end`` that is not its hash.
    """
    fields = F.json_object_keys(_wrapped(value))
    return F.coalesce(starts_object(value) & (line["line_end"] == F.xxhash64(value))
                      & (fields == F.array(F.lit("object"), F.lit("line_end"))), F.lit(False))


def parse_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Adds ``j`` (the line parsed with the landed-line layout) and ``kind``.

    ``kind`` is one of blank, malformed, mistyped, delete, limit, post or other (a
    well-typed object that is neither a notice nor carries a post id).
    """
    v = F.col(value)
    flagged = F.col("_line")[CORRUPT_COLUMN].isNotNull()
    return (
        lines.withColumn("_line", parse_strictly(v, LANDED_LINE_SCHEMA))
        .withColumn("j", F.when(is_whole(v, F.col("_line")), F.col("_line.object")))
        .withColumn(
            "kind",
            F.when(is_blank(v), F.lit(BLANK))
            .when(F.col("j").isNull(), F.lit(MALFORMED))
            .when(flagged, F.lit(MISTYPED))
            .when(F.col("j.delete").isNotNull(), F.lit(DELETE))
            .when(F.col("j.limit").isNotNull(), F.lit(LIMIT))
            .when(F.col("j.id").isNotNull(), F.lit(POST))
            .otherwise(F.lit(OTHER)),
        )
        .drop("_line")
    )


def post_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Good post lines: well-typed JSON objects with a post id and no notice field."""
    return parse_lines(lines, value).where(F.col("kind") == POST)


def delivery_time(j: str = "j") -> Column:
    """Delivery instant of a landed line, from its ``timestamp_ms`` text."""
    return F.timestamp_millis(F.col(f"{j}.timestamp_ms").try_cast("long"))


def deleted_ids(lines: DataFrame, value: str = "value") -> DataFrame:
    """Distinct post ids named by deletion notices: ``tweet_id``."""
    return (
        parse_lines(lines, value)
        .where((F.col("kind") != MALFORMED) & F.col("j.delete").isNotNull())
        .select(F.get_json_object("j.delete", "$.status.id").try_cast("long").alias("tweet_id"))
        .where(F.col("tweet_id").isNotNull())
        .distinct()
    )


def read_post_json(spark: SparkSession, path: str, schema: T.StructType | bool | None = None) -> DataFrame:
    """Newline-delimited post JSON files as rows of the report layout.

    With the default fixed schema there is no inference pass and nested access stays
    stable even if a file has no tagged place; malformed lines and notices become
    rows whose fields are null (the raw line is kept in ``_corrupt_record``) and blank
    lines are skipped. ``schema=False`` infers the schema from the data instead.
    """
    reader = spark.read.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
    if schema is not False:
        reader = reader.schema(schema or REPORT_POST_SCHEMA)
    return reader.json(path)
