"""Writing results as Parquet, JSON or CSV folders and reading them back unchanged.

CSV needs care to round-trip: null is written as ``\\N`` so that an empty string stays
an empty string, quotes are escaped by doubling (RFC 4180), leading and trailing white
space is kept, and reads use the result's own schema rather than inference. A text that
starts with a backslash gets one more in front, which reading takes off again, so that a
text equal to the null marker stays apart from null.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.operators.analyses import VERIFIED_BY_COUNTRY_SQL

FORMATS = ("parquet", "json", "csv")

_CSV_OPTIONS = {
    "header": "true",
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "multiLine": "true",
}


def _with_texts(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    return df.select(*[change(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else f.name
                       for f in df.schema])


def write_result(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write one complete result to ``path``, replacing an earlier write."""
    if fmt == "csv":
        df = _with_texts(df, lambda c: F.when(c.startswith("\\"), F.concat(F.lit("\\"), c)).otherwise(c))
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.options(**_CSV_OPTIONS)
    writer.save(path)


def read_result(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a folder written by ``write_result`` with the result's schema."""
    reader = spark.read.format(fmt)
    if fmt != "parquet":
        reader = reader.schema(schema)
    if fmt == "csv":
        reader = reader.options(**_CSV_OPTIONS)
    back = reader.load(path).select(*schema.fieldNames())
    if fmt == "csv":
        back = _with_texts(back, lambda c: F.when(c.startswith("\\"), F.substring(c, 2, 2**31 - 1)).otherwise(c))
    return back


def round_trip(spark: SparkSession, df: DataFrame, folder: str, formats=FORMATS) -> DataFrame:
    """Write ``df`` once per format under ``folder`` and return what each read gives back.

    The output has a leading ``format`` column; each format's rows should equal ``df``.
    """
    schema = df.schema
    back = None
    for fmt in formats:
        path = f"{folder.rstrip('/')}/{fmt}"
        write_result(df, path, fmt)
        part = read_result(spark, path, schema, fmt).select(F.lit(fmt).alias("format"), "*")
        back = part if back is None else back.unionByName(part)
    return back



# Reference SQL (DuckDB, over the ``tweets`` table): verified_by_country once per format.
ROUND_TRIP_VERIFIED_BY_COUNTRY_SQL = f"""
SELECT f.format, r.country, r.verified_count
FROM (VALUES ('parquet'), ('json'), ('csv')) AS f(format)
CROSS JOIN ({VERIFIED_BY_COUNTRY_SQL}) AS r
"""
