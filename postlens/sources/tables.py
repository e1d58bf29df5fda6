"""Parquet tables of a data folder.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``):
``tweets`` (the post archive, nested), ``tweet_json`` (raw landed lines),
``places`` (the place directory) and ``replies`` (posts that answer or quote others). Reads are lazy; Catalyst prunes nested columns and
pushes filters into the Parquet scan.
"""

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_tweets(spark: SparkSession, folder: str) -> DataFrame:
    """The post archive: one row per delivery of a post."""
    return read_table(spark, folder, "tweets")


def read_tweet_json(spark: SparkSession, folder: str) -> DataFrame:
    """Landed raw lines: line_id, source_file, line_no, value."""
    return read_table(spark, folder, "tweet_json")


def read_places(spark: SparkSession, folder: str) -> DataFrame:
    """The place directory, keyed by place_id."""
    return read_table(spark, folder, "places")


def read_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Posts that answer or quote another post, keyed by post_id."""
    return read_table(spark, folder, "replies")
