"""Batch report: landed post JSON in, the ten standard analyses out.

Steps, each written under the run's folder:

1. ``posts``: every non-blank line parsed with the fixed report layout (no inference).
   Malformed lines and notices stay as rows whose fields are all null, so they count
   as records. Writing this narrow table cuts the JSON parse out of the lineage: the
   ten analyses read a columnar table, and a lost executor recomputes from it.
2. ``record_count``: the number of records.
3. ``results/<analysis>`` and ``charts/<analysis>``: each result and its chart table.
4. ``manifest``: position, analysis and row count of every result, written last.

Each run writes to a new folder below the output folder, named for the time it began, so
results of two runs never mix; readers trust a run's outputs once its ``manifest`` exists.

Run from the command line::

    python -m postlens.plans.report --input landing/ --output report/ [--tz UTC]
"""

import argparse
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators import analyses, series
from postlens.plans.outputs import write_result
from postlens.schema import REPORT_POST_SCHEMA
from postlens.sources.landed import is_blank, is_whole, parse_strictly

ANALYSES = (
    "top_languages",
    "top_countries",
    "top_hashtags",
    "top_hashtag_by_country",
    "verified_split",
    "verified_by_country",
    "verified_followers_by_language",
    "top_mentions",
    "top_language_by_country",
    "users_per_year",
)

# Series names of the charts, as the report labels them.
TWEETS_SERIES = "Tweets"
MENTIONS_SERIES = "Number of User Mentions"


def report_posts(lines: DataFrame) -> DataFrame:
    """Non-blank lines parsed with the report layout; bad lines and notices are all-null rows."""
    line = parse_strictly(F.col("value"), REPORT_POST_SCHEMA)
    return (
        lines.where(~is_blank(F.col("value"))).select("value", line.alias("line"))
        .select(F.when(is_whole(F.col("value"), F.col("line")), F.col("line.object")).alias("j"))
        .select("j.lang", "j.place", "j.user", "j.entities")
    )


def analysis_results(t: DataFrame, tz: str = "UTC") -> dict[str, DataFrame]:
    return {
        "top_languages": analyses.top_languages(t),
        "top_countries": analyses.top_countries(t),
        "top_hashtags": analyses.top_hashtags(t),
        "top_hashtag_by_country": analyses.top_hashtag_by_country(t),
        "verified_split": analyses.verified_split(t),
        "verified_by_country": analyses.verified_by_country(t),
        "verified_followers_by_language": analyses.verified_followers_by_language(t),
        "top_mentions": analyses.top_mentions(t),
        "top_language_by_country": analyses.top_language_by_country(t),
        "users_per_year": analyses.users_per_year(t, tz),
    }


def chart_tables(results: dict[str, DataFrame]) -> dict[str, DataFrame]:
    r = results
    return {
        "top_languages": series.bar_series(r["top_languages"], "lang", "lang_count", TWEETS_SERIES),
        "top_countries": series.bar_series(r["top_countries"], "country", "country_count", TWEETS_SERIES),
        "top_hashtags": series.pie_shares(r["top_hashtags"], "text", "hashtags_count"),
        "top_hashtag_by_country": series.grouped_bar_series(
            r["top_hashtag_by_country"], "country", "text", "hashtags_count"),
        "verified_split": series.pie_shares(r["verified_split"], "status", "tweet_count"),
        "verified_by_country": series.pie_shares(r["verified_by_country"], "country", "verified_count"),
        "verified_followers_by_language": series.bar_series(
            r["verified_followers_by_language"], "lang", "avg_followers_count",
            series.MEAN_FOLLOWERS_SERIES),
        "top_mentions": series.bar_series(r["top_mentions"], "name", "name_count", MENTIONS_SERIES),
        "top_language_by_country": series.grouped_bar_series(
            r["top_language_by_country"], "country", "lang", "lang_count"),
        "users_per_year": series.line_series(r["users_per_year"], "year", "user_count",
                                             series.USERS_SERIES),
    }


def run_report(spark: SparkSession, lines: DataFrame, out_dir: str, tz: str = "UTC") -> DataFrame:
    """Run the report over landed ``lines`` (column ``value``) into a new folder of ``out_dir``.

    Returns the manifest: ``position, analysis, row_count``.
    """
    out = f"{out_dir.rstrip('/')}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}"
    write_result(report_posts(lines), f"{out}/posts")
    posts = spark.read.parquet(f"{out}/posts")

    write_result(analyses.record_count(posts), f"{out}/record_count")
    results = analysis_results(posts, tz)
    for name in ANALYSES:
        write_result(results[name], f"{out}/results/{name}")
    # Charts are shaped from the small written results, not by recomputing the analyses.
    written = {name: spark.read.parquet(f"{out}/results/{name}") for name in ANALYSES}
    charts = chart_tables(written)
    for name in ANALYSES:
        write_result(charts[name], f"{out}/charts/{name}")

    counts = [
        spark.read.parquet(f"{out}/results/{name}").agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(pos).alias("position"), F.lit(name).alias("analysis"), "row_count")
        for pos, name in enumerate(ANALYSES, start=1)
    ]
    manifest = counts[0]
    for c in counts[1:]:
        manifest = manifest.unionByName(c)
    write_result(manifest.coalesce(1), f"{out}/manifest")
    return spark.read.parquet(f"{out}/manifest").orderBy("position")


def read_lines(spark: SparkSession, path: str, fmt: str = "text") -> DataFrame:
    """Landed lines from ``.jsonl`` files (``text``) or a Parquet table with ``value``."""
    if fmt == "text":
        return spark.read.text(path)
    return spark.read.parquet(path).select("value")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description="Run the post report over landed JSON lines.")
    parser.add_argument("--input", required=True, help="landed .jsonl files or a Parquet table")
    parser.add_argument("--input-format", choices=("text", "parquet"), default="text")
    parser.add_argument("--output", required=True, help="output folder")
    parser.add_argument("--tz", default="UTC", help="time zone of the account-creation year")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("postlens-report").getOrCreate()
    run_report(spark, read_lines(spark, args.input, args.input_format), args.output, args.tz).show()


if __name__ == "__main__":
    main()
