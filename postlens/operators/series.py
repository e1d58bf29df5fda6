"""Chart-ready series built from analysis results.

Charts need every label and value present, so rows with a null label or value are
dropped. Series are long-format tables (series, category, value) that any plotting
tool can draw; the input is always an already aggregated, small result.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.operators import analyses

MEAN_FOLLOWERS_SERIES = "Average Followers count of Verified Accounts By Languages"
USERS_SERIES = "Users"


def bar_series(df: DataFrame, label: str, value: str, series: str) -> DataFrame:
    """One named bar series; values are truncated toward zero to whole numbers."""
    return (
        df.where(F.col(label).isNotNull() & F.col(value).isNotNull())
        .select(
            F.lit(series).alias("series"),
            F.col(label).alias("category"),
            F.col(value).cast("long").alias("value"),
        )
        .orderBy(F.col("value").desc(), F.col("category").asc())
    )


def grouped_bar_series(df: DataFrame, category: str, series: str, value: str) -> DataFrame:
    """Bars grouped by category, each labelled with its series (for example a winning tag)."""
    return (
        df.where(F.col(category).isNotNull() & F.col(series).isNotNull() & F.col(value).isNotNull())
        .select(
            F.col(series).alias("series"),
            F.col(category).alias("category"),
            F.col(value).cast("long").alias("value"),
        )
        .orderBy("category")
    )


def pie_shares(df: DataFrame, label: str, value: str) -> DataFrame:
    """Pie slices: each value's share of the values passed in (null when they sum to 0)."""
    kept = df.where(F.col(label).isNotNull() & F.col(value).isNotNull()).select(
        F.col(label).alias("label"), F.col(value).cast("long").alias("value")
    )
    total = F.sum("value").over(Window.partitionBy())
    return kept.withColumn(
        "share", F.when(total != 0, F.col("value") / total).cast("double")
    ).orderBy(F.col("value").desc(), F.col("label").asc())


def line_series(df: DataFrame, x: str, value: str, series: str) -> DataFrame:
    """A line series in x order; missing x values are not filled in."""
    return (
        df.where(F.col(x).isNotNull() & F.col(value).isNotNull())
        .select(F.lit(series).alias("series"), F.col(x).alias("x"), F.col(value).alias("value"))
        .orderBy("x")
    )



# Reference SQL (DuckDB, over the ``tweets`` table), built on the analyses' reference SQL.
BAR_SERIES_SQL = f"""
SELECT '{MEAN_FOLLOWERS_SERIES}' AS series, lang AS category, CAST(trunc(avg_followers_count) AS BIGINT) AS value
FROM ({analyses.VERIFIED_FOLLOWERS_BY_LANGUAGE_SQL}) WHERE lang IS NOT NULL AND avg_followers_count IS NOT NULL
ORDER BY value DESC, category ASC
"""

GROUPED_BAR_SERIES_SQL = f"""
SELECT text AS series, country AS category, hashtags_count AS value
FROM ({analyses.TOP_HASHTAG_BY_COUNTRY_SQL}) WHERE country IS NOT NULL AND text IS NOT NULL
ORDER BY category
"""

PIE_SHARES_SQL = f"""
WITH k AS (SELECT text AS label, hashtags_count AS value FROM ({analyses.TOP_HASHTAGS_SQL})
           WHERE text IS NOT NULL AND hashtags_count IS NOT NULL)
SELECT label, value, CASE WHEN sum(value) OVER () <> 0 THEN value / sum(value) OVER () END AS share
FROM k ORDER BY value DESC, label ASC
"""

LINE_SERIES_SQL = f"""
SELECT '{USERS_SERIES}' AS series, year AS x, user_count AS value
FROM ({analyses.USERS_PER_YEAR_SQL}) ORDER BY x
"""
