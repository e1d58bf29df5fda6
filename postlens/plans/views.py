"""The report's named relations, published as session views for SQL users.

Views are lazy: each is the operator's plan, so SQL over a view is optimized together
with the view's definition (the scan is pruned to the fields the statement reads).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators import relations

VIEW_NAMES = (
    "tweet",
    "hashtags",
    "country_hashtags",
    "country_hashtag_counts",
    "country_verified",
    "mentions",
    "country_languages",
    "country_language_counts",
)

# Per country, the language with the most posts, over the published views.
TOP_LANGUAGE_BY_COUNTRY_VIEW_SQL = """
WITH ranked AS (
  SELECT country, lang, lang_count,
         row_number() OVER (PARTITION BY country
                            ORDER BY lang_count DESC, lang ASC NULLS LAST) AS rn
  FROM country_language_counts
)
SELECT country, lang, lang_count, rn FROM ranked WHERE rn = 1
"""


def view_definitions(t: DataFrame) -> dict[str, DataFrame]:
    return {
        "tweet": t,
        "hashtags": relations.hashtag_occurrences(t),
        "country_hashtags": relations.country_hashtags(t),
        "country_hashtag_counts": relations.country_hashtag_counts(t),
        "country_verified": relations.country_verified(t),
        "mentions": relations.mention_occurrences(t),
        "country_languages": relations.country_languages(t),
        "country_language_counts": relations.country_language_counts(t),
    }


def register_views(t: DataFrame) -> list[str]:
    """Register the eight relations of ``t`` as temporary views; returns their names."""
    for name, df in view_definitions(t).items():
        df.createOrReplaceTempView(name)
    return list(VIEW_NAMES)


def view_sizes(spark: SparkSession, names=VIEW_NAMES) -> DataFrame:
    """``view, row_count`` for registered views, computed in one Spark job."""
    counts = [
        spark.table(n).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(n).alias("view"), "row_count")
        for n in names
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def top_language_by_country_sql(spark: SparkSession, t: DataFrame) -> DataFrame:
    """Register the views over ``t``, then run the ranking statement over them."""
    register_views(t)
    return spark.sql(TOP_LANGUAGE_BY_COUNTRY_VIEW_SQL)


# Reference SQL (DuckDB, over the ``tweets`` table): the size of each published view.
VIEW_SIZES_SQL = """
SELECT 'tweet' AS view, count(*) AS row_count FROM tweets
UNION ALL SELECT 'hashtags', count(*) FROM tweets t, UNNEST(t.entities.hashtags) AS x(h)
UNION ALL SELECT 'country_hashtags', count(*) FROM tweets t, UNNEST(t.entities.hashtags) AS x(h)
  WHERE t.place.country IS NOT NULL
UNION ALL SELECT 'country_hashtag_counts', count(*) FROM (
  SELECT DISTINCT t.place.country, h.text FROM tweets t, UNNEST(t.entities.hashtags) AS x(h)
  WHERE t.place.country IS NOT NULL)
UNION ALL SELECT 'country_verified', count(*) FROM tweets t WHERE t.place.country IS NOT NULL
UNION ALL SELECT 'mentions', count(*) FROM tweets t, UNNEST(t.entities.user_mentions) AS x(m)
UNION ALL SELECT 'country_languages', count(*) FROM tweets t WHERE t.place.country IS NOT NULL
UNION ALL SELECT 'country_language_counts', count(*) FROM (
  SELECT DISTINCT t.place.country, t.lang FROM tweets t WHERE t.place.country IS NOT NULL)
"""
