"""The ten standard analyses of a post collection, plus the record count.

Each takes a DataFrame in the nested post layout (``lang``, ``place.country``,
``user.{id, verified, followers_count, created_at}``, ``entities.hashtags[].text``,
``entities.user_mentions[].name``) and returns a small result DataFrame.

Conventions shared by all of them:

* "Users" and "accounts" mean posts: nothing is deduplicated, so an author with 100
  posts counts 100 times and weighs 100 times in a mean.
* A grouped count counts the non-null key, so a null group exists with count 0.
* Rankings break ties by label ascending (code-point order), nulls last.
* A null verification flag is on neither side of the verified/unverified split.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.dates import parse_created_at, zoned_year
from postlens.operators.ranking import count_by, ordering, top_k, top_n_per_group
from postlens.operators.relations import (
    country_hashtag_counts,
    country_language_counts,
    hashtag_occurrences,
    mention_occurrences,
)


def _verified():
    return F.col("user.verified")


def record_count(t: DataFrame) -> DataFrame:
    """Number of input rows, posts or not."""
    return t.agg(F.count(F.lit(1)).alias("record_count"))


def top_languages(t: DataFrame, k: int = 5) -> DataFrame:
    """Languages with the most posts: ``lang, lang_count``."""
    return top_k(count_by(t, "lang", "lang_count"), "lang_count", "lang", k)


def top_countries(t: DataFrame, k: int = 5) -> DataFrame:
    """Countries with the most tagged posts: ``country, country_count``."""
    countries = t.select(F.col("place.country").alias("country"))
    return top_k(count_by(countries, "country", "country_count"), "country_count", "country", k)


def top_hashtags(t: DataFrame, k: int = 10) -> DataFrame:
    """Most used hashtags, counted per occurrence: ``text, hashtags_count``."""
    counts = count_by(hashtag_occurrences(t), "text", "hashtags_count")
    return top_k(counts, "hashtags_count", "text", k)


def top_hashtag_by_country(t: DataFrame, n: int = 1) -> DataFrame:
    """The n most used hashtags of each country: ``country, text, hashtags_count, rn``.

    A country whose posts carry no hashtag is absent.
    """
    return top_n_per_group(country_hashtag_counts(t), "country", "hashtags_count", "text", n)


def verified_split(t: DataFrame) -> DataFrame:
    """Posts by verified and by unverified authors: always two rows, ``status, tweet_count``.

    One conditional aggregate over a single scan, then an unpivot.
    """
    counts = t.agg(
        F.count_if(_verified()).alias("verified"),
        F.count_if(~_verified()).alias("unverified"),
    )
    return counts.select(
        F.expr("stack(2, 'verified', verified, 'unverified', unverified) AS (status, tweet_count)")
    )


def verified_by_country(t: DataFrame) -> DataFrame:
    """Posts by verified authors per non-null country: ``country, verified_count``."""
    return (
        t.where(F.col("place.country").isNotNull() & _verified())
        .groupBy(F.col("place.country").alias("country"))
        .agg(F.count(F.lit(1)).alias("verified_count"))
    )


def verified_followers_by_language(t: DataFrame) -> DataFrame:
    """Mean follower count over verified authors' posts, per language, descending.

    A null language is an ordinary group; a group with only null counts has a null mean.
    """
    return (
        t.where(_verified())
        .groupBy("lang")
        .agg(F.avg("user.followers_count").alias("avg_followers_count"))
        .orderBy(*ordering("avg_followers_count", "lang", metric_nulls_last=True))
    )


def top_mentions(t: DataFrame, k: int = 10) -> DataFrame:
    """Most mentioned display names: ``name, name_count``; people sharing a name merge."""
    counts = count_by(mention_occurrences(t), "name", "name_count")
    return top_k(counts, "name_count", "name", k)


def top_language_by_country(t: DataFrame, n: int = 1) -> DataFrame:
    """The most used language of each non-null country: ``country, lang, lang_count, rn``."""
    return top_n_per_group(country_language_counts(t), "country", "lang_count", "lang", n)


def users_per_year(t: DataFrame, tz: str = "UTC") -> DataFrame:
    """Posts with a non-null author id by the year the author's account was created.

    The year is taken in ``tz``; unreadable dates are dropped; ascending by year.
    Posts are first counted per creation text, which repeats on every post of an
    author, so the text is parsed once per distinct value rather than once per post.
    """
    per_text = t.groupBy(F.col("user.created_at").alias("created_at")).agg(
        F.count("user.id").alias("n"))
    year = zoned_year(parse_created_at(F.col("created_at")), tz).alias("year")
    return (
        per_text.groupBy(year)
        .agg(F.sum("n").cast("long").alias("user_count"))
        .where(F.col("year").isNotNull())
        .orderBy("year")
    )


def duck_created_at(expr: str) -> str:
    """DuckDB expression parsing a post-layout time string to TIMESTAMPTZ (reference SQL)."""
    return (
        f"CASE WHEN regexp_full_match({expr}, '\\S{{3}} [A-Z][a-z]{{2}} \\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}} [+-]\\d{{4}} \\d{{4}}') "
        f"THEN try_strptime(substr({expr}, 5), '%b %d %H:%M:%S %z %Y') END"
    )


# Reference SQL (DuckDB, over the ``tweets`` table) stating what each analysis returns.
TOP_LANGUAGES_SQL = """
SELECT lang, count(lang) AS lang_count FROM tweets GROUP BY lang
ORDER BY lang_count DESC, lang ASC NULLS LAST LIMIT 5
"""

TOP_COUNTRIES_SQL = """
SELECT t.place.country AS country, count(t.place.country) AS country_count FROM tweets t
GROUP BY 1 ORDER BY country_count DESC, country ASC NULLS LAST LIMIT 5
"""

TOP_HASHTAGS_SQL = """
SELECT h.text AS text, count(h.text) AS hashtags_count
FROM tweets t CROSS JOIN UNNEST(t.entities.hashtags) AS x(h)
GROUP BY 1 ORDER BY hashtags_count DESC, text ASC NULLS LAST LIMIT 10
"""

TOP_HASHTAG_BY_COUNTRY_SQL = """
WITH c AS (
  SELECT t.place.country AS country, h.text AS text, count(h.text) AS hashtags_count
  FROM tweets t CROSS JOIN UNNEST(t.entities.hashtags) AS x(h)
  WHERE t.place.country IS NOT NULL GROUP BY 1, 2),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY country
           ORDER BY hashtags_count DESC, text ASC NULLS LAST) AS INTEGER) AS rn FROM c)
SELECT country, text, hashtags_count, rn FROM r WHERE rn = 1
"""

TOP3_HASHTAGS_BY_COUNTRY_SQL = TOP_HASHTAG_BY_COUNTRY_SQL.replace("WHERE rn = 1", "WHERE rn <= 3")

VERIFIED_SPLIT_SQL = """
SELECT 'verified' AS status, CAST(count(*) FILTER (WHERE t."user".verified) AS BIGINT) AS tweet_count FROM tweets t
UNION ALL
SELECT 'unverified', CAST(count(*) FILTER (WHERE NOT t."user".verified) AS BIGINT) FROM tweets t
"""

VERIFIED_BY_COUNTRY_SQL = """
SELECT t.place.country AS country, count(*) AS verified_count FROM tweets t
WHERE t.place.country IS NOT NULL AND t."user".verified GROUP BY 1
"""

VERIFIED_FOLLOWERS_BY_LANGUAGE_SQL = """
SELECT lang, avg(t."user".followers_count) AS avg_followers_count FROM tweets t
WHERE t."user".verified GROUP BY lang
ORDER BY avg_followers_count DESC NULLS LAST, lang ASC NULLS LAST
"""

TOP_MENTIONS_SQL = """
SELECT m.name AS name, count(m.name) AS name_count
FROM tweets t CROSS JOIN UNNEST(t.entities.user_mentions) AS x(m)
GROUP BY 1 ORDER BY name_count DESC, name ASC NULLS LAST LIMIT 10
"""

TOP_LANGUAGE_BY_COUNTRY_SQL = """
WITH c AS (
  SELECT t.place.country AS country, lang, count(lang) AS lang_count FROM tweets t
  WHERE t.place.country IS NOT NULL GROUP BY 1, 2),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY country
           ORDER BY lang_count DESC, lang ASC NULLS LAST) AS INTEGER) AS rn FROM c)
SELECT country, lang, lang_count, rn FROM r WHERE rn = 1
"""

USERS_PER_YEAR_SQL = f"""
WITH p AS (SELECT t."user".id AS uid, {duck_created_at('t."user".created_at')} AS ts FROM tweets t)
SELECT CAST(year(ts AT TIME ZONE 'UTC') AS INTEGER) AS year, count(uid) AS user_count
FROM p WHERE ts IS NOT NULL GROUP BY 1 ORDER BY 1
"""

USERS_PER_YEAR_IN_ZONE_SQL = USERS_PER_YEAR_SQL.replace("AT TIME ZONE 'UTC'", "AT TIME ZONE 'America/Chicago'")
