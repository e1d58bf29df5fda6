"""Flattened and projected relations of posts.

These are the building blocks of the analyses and the relations published as SQL
views. Labels are kept exactly as stored: case, accents, white space and emoji all
matter, and repeats within one post give repeated rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.operators.ranking import count_by


def _country():
    return F.col("place.country")


def hashtag_occurrences(t: DataFrame) -> DataFrame:
    """One row per hashtag element (``text``); a null element gives a null row.

    Null ``entities``, null or empty lists give no rows.
    """
    return t.select(F.explode(F.col("entities.hashtags.text")).alias("text"))


def country_hashtags(t: DataFrame) -> DataFrame:
    """Hashtag occurrences of posts with a non-null country (the empty string passes)."""
    return t.where(_country().isNotNull()).select(
        _country().alias("country"), F.explode(F.col("entities.hashtags.text")).alias("text")
    )


def mention_occurrences(t: DataFrame) -> DataFrame:
    """One row per mention element, by display name (``name``), null kept."""
    return t.select(F.explode(F.col("entities.user_mentions.name")).alias("name"))


def country_verified(t: DataFrame) -> DataFrame:
    """Country and author verification flag of each post with a non-null country."""
    return t.where(_country().isNotNull()).select(
        _country().alias("country"), F.col("user.verified").alias("verified")
    )


def country_languages(t: DataFrame) -> DataFrame:
    """Country and language of each post with a non-null country."""
    return t.where(_country().isNotNull()).select(_country().alias("country"), F.col("lang"))


def country_hashtag_counts(t: DataFrame) -> DataFrame:
    """Occurrences per (country, text); a null-text pair exists with count 0."""
    return count_by(country_hashtags(t), ["country", "text"], "hashtags_count")


def country_language_counts(t: DataFrame) -> DataFrame:
    """Posts per (country, lang); a null-lang pair exists with count 0."""
    return count_by(country_languages(t), ["country", "lang"], "lang_count")


# Reference SQL (DuckDB, over the ``tweets`` table) for the relations above.
HASHTAG_OCCURRENCES_SQL = """
SELECT h.text AS text
FROM tweets t CROSS JOIN UNNEST(t.entities.hashtags) AS x(h)
"""

COUNTRY_HASHTAGS_SQL = """
SELECT t.place.country AS country, h.text AS text
FROM tweets t CROSS JOIN UNNEST(t.entities.hashtags) AS x(h)
WHERE t.place.country IS NOT NULL
"""

MENTION_OCCURRENCES_SQL = """
SELECT m.name AS name
FROM tweets t CROSS JOIN UNNEST(t.entities.user_mentions) AS x(m)
"""

COUNTRY_VERIFIED_SQL = """
SELECT t.place.country AS country, t."user".verified AS verified
FROM tweets t WHERE t.place.country IS NOT NULL
"""

COUNTRY_LANGUAGES_SQL = """
SELECT t.place.country AS country, t.lang AS lang
FROM tweets t WHERE t.place.country IS NOT NULL
"""

COUNTRY_HASHTAG_COUNTS_SQL = f"""
SELECT country, text, count(text) AS hashtags_count
FROM ({COUNTRY_HASHTAGS_SQL}) GROUP BY country, text
"""

COUNTRY_LANGUAGE_COUNTS_SQL = f"""
SELECT country, lang, count(lang) AS lang_count
FROM ({COUNTRY_LANGUAGES_SQL}) GROUP BY country, lang
"""
