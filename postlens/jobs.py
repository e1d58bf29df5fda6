"""Named jobs over a data folder.

Each function takes ``(spark, folder)``, where ``folder`` holds the Parquet tables
``tweets``, ``tweet_json``, ``places`` and ``replies``, and returns the job's result as a DataFrame.
Jobs that must also write tables write them to a fresh folder under the cluster's
shared checkpoint folder (see ``postlens.session``) and return what they wrote.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators import (
    analyses,
    authors,
    conversations,
    graph,
    hashtags,
    landing,
    mentions,
    profiles,
    relations,
    rollups,
    series,
    sketches,
)
from postlens.ml import authors as author_models
from postlens.ml import countries, language, topics
from postlens.plans import archive, nightly, outputs, report, views
from postlens.session import run_folder
from postlens.sources import read_places, read_replies, read_tweet_json, read_tweets


def top_languages(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.top_languages(read_tweets(spark, folder))


def top_countries(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.top_countries(read_tweets(spark, folder))


def top_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.top_hashtags(read_tweets(spark, folder))


def top_hashtag_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.top_hashtag_by_country(read_tweets(spark, folder))


def top3_hashtags_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.top_hashtag_by_country(read_tweets(spark, folder), n=3)


def verified_split(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.verified_split(read_tweets(spark, folder))


def verified_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.verified_by_country(read_tweets(spark, folder))


def verified_followers_by_language(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.verified_followers_by_language(read_tweets(spark, folder))


def top_mentions(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.top_mentions(read_tweets(spark, folder))


def top_language_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.top_language_by_country(read_tweets(spark, folder))


def users_per_year(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.users_per_year(read_tweets(spark, folder))


def users_per_year_in_zone(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.users_per_year(read_tweets(spark, folder), tz="America/Chicago")


def hashtag_occurrences(spark: SparkSession, folder: str) -> DataFrame:
    return relations.hashtag_occurrences(read_tweets(spark, folder))


def country_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    return relations.country_hashtags(read_tweets(spark, folder))


def mention_occurrences(spark: SparkSession, folder: str) -> DataFrame:
    return relations.mention_occurrences(read_tweets(spark, folder))


def country_verified(spark: SparkSession, folder: str) -> DataFrame:
    return relations.country_verified(read_tweets(spark, folder))


def country_languages(spark: SparkSession, folder: str) -> DataFrame:
    return relations.country_languages(read_tweets(spark, folder))


def country_hashtag_counts(spark: SparkSession, folder: str) -> DataFrame:
    return relations.country_hashtag_counts(read_tweets(spark, folder))


def country_language_counts(spark: SparkSession, folder: str) -> DataFrame:
    return relations.country_language_counts(read_tweets(spark, folder))


# -- author-level views --------------------------------------------------------------

def account_dates(spark: SparkSession, folder: str) -> DataFrame:
    return authors.account_dates(read_tweets(spark, folder))


def dedup_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the archive and write the result as a table; return the written table."""
    out = run_folder(spark, "dedup_posts")
    authors.dedup_posts(read_tweets(spark, folder)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def author_latest_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Write every author's latest profile as an author table keyed by user_id.

    ``authors.merge_author_profiles`` brings such a table up to date with later posts.
    """
    out = run_folder(spark, "author_profiles")
    authors.author_profiles(read_tweets(spark, folder)).write.parquet(out)
    return spark.read.parquet(out).drop("last_received_at")


def most_active_authors(spark: SparkSession, folder: str) -> DataFrame:
    return authors.most_active_authors(read_tweets(spark, folder))


def distinct_authors_per_year(spark: SparkSession, folder: str) -> DataFrame:
    return authors.distinct_authors_per_year(read_tweets(spark, folder))


def verified_authors_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return authors.verified_authors_by_country(read_tweets(spark, folder))


def author_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return authors.author_sessions(read_tweets(spark, folder))


# -- hashtags and mentions -----------------------------------------------------------

def hourly_hashtag_counts(spark: SparkSession, folder: str) -> DataFrame:
    return hashtags.hourly_hashtag_counts(read_tweets(spark, folder))


def hashtag_daily_growth(spark: SparkSession, folder: str) -> DataFrame:
    return hashtags.hashtag_daily_growth(read_tweets(spark, folder))


def hashtag_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    return hashtags.hashtag_first_seen(read_tweets(spark, folder))


def hashtag_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    return hashtags.hashtag_cooccurrence(read_tweets(spark, folder))


def top_hashtags_folded(spark: SparkSession, folder: str) -> DataFrame:
    return hashtags.top_hashtags_folded(read_tweets(spark, folder))


def mention_edges(spark: SparkSession, folder: str) -> DataFrame:
    return mentions.mention_edges(read_tweets(spark, folder))


def mutual_mentions(spark: SparkSession, folder: str) -> DataFrame:
    return mentions.mutual_mentions(mentions.mention_edges(read_tweets(spark, folder)))


def top_mentioned_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return mentions.top_mentioned_accounts(read_tweets(spark, folder))


def top_retweeted_posts(spark: SparkSession, folder: str) -> DataFrame:
    return mentions.top_retweeted_posts(read_tweets(spark, folder))


# -- rollups -------------------------------------------------------------------------

def verified_share_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.verified_share_by_country(read_tweets(spark, folder))


def language_country_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.language_country_rollup(read_tweets(spark, folder))


def daily_posts_by_language(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.daily_posts_by_language(read_tweets(spark, folder))


def late_arrivals_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.late_arrivals_by_day(read_tweets(spark, folder))


def posts_by_place_type(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.posts_by_place_type(read_tweets(spark, folder), read_places(spark, folder))


# -- chart-ready series --------------------------------------------------------------

def bar_series(spark: SparkSession, folder: str) -> DataFrame:
    means = analyses.verified_followers_by_language(read_tweets(spark, folder))
    return series.bar_series(means, "lang", "avg_followers_count", series.MEAN_FOLLOWERS_SERIES)


def grouped_bar_series(spark: SparkSession, folder: str) -> DataFrame:
    winners = analyses.top_hashtag_by_country(read_tweets(spark, folder))
    return series.grouped_bar_series(winners, "country", "text", "hashtags_count")


def pie_shares(spark: SparkSession, folder: str) -> DataFrame:
    return series.pie_shares(analyses.top_hashtags(read_tweets(spark, folder)), "text", "hashtags_count")


def line_series(spark: SparkSession, folder: str) -> DataFrame:
    yearly = analyses.users_per_year(read_tweets(spark, folder))
    return series.line_series(yearly, "year", "user_count", series.USERS_SERIES)


# -- landed JSON lines ---------------------------------------------------------------

def record_count(spark: SparkSession, folder: str) -> DataFrame:
    return landing.record_count(read_tweet_json(spark, folder))


def tweet_json_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Parse landed lines into typed rows, write them as a table and return the table."""
    out = run_folder(spark, "landed_posts")
    landing.ingest_rows(read_tweet_json(spark, folder)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def corrupt_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write bad landed lines to the table ``quarantine`` and the others, unchanged, to ``good``."""
    out, lines = run_folder(spark, "quarantine"), read_tweet_json(spark, folder)
    landing.good_lines(lines).write.parquet(f"{out}/good")
    landing.corrupt_lines(lines).write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def schema_discovery(spark: SparkSession, folder: str) -> DataFrame:
    return landing.discover_schema(spark, read_tweet_json(spark, folder))


# -- views, result files and the report ----------------------------------------------

def publish_views(spark: SparkSession, folder: str) -> DataFrame:
    """Register the eight named relations over the archive and report each view's size."""
    views.register_views(read_tweets(spark, folder))
    return views.view_sizes(spark)


def sql_top_language_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return views.top_language_by_country_sql(spark, read_tweets(spark, folder))


def result_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write verified_by_country as Parquet, JSON and CSV and read each back."""
    result = analyses.verified_by_country(read_tweets(spark, folder))
    return outputs.round_trip(spark, result, run_folder(spark, "round_trip"))


def tweet_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the batch report over the landed lines; returns its manifest."""
    return report.run_report(spark, read_tweet_json(spark, folder), run_folder(spark, "report"))


# -- sketches and samples ------------------------------------------------------------

def approx_distinct_authors_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct_authors_by_country(read_tweets(spark, folder))


def approx_top_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_top_hashtags(read_tweets(spark, folder))


def approx_follower_quantiles_by_language(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_follower_quantiles_by_language(read_tweets(spark, folder))


def median_followers_verified_by_language(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.median_followers_verified_by_language(read_tweets(spark, folder))


def approx_distinct_hashtags_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct_hashtags_per_day(read_tweets(spark, folder))


def sample_posts_by_language(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.sample_posts_by_language(read_tweets(spark, folder))


# -- archive upkeep ------------------------------------------------------------------

def tweet_archive_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the landed batch into the archive, newest delivery winning, minus deletions.

    The written archive has every column of the posts; the job returns a summary of it.
    """
    merged = archive.upsert_archive(
        spark, read_tweets(spark, folder), read_tweet_json(spark, folder),
        run_folder(spark, "archive_upsert"))
    return merged.select("tweet_id", "received_at", "user.followers_count", "source")


def deletion_compliance(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the archive, all columns, without the posts that deletion notices name."""
    out = run_folder(spark, "compliant_archive")
    purged = archive.purge_deleted(read_tweets(spark, folder), read_tweet_json(spark, folder))
    purged.write.parquet(out)
    return spark.read.parquet(out).select("tweet_id", "received_at")


def incremental_language_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Start a per-language count table from the archive, then merge the landed batch.

    The batch is applied twice to show that a rerun adds nothing.
    """
    table = archive.CountTable(spark, run_folder(spark, "language_counts"))
    table.apply("archive", archive.lang_counts(read_tweets(spark, folder)))
    batch_id = f"{folder.rstrip('/')}/tweet_json.parquet"
    batch = archive.batch_lang_counts(read_tweet_json(spark, folder))
    table.apply(batch_id, batch)
    return table.apply(batch_id, batch)


def nightly_archive_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the deliveries day by day into new standing tables; returns what each load changed."""
    standing = nightly.StandingArchive(spark, run_folder(spark, "standing_archive"))
    return nightly.load_by_day(standing, read_tweets(spark, folder))


# -- the mention graph ---------------------------------------------------------------

def mention_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    edges = mentions.mention_edges(read_tweets(spark, folder)).select(
        "src_id", "dst_id", "mention_count").toDF("src", "dst", "weight")
    return graph.weighted_pagerank(spark, edges)


def mention_components(spark: SparkSession, folder: str) -> DataFrame:
    edges = mentions.mention_edges(read_tweets(spark, folder)).select(
        F.col("src_id").alias("src"), F.col("dst_id").alias("dst"))
    return graph.connected_components(spark, edges)


# -- models --------------------------------------------------------------------------

def language_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Learn post language from text, write the model and held-out accuracy, label posts."""
    out = run_folder(spark, "language_classifier")
    predictions = language.classify_posts(read_tweets(spark, folder), f"{out}/model", f"{out}/accuracy")
    predictions.write.mode("overwrite").parquet(f"{out}/predictions")
    return spark.read.parquet(f"{out}/predictions")


def verified_author_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Score authors by how likely they are verified; writes the model and held-out AUC."""
    out = run_folder(spark, "verified_authors")
    scores = author_models.score_authors(read_tweets(spark, folder), f"{out}/model", f"{out}/auc")
    scores.write.mode("overwrite").parquet(f"{out}/scores")
    return spark.read.parquet(f"{out}/scores")


def country_for_untagged_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the country of posts without one; writes the model and its held-out accuracy."""
    return countries.country_for_untagged_posts(spark, read_tweets(spark, folder), run_folder(spark, "post_countries"))


def hashtag_topic_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return topics.cluster_tags(read_tweets(spark, folder))


def hashtag_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Communities of the hashtag co-occurrence graph by weighted label propagation."""
    pairs = hashtags.hashtag_cooccurrence(read_tweets(spark, folder)).select(
        F.col("tag_a").alias("src"), F.col("tag_b").alias("dst"), F.col("pair_count").alias("weight"))
    return graph.label_propagation(spark, pairs).select(
        F.col("node").alias("text"), "community", "community_size")


def country_hashtag_lift(spark: SparkSession, folder: str) -> DataFrame:
    return hashtags.country_hashtag_lift(read_tweets(spark, folder))


def retweet_cascades(spark: SparkSession, folder: str) -> DataFrame:
    return mentions.retweet_cascades(read_tweets(spark, folder))


def country_posting_hours(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.country_posting_hours(read_tweets(spark, folder))


# -- conversations, profiles and weekly lists ----------------------------------------

def conversation_threads(spark: SparkSession, folder: str) -> DataFrame:
    return conversations.conversation_threads(read_replies(spark, folder), read_tweets(spark, folder))


def copied_reply_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    return conversations.copied_reply_campaigns(read_replies(spark, folder))


def archive_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.column_profile(read_tweets(spark, folder))


def weekly_report_movers(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.weekly_report_movers(read_tweets(spark, folder))
