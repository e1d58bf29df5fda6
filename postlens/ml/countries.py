"""The likely country of posts without a tagged place, learned from tagged ones.

What a post shows is compared with tagged posts: its author, language, hashtags and
mentioned accounts. Each votes for the countries that it came with, by their shares. An
author's other posts tell most, so their vote counts four times.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators.ranking import top_n_per_group
from postlens.session import checkpoint_root


def posts_with_features(t: DataFrame) -> DataFrame:
    """Each post once: ``tweet_id, country, features``; the country of any delivery that has one."""
    def tagged(kind: str, values: Column) -> Column:
        return F.transform(F.array_compact(values.cast("array<string>")), lambda v: F.concat(F.lit(f"{kind}:"), v))

    none = F.array().cast("array<string>")
    features = F.array_distinct(F.concat(
        tagged("author", F.array("user.id")), tagged("lang", F.array("lang")),
        F.coalesce(tagged("tag", F.col("entities.hashtags.text")), none),
        F.coalesce(tagged("mention", F.col("entities.user_mentions.id")), none)))
    return t.groupBy("tweet_id").agg(F.max("place.country").alias("country"), F.max_by(
        features, F.struct("received_at", F.size(features), F.xxhash64(features))).alias("features"))


def learn_countries(posts: DataFrame, author_votes: float = 4.0, smoothing: float = 0.5,
                    most_countries: int = 10) -> DataFrame:
    """The model as a table ``feature, country, weight`` from tagged posts (``country, features``).

    The weight is the country's share of the feature's posts, less for features of few posts;
    each feature keeps the ``most_countries`` with the largest. The feature '' stands for all posts.
    """
    seen = (posts.select("country", F.explode(F.array_append("features", F.lit(""))).alias("feature"))
            .groupBy("feature", "country").agg(F.count(F.lit(1)).alias("n")))
    posts_of = seen.groupBy("feature").agg(F.sum("n").alias("all"))
    votes = F.when(F.col("feature").startswith("author:"), author_votes).otherwise(1.0)
    weights = seen.join(posts_of, "feature").select(
        "feature", "country", (votes * F.col("n") / (F.col("all") + smoothing)).alias("weight"))
    return top_n_per_group(weights, "feature", "weight", "country", most_countries).drop("rn")


def predict_countries(posts: DataFrame, model: DataFrame) -> DataFrame:
    """``tweet_id, predicted_country`` for each post; the most usual country if nothing speaks for any."""
    usual = model.where(F.col("feature") == "").orderBy(F.desc("weight"), "country").first()
    scores = (posts.select("tweet_id", F.explode("features").alias("feature")).join(model, "feature")
              .groupBy("tweet_id", "country").agg(F.sum("weight").alias("weight")))
    best = scores.groupBy("tweet_id").agg(F.max_by(
        "country", F.struct(F.round("weight", 9).alias("score"), "country")).alias("best"))
    return posts.select("tweet_id").join(best, "tweet_id", "left").select(
        "tweet_id", F.coalesce("best", F.lit(usual.country if usual else None)).alias("predicted_country"))


def country_for_untagged_posts(spark: SparkSession, t: DataFrame, folder: str) -> DataFrame:
    """Predicted countries of all untagged and all held-out posts; nothing is learned from the latter.

    Every tenth post id is held out. Writes ``model``, ``accuracy`` (over tagged held-out
    posts) and ``predictions`` below ``folder``.
    """
    checkpoint_root(spark)
    posts = posts_with_features(t).checkpoint()
    held_out = F.pmod("tweet_id", F.lit(10)) == 0
    learn_countries(posts.where(F.col("country").isNotNull() & ~held_out)).write.parquet(f"{folder}/model")
    asked = posts.where(F.col("country").isNull() | held_out)
    predict_countries(asked, spark.read.parquet(f"{folder}/model")).write.parquet(f"{folder}/predictions")
    predictions = spark.read.parquet(f"{folder}/predictions")
    right = F.avg((F.col("predicted_country") == F.col("country")).cast("int"))
    (predictions.join(asked.where(F.col("country").isNotNull()), "tweet_id")
     .agg(F.count(F.lit(1)).alias("posts"), right.alias("accuracy")).write.parquet(f"{folder}/accuracy"))
    return predictions
