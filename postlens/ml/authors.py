"""Scoring authors by how likely they are verified, from how they post.

Features are per-author aggregates over distinct posts (one grouped aggregation):
activity, reach, hashtag, mention and retweet habits, place tagging, languages and
account age. A logistic regression with class weights is trained on authors whose
verification flag is known; authors chosen by a hash of their id are held out and
the area under the ROC curve on them is written next to the model.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.dates import parse_created_at
from postlens.operators.authors import author_latest_profile
from postlens.session import checkpoint_root

FEATURES = (
    "log_posts", "log_followers", "hashtags_per_post", "mentions_per_post", "retweet_share",
    "place_share", "languages", "log_text_length", "account_age_years", "active_days",
)


def author_features(t: DataFrame) -> DataFrame:
    """``user_id, verified`` (latest known flag) and the numeric ``FEATURES``."""
    posts = (
        t.where(F.col("user.id").isNotNull())
        .groupBy(F.col("user.id").alias("user_id"), "tweet_id")
        .agg(
            F.max("user.followers_count").alias("followers"),
            F.max(F.size(F.coalesce("entities.hashtags", F.array()))).alias("hashtags"),
            F.max(F.size(F.coalesce("entities.user_mentions", F.array()))).alias("mentions"),
            F.max(F.col("retweeted_id").isNotNull().cast("int")).alias("retweet"),
            F.max(F.col("place").isNotNull().cast("int")).alias("tagged"),
            F.max(F.length("text")).alias("text_length"),
            F.first("lang", ignorenulls=True).alias("lang"),
            F.min(parse_created_at(F.col("created_at"))).alias("ts"),
            F.min(parse_created_at(F.col("user.created_at"))).alias("account_ts"),
        )
    )
    per_author = posts.groupBy("user_id").agg(
        F.log1p(F.count(F.lit(1))).alias("log_posts"),
        F.log1p(F.coalesce(F.avg("followers"), F.lit(0.0))).alias("log_followers"),
        F.avg("hashtags").alias("hashtags_per_post"),
        F.avg("mentions").alias("mentions_per_post"),
        F.avg("retweet").alias("retweet_share"),
        F.avg("tagged").alias("place_share"),
        F.count_distinct("lang").cast("double").alias("languages"),
        F.log1p(F.avg("text_length")).alias("log_text_length"),
        F.coalesce(
            (F.unix_seconds(F.min("ts")) - F.unix_seconds(F.min("account_ts"))) / (365.25 * 86400),
            F.lit(0.0)).alias("account_age_years"),
        F.count_distinct(F.to_date("ts")).cast("double").alias("active_days"),
    )
    flags = author_latest_profile(t).select("user_id", "verified")
    return per_author.join(flags, "user_id", "left").na.fill(0.0, list(FEATURES))


def verified_pipeline() -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                           maxIter=100, regParam=0.01),
    ])


def _held_out(holdout_mod: int):
    return F.pmod(F.xxhash64("user_id"), F.lit(holdout_mod)) == 0


def score_authors(t: DataFrame, model_path: str, metrics_path: str, holdout_mod: int = 10) -> DataFrame:
    """Fit, write the model and held-out AUC, and return ``user_id, verified, score``."""
    checkpoint_root(t.sparkSession)
    # Training, evaluation and scoring all read the author features: aggregate once.
    authors = author_features(t).checkpoint(eager=True)
    labelled = authors.where(F.col("verified").isNotNull()).withColumn(
        "label", F.col("verified").cast("double"))
    train = labelled.where(~_held_out(holdout_mod))
    positive = train.agg(F.avg("label")).first()[0] or 0.5
    positive = min(max(positive, 1e-6), 1 - 1e-6)
    weighted = train.withColumn(
        "weight", F.when(F.col("label") == 1.0, 0.5 / positive).otherwise(0.5 / (1 - positive)))
    model = verified_pipeline().fit(weighted)
    model.write().overwrite().save(model_path)
    test = model.transform(labelled.where(_held_out(holdout_mod)))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction")
    spark = t.sparkSession
    spark.createDataFrame([(float(auc.evaluate(test)),)], "auc DOUBLE").write.mode(
        "overwrite").parquet(metrics_path)
    return score(model, authors)


def score(model: PipelineModel, authors: DataFrame) -> DataFrame:
    scored = model.transform(authors)
    return scored.select("user_id", "verified",
                         vector_to_array("probability")[1].alias("score"))
