"""Hashtag topics: clustering tags by the languages and the posts they share.

Each tag is described by the shares of its occurrences per language and by how its
co-occurrences spread over a fixed number of hashed buckets of partner tags (an
aggregation per tag and bucket, so a hub tag is summarised in bounded space), plus
its log frequency. Spark ML's k-means then groups tags with similar profiles.
"""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.ml.language import LANGUAGES
from postlens.operators.hashtags import hashtag_pairs
from postlens.session import checkpoint_root

LANG_VALUES = (*LANGUAGES, "und", "none")
PARTNER_BUCKETS = 32


def tag_profiles(t: DataFrame) -> DataFrame:
    """``text, occurrences`` and one share column per language and partner bucket."""
    occ = (
        t.select(F.coalesce("lang", F.lit("none")).alias("lang"),
                 F.explode(F.col("entities.hashtags.text")).alias("text"))
        .where(F.col("text").isNotNull() & (F.col("text") != ""))
        .withColumn("lang", F.when(F.col("lang").isin(*LANG_VALUES), F.col("lang")).otherwise("und"))
    )
    langs = occ.groupBy("text").pivot("lang", list(LANG_VALUES)).count().na.fill(0)
    total = sum((F.col(v) for v in LANG_VALUES), F.lit(0))
    langs = langs.select(
        "text", total.alias("occurrences"),
        *((F.col(v) / total).alias(f"lang_{v}") for v in LANG_VALUES))
    pairs = hashtag_pairs(t)
    partners = (
        pairs.select(F.col("tag_a").alias("text"), F.col("tag_b").alias("other"))
        .unionByName(pairs.select(F.col("tag_b").alias("text"), F.col("tag_a").alias("other")))
        .select("text", F.pmod(F.xxhash64("other"), F.lit(PARTNER_BUCKETS)).cast("int").alias("b"))
        .groupBy("text").pivot("b", list(range(PARTNER_BUCKETS))).count().na.fill(0)
    )
    ptotal = sum((F.col(str(b)) for b in range(PARTNER_BUCKETS)), F.lit(0))
    partners = partners.select(
        "text", *(F.when(ptotal > 0, F.col(str(b)) / ptotal).otherwise(0.0).alias(f"partner_{b}")
                  for b in range(PARTNER_BUCKETS)))
    profile = langs.join(partners, "text", "left").na.fill(0.0)
    return profile.withColumn("log_occurrences", F.log1p("occurrences"))


def feature_columns() -> list[str]:
    return ([f"lang_{v}" for v in LANG_VALUES] + [f"partner_{b}" for b in range(PARTNER_BUCKETS)]
            + ["log_occurrences"])


def cluster_tags(t: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """``text, topic, occurrences`` for every non-empty hashtag text."""
    checkpoint_root(t.sparkSession)
    # Fitting the scaler, fitting k-means and assigning topics all read the profiles.
    profiles = tag_profiles(t).checkpoint(eager=True)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=feature_columns(), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=False, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="topic"),
    ])
    model = pipeline.fit(profiles)
    return model.transform(profiles).select("text", "topic", "occurrences")
