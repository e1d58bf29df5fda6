"""Post language identification from character n-grams.

Text is lower-cased with mentions, links and the retweet prefix removed and described by
hashed counts of its character 1-, 2- and 3-grams. A multinomial naive Bayes model learns
one pass of counts per language (a single distributed aggregation), so training cost grows
linearly with the data and the model size is fixed by the number of hashed features. Grams
are hashed and looked up as arrays of numbers, for many texts at once.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.session import checkpoint_root

# The languages the model can predict, as language codes.
LANGUAGES = ("en", "es", "pt", "ja", "fr", "de", "ar", "tr", "ko")
# Hashed n-gram features; the model, shipped to every task, has a number for each and each class.
NUM_FEATURES = 1 << 16

_CLEAN_TEXT = (
    "coalesce(lower(regexp_replace(regexp_replace(text, '^RT @\\\\S+: ', ''), "
    "'@\\\\S+|https?://\\\\S+', ' ')), '') AS text"
)


def grams(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For 1-, 2- and 3-grams: the number of each gram's text, and its feature."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.uint64)
    owner = np.repeat(np.arange(len(texts)), list(map(len, texts)))
    value = np.zeros(len(codes) + 1, np.uint64)
    for n in range(1, 4):
        value = value[:-1] * np.uint64(1 << 21) + codes[n - 1:] + np.uint64(1)
        within = owner[:len(value)] == owner[n - 1:]
        mixed = (value ^ value >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15)
        yield owner[n - 1:][within], (mixed >> np.uint64(48)).astype(np.int64)[within]
        if len(value) < 2:
            return


def train(posts: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """The model learnt from ``text, lang`` rows whose lang is one of ``LANGUAGES``.

    One row per language seen: ``lang``, ``prior`` and the ``weights`` of all features, as logarithms.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last column counts posts.
        total = np.zeros((len(LANGUAGES), NUM_FEATURES + 1), np.int64)
        for whole in batches:
            for low in range(0, whole.num_rows, 1000):
                texts, langs = (c.to_pylist() for c in whole.slice(low, 1000).columns)
                lang = np.array(list(map(LANGUAGES.index, langs)))
                total[:, -1] += np.bincount(lang, minlength=len(LANGUAGES))
                for owner, feature in grams(texts):
                    np.add.at(total, (lang[owner], feature), 1)
        lang, feature = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(lang), pa.array(feature), pa.array(total[lang, feature])], ["lang", "feature", "n"])

    known = posts.where(F.col("lang").isin(*LANGUAGES)).selectExpr(_CLEAN_TEXT, "lang")
    counts = known.mapInArrow(count, "lang long, feature long, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros((len(LANGUAGES), NUM_FEATURES + 1))
    total[counts["lang"].to_numpy(), counts["feature"].to_numpy()] = counts["n"].to_numpy()
    seen = np.flatnonzero(total[:, -1])
    if not len(seen):
        raise ValueError("no posts in the languages to learn")
    features, n = total[seen, :-1] + smoothing, total[seen, -1] + smoothing
    weights = np.log(features / features.sum(axis=1, keepdims=True))
    return posts.sparkSession.createDataFrame(pa.table({
        "lang": [LANGUAGES[k] for k in seen], "prior": np.log(n / n.sum()), "weights": weights.tolist()}))


def predict(model: DataFrame, posts: DataFrame) -> DataFrame:
    """``posts`` (``text`` and plain columns) with ``predicted_lang`` in place of ``text``."""
    learnt = model.orderBy("lang").toArrow()
    names, prior = np.array(learnt["lang"].to_pylist(), object), learnt["prior"].to_numpy()
    weights = posts.sparkSession.sparkContext.broadcast(
        learnt["weights"].combine_chunks().flatten().to_numpy().reshape(len(names), -1))
    kept = [c for c in posts.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for low in range(0, whole.num_rows, 1000):
                batch = whole.slice(low, 1000)
                scores = np.repeat(prior[:, None], batch.num_rows, axis=1)
                for owner, feature in grams(batch.column(len(kept)).to_pylist()):
                    for own, weight in zip(scores, weights.value):
                        own += np.bincount(owner, weight[feature], batch.num_rows)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-1], pa.array(names[scores.argmax(axis=0)], pa.string())], [*kept, "predicted_lang"])

    schema = posts.select(*kept, F.lit("").alias("predicted_lang")).schema
    return posts.selectExpr(*kept, _CLEAN_TEXT).mapInArrow(run, schema)


def accuracy(predictions: DataFrame) -> DataFrame:
    """``posts, correct, accuracy`` of ``predicted_lang`` against ``true_lang``."""
    return predictions.agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col("predicted_lang") == F.col("true_lang")).alias("correct"),
    ).withColumn("accuracy", F.col("correct") / F.col("posts"))


def posts_with_text(t: DataFrame) -> DataFrame:
    """Distinct posts with the text and language of their latest delivery."""
    latest = F.max_by(F.struct("text", "lang"), F.struct("received_at", F.col("lang").isNotNull()))
    return t.groupBy("tweet_id").agg(latest.alias("p")).select("tweet_id", "p.text", "p.lang")


def classify_posts(t: DataFrame, model_path: str, metrics_path: str, holdout_mod: int = 10) -> DataFrame:
    """Train on posts whose id is not divisible by ``holdout_mod``, evaluate on the rest.

    Writes the model to ``model_path`` and the held-out accuracy to
    ``metrics_path``; returns ``tweet_id, predicted_lang`` for every post whose
    language is not 'und' (posts with a missing language are labelled too).
    """
    checkpoint_root(t.sparkSession)
    # Training, evaluation and labelling all read the distinct posts: aggregate once.
    posts = posts_with_text(t).checkpoint(eager=True)
    held_out = F.col("tweet_id") % holdout_mod == 0
    train(posts.where(~held_out)).write.mode("overwrite").parquet(model_path)
    model = t.sparkSession.read.parquet(model_path)
    test = posts.where(held_out & F.col("lang").isin(*LANGUAGES)).select(F.col("lang").alias("true_lang"), "text")
    accuracy(predict(model, test)).write.mode("overwrite").parquet(metrics_path)
    targets = posts.where(F.col("lang").isNull() | (F.col("lang") != "und"))
    return predict(model, targets.select("tweet_id", "text"))
