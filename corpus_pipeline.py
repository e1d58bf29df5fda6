"""Preparing a document table for language-model training, stage by stage.

Each stage takes (spark, docs, folder) and returns the documents it keeps, with the columns
of the ``documents`` table; the last returns where their tokens lie in training sequences.
``run`` writes each stage's result as Parquet to the cluster's shared checkpoint folder and
reads it again for the next, so a lost executor costs no more than a part of one stage.

Stages keep any further columns as they are. Documents without id are told apart by their
texts. Documents that share an id stay or go together, and rows that repeat both id and
text count once from the second stage on. Empty tables pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm import languages, mixing, packing, personal_data, queries, simhash
from postlens.session import run_folder


def document_key() -> Column:
    """``doc_id``, or for a document without one a number from 2^62 on, made from its text."""
    return F.coalesce("doc_id", F.shiftrightunsigned(F.xxhash64("text"), 2).bitwiseOR(F.lit(1 << 62)))


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without a language, those with no text or no letter; sets ``lang`` to the language found.

    If no document has a ``lang`` to learn from, all ``lang`` values stay as they are.
    """
    model = languages.learn_languages(docs.where(~queries.held_out()))
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # Packed in one column, the document's own columns can't clash with the new ones.
    whole = docs.select(F.struct(*docs.columns).alias("document"), "text")
    labelled = languages.identify_languages(whole, model, ["document"])
    return (labelled.where(F.col("lang_pred") != languages.UNKNOWN)
            .select(*[F.col("lang_pred").alias(c) if c == "lang" else F.col("document")[c].alias(c) for c in docs.columns]))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies; those without id come last."""
    keyed = docs.withColumn("_key", document_key())
    grouped = simhash.group_near_copies(keyed.select(F.col("_key").alias("doc_id"), "text"))
    first = grouped.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias("_key"))
    return keyed.join(first, "_key", "left_semi").dropDuplicates(["_key", "text"]).select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces personal data in the texts by its kind, as in ``[email]``."""
    tagger = personal_data.learn_tagger(personal_data.label_by_patterns(docs))
    return personal_data.mask_personal_data(docs, tagger).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats or leaves out documents so that sources meet their target shares of the words.

    Every document appears as often as the mix takes it, rounded to whole copies.
    """
    keyed = docs.withColumn("_key", document_key())
    copies = F.round(F.col("taken") / F.col("size")).cast("int")
    taken = (mixing.mix_sources(keyed.select(F.col("_key").alias("doc_id"), "text", "source")).where(F.col("taken") > 0)
             .groupBy(F.col("doc_id").alias("_key")).agg(F.max(copies).alias("_copies")).where(F.col("_copies") > 0))
    return (keyed.join(taken, "_key")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the documents' tokens into training sequences.

    Its Python workers stay for the other stages of later runs, so they keep few words.
    """
    return packing.pack_documents(docs, cached_words=50_000)


STAGES = [
    ("language identification", keep_known_languages),
    ("near copies", drop_near_copies),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``; returns the last one's rows."""
    docs, written = queries.documents(spark, folder), run_folder(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{written}/{k}")
        docs = spark.read.parquet(f"{written}/{k}")
    return docs
