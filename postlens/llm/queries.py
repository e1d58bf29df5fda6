"""The corpus operators as named jobs over a folder's ``documents`` and ``embeddings`` tables.

Each function takes (spark, folder), applies one operator with its production settings to
the whole table and returns the operator's rows, shaped for reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm import (
    alignment,
    exact_search,
    languages,
    licenses,
    minhash,
    mixing,
    neighbour_graph,
    packing,
    personal_data,
    repeats,
    resampling,
    simhash,
    token_counts,
)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/embeddings.parquet")


def held_out() -> Column:
    """The fifth of the documents, by a checksum of their id, that language models never learn from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds e-mail and IP addresses, card and phone numbers.

    ``n_*`` and ``base_sha256`` cover the spans of fixed patterns, ``spans`` also those
    that only the trained tagger finds (``n_added``), as kind:start:end.
    """
    docs = documents(spark, folder)
    tagger = personal_data.learn_tagger(personal_data.label_by_patterns(docs))
    found = personal_data.find_personal_data(docs, tagger, ["doc_id"])
    kinds = F.array(*map(F.lit, personal_data.KINDS))

    def text(spans: Column) -> Column:
        ordered = F.array_sort(F.transform(spans, lambda s: F.struct(
            F.array_position(kinds, s["kind"]).alias("rank"), s["start"].alias("start"), s["end"].alias("end"),
            s["kind"].alias("kind"))))
        return F.array_join(F.transform(ordered, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(text(F.col("base")), 256).alias("base_sha256"),
                        text(F.concat("base", "added")).alias("spans"), F.size("added").alias("n_added"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources by weights 5, 2, 1 takes."""
    return mixing.mix_sources(documents(spark, folder))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenized document lies in training sequences of up to 2,048 tokens."""
    return packing.pack_documents(documents(spark, folder))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a network that never learns from the held-out fifth."""
    docs = documents(spark, folder)
    model = languages.learn_languages(docs.where(~held_out()))
    return languages.identify_languages(docs.select("doc_id", held_out().alias("held_out"), "text"), model,
                                        ["doc_id", "held_out"])


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many greedy longest-match word pieces each document has."""
    return token_counts.count_tokens(documents(spark, folder), keep=["doc_id"])


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth vector, the 5 others nearest by cosine that a neighbour graph finds."""
    return neighbour_graph.nearest_neighbours(embeddings(spark, folder), F.pmod("vec_id", F.lit(50)) == 0)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is left when strings of 50 bytes from earlier documents are cut."""
    return repeats.remove_repeats(documents(spark, folder))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near copies it belongs to."""
    grouped = simhash.group_near_copies(documents(spark, folder))
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def largest_products(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth vector, the 20 others with the largest inner product in whole numbers."""
    vectors = exact_search.whole_numbers(embeddings(spark, folder))
    return exact_search.search_exactly(vectors.where(F.pmod("vec_id", F.lit(20)) == 0), vectors)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that each document names, by fixed phrases and by likeness to short notices."""
    return licenses.scan_licenses(documents(spark, folder), keep=["doc_id"])


def target_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn so that they resemble the ``benchmark`` texts."""
    return resampling.resample(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in each document, and how usual its links are corpus-wide."""
    aligned = alignment.align_documents(documents(spark, folder))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return alignment.count_links(spark, aligned.withColumn("groups_sha256", digest).drop("groups"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of texts with mostly equal word shingles that each document belongs to; the first one is kept."""
    grouped = minhash.group_near_duplicates(documents(spark, folder))
    return grouped.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
