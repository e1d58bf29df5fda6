"""The corpus pipeline over a small made-up table and over an empty one."""

from pyspark.sql import functions as F

import corpus_pipeline
from postlens.llm.frames import seeded_sample
from tests.llm.corpus import ODD_TEXTS, documents, prose


def test_each_stage_takes_effect(spark, tmp_path):
    texts = [*ODD_TEXTS, *(prose(k, 80) + f" user{k}@mail.example.com" for k in range(40))]
    docs, kept = documents(spark, texts).select("doc_id", "text", "lang", "source", "n_chars"), []
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, "").write.parquet(str(tmp_path / str(k)))
        before, docs = docs, spark.read.parquet(str(tmp_path / str(k)))
        if k < 4:
            assert docs.columns == before.columns
            kept.append([(r.doc_id, r.text) for r in docs.collect()])
    ids = [{i for i, _ in rows} for rows in kept]
    assert not {0, 1, 2, 3, 14} & ids[0] and len(ids[0]) == len(texts) - 5
    assert {9, 10, 11} <= ids[0] and {9, 10, 11} & ids[1] == {9} and len(ids[1]) == len(kept[1])
    assert not any("@" in t for _, t in kept[2]) and sum("[email]" in t for _, t in kept[2]) == 40
    assert ids[3] <= ids[2] and docs.select("doc_id").distinct().count() == len(ids[3])


def test_odd_rows_and_clashing_columns(spark, tmp_path):
    rows = [(k, prose(k, 60), "en", "a", 1, "mine", 7.0) for k in range(20)]
    rows += [(None, prose(100, 60), None, None, 1, "mine", 7.0), (None, prose(101, 60), "en", "a", 1, "mine", 7.0)]
    rows += [(None, prose(3, 60), "en", "a", 1, "mine", 7.0), (None, prose(100, 60), None, None, 1, "mine", 7.0)]
    rows += [(5, prose(5, 60), "en", "a", 1, "mine", 7.0), (5, prose(102, 60), "en", "a", 1, "mine", 7.0)]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, lang_pred string, score double")
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES[:4]):
        before = docs.columns
        stage(spark, docs, "").write.parquet(str(tmp_path / str(k)))
        docs = spark.read.parquet(str(tmp_path / str(k)))
        assert docs.columns == before
        assert {(r.lang_pred, r.score) for r in docs.collect()} == {("mine", 7.0)}
        if k == 0:
            assert docs.count() == len(rows) and docs.where("lang = 'en'").count() == len(rows)
        if k == 1:
            kept = sorted((r.doc_id is None, r.doc_id or 0, r.text) for r in docs.collect())
            want = {(r[0] is None, r[0] or 0, r[1]) for r in rows} - {(True, 0, prose(3, 60))}
            assert kept == sorted(want)


def test_texts_without_letters_go_even_if_no_language_is_known(spark):
    docs = documents(spark, ODD_TEXTS).withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert {r.doc_id for r in kept.collect()} == set(range(len(ODD_TEXTS))) - {0, 1, 2, 3, 14}


def test_a_sample_is_bounded_by_rows(spark):
    docs = spark.range(20_000).select(F.lit(1).alias("doc_id"), F.col("id").cast("string").alias("text"))
    assert seeded_sample(docs, 3000).count() == 1


def test_an_empty_table_passes(spark, tmp_path):
    documents(spark, ["x"]).select("doc_id", "text", "lang", "source", "n_chars").limit(0).write.parquet(
        str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
