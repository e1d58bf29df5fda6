"""SQL views, result files and the batch report."""

import os
import tempfile

from pyspark.sql import functions as F

from postlens import jobs
from postlens.operators import analyses, landing, relations
from postlens.plans import outputs, report, views
from postlens.sources import read_tweet_json, read_tweets
from tests.compare import assert_same, spark_rows
from tests.conftest import sf_dir
from tests.test_landing import sample_lines


def _same(a, b):
    assert sorted(spark_rows(a), key=repr) == sorted(spark_rows(b), key=repr)


def test_sql_over_views_equals_operators(spark):
    t = read_tweets(spark, sf_dir("odd"))
    views.register_views(t)
    for name, df in views.view_definitions(t).items():
        _same(spark.sql(f"SELECT * FROM {name}"), df)
    _same(spark.sql("SELECT country, count(lang) AS n FROM country_languages GROUP BY country"),
          relations.country_languages(t).groupBy("country").agg(F.count("lang").alias("n")))


def test_view_sizes_and_ranking_sql(spark, duck):
    for sf in ("sf0.01", "odd"):
        assert_same(jobs.publish_views(spark, sf_dir(sf)), duck(sf).sql(views.VIEW_SIZES_SQL).df())
        assert_same(jobs.sql_top_language_by_country(spark, sf_dir(sf)),
                    duck(sf).sql(analyses.TOP_LANGUAGE_BY_COUNTRY_SQL).df())


def test_round_trip_keeps_awkward_values(spark):
    # Made-up country names that trip up text formats.
    rows = [("", 1), (None, 2), ('Say "hi", then go', 3), ("Côte d'Ivoire", 4),
            ("日本", 5), ("two\nlines", 6), ("\\N", 7), ("  padded  ", 8), (",", 9), ("\\\\N", 10), ("\\", 11)]
    df = spark.createDataFrame(rows, "country STRING, verified_count BIGINT")
    back = outputs.round_trip(spark, df, tempfile.mkdtemp(prefix="round-trip-"))
    for fmt in outputs.FORMATS:
        got = sorted(spark_rows(back.where(F.col("format") == fmt).drop("format")), key=repr)
        assert got == sorted(rows, key=repr), fmt


def test_round_trip_rerun_overwrites(spark, duck):
    folder = tempfile.mkdtemp(prefix="round-trip-")
    t = read_tweets(spark, sf_dir("odd"))
    result = analyses.verified_by_country(t)
    outputs.round_trip(spark, result, folder)
    back = outputs.round_trip(spark, result, folder)
    assert_same(back, duck("odd").sql(outputs.ROUND_TRIP_VERIFIED_BY_COUNTRY_SQL).df())


def test_report_writes_every_output(spark):
    for lines in (sample_lines(spark), read_tweet_json(spark, sf_dir("odd"))):
        out = tempfile.mkdtemp(prefix="report-")
        first = [tuple(r) for r in report.run_report(spark, lines, out).collect()]
        got = [tuple(r) for r in report.run_report(spark, lines, out).collect()]  # a rerun
        assert got == first
        earlier, run = sorted(os.path.join(out, name) for name in os.listdir(out))
        assert os.path.exists(f"{earlier}/manifest")  # each run keeps its own results
        expected = report.analysis_results(report.report_posts(lines))
        assert [g[:2] for g in got] == list(enumerate(report.ANALYSES, start=1))
        for (_, name, n) in got:
            written = spark.read.parquet(f"{run}/results/{name}")
            _same(written, expected[name])
            assert written.count() == n
            assert os.path.exists(f"{run}/charts/{name}/_SUCCESS")
        assert (spark.read.parquet(f"{run}/record_count").first()[0]
                == landing.record_count(lines).first()[0])


def test_report_keeps_bad_lines_as_null_rows(spark):
    posts = report.report_posts(sample_lines(spark)).collect()
    assert len(posts) == 25  # the two blank lines are skipped
    assert sum(1 for p in posts if all(v is None for v in p)) >= 5


def test_json_files_read_like_landed_lines(spark):
    from postlens.sources import read_post_json
    from tests.test_landing import SAMPLE_LINES

    folder = tempfile.mkdtemp(prefix="landing-")
    with open(os.path.join(folder, "batch-1.jsonl"), "w", encoding="utf-8") as f:
        f.write("\n".join(SAMPLE_LINES) + "\n")
    files = read_post_json(spark, folder).select("lang", "place", "user", "entities")
    _same(files, report.report_posts(sample_lines(spark)))
    inferred = read_post_json(spark, folder, schema=False)
    assert "_corrupt_record" in inferred.columns and "user" in inferred.columns


def test_report_command_line(spark):
    from tests.test_landing import SAMPLE_LINES

    folder = tempfile.mkdtemp(prefix="landing-")
    with open(os.path.join(folder, "collector-1.jsonl"), "w", encoding="utf-8") as f:
        f.write("\n".join(SAMPLE_LINES) + "\n")
    out = os.path.join(tempfile.mkdtemp(prefix="report-"), "out")
    report.main(["--input", folder, "--output", out, "--tz", "America/Chicago"])
    (run,) = os.listdir(out)
    manifest = spark.read.parquet(f"{out}/{run}/manifest").orderBy("position").collect()
    assert [r.analysis for r in manifest] == list(report.ANALYSES)
    assert spark.read.parquet(f"{out}/{run}/record_count").first()[0] == 25
