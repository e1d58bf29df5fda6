"""postlens: analytics over collections of social-media posts, built on Spark DataFrames.

The package is a set of lazy DataFrame-to-DataFrame operators (``postlens.operators``),
readers for the post archive and for raw landed JSON lines (``postlens.sources``),
column expressions (``postlens.functions``), batch jobs that write tables
(``postlens.plans``), Structured Streaming jobs (``postlens.streaming``) and
Spark ML models (``postlens.ml``).

Operators never collect, never set session options and never use row-at-a-time
Python UDFs; the caller owns the SparkSession.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "ml"]
