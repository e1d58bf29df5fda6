"""Spark ML models over posts and authors: language identification, verified-author
scoring and hashtag topics. Training and scoring run as Spark jobs; no rows pass
through the driver."""
