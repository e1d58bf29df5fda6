"""Readers for the post archive, the place directory and landed JSON lines."""

from postlens.sources.landed import (
    deleted_ids,
    parse_lines,
    post_lines,
    read_landed_files,
    read_post_json,
)
from postlens.sources.tables import read_places, read_replies, read_table, read_tweet_json, read_tweets

__all__ = [
    "deleted_ids",
    "parse_lines",
    "post_lines",
    "read_landed_files",
    "read_post_json",
    "read_places",
    "read_replies",
    "read_table",
    "read_tweet_json",
    "read_tweets",
]
