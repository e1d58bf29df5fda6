"""Threads, copied texts, column profiles and weekly lists against plain computations."""

import datetime as dt
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from postlens.operators import conversations, profiles
from postlens.operators.ranking import rank_all
from postlens.sources import read_replies, read_tweets
from tests.conftest import sf_dir


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_threads_equal_recursive_sql(spark, duck, table):
    want = duck(table).execute(conversations.CONVERSATION_THREADS_SQL).fetchall()
    found = conversations.conversation_threads(read_replies(spark, sf_dir(table)), read_tweets(spark, sf_dir(table)))
    plain = lambda r: (*r[:6], r[6].replace(tzinfo=None))
    assert sorted(map(plain, found.collect())) == sorted(map(plain, want))


def test_a_long_chain_has_its_depth(spark):
    links = spark.range(1, 10_001).select(F.col("id").alias("post_id"), (F.col("id") - 1).alias("parent_id"))
    found = conversations.roots(links)
    assert found.where("root_id = 0 AND depth = post_id").count() == 10_000


def groups_by_all_pairs(rows):
    words = {}
    for r in rows:
        own = frozenset(w for w in re.split(r"\s+", r.text.lower()) if w and not w.startswith(("@", "http")))
        if len(own) >= 8:
            words[r.post_id] = own
    listed = defaultdict(list)
    for k, own in words.items():
        for w in own:
            listed[w].append(k)
    group = {k: k for k in words}

    def find(k):
        while group[k] != k:
            k = group[k]
        return k

    for k, own in words.items():
        for other, shared in Counter(j for w in own for j in listed[w] if j < k).items():
            if 10 * shared >= 7 * (len(own) + len(words[other]) - shared):
                a, b = sorted((find(k), find(other)))
                group[b] = a
    users, found = defaultdict(set), {}
    for r in rows:
        if r.post_id in words:
            found[r.post_id] = find(r.post_id)
            users[found[r.post_id]] |= {r.user_id} - {None}
    return {k: g for k, g in found.items() if len(users[g]) >= 3}


@pytest.mark.parametrize("table", ["sf0.001", "sf0.01", "odd"])
def test_campaigns_equal_all_pairs(spark, table):
    replies = read_replies(spark, sf_dir(table))
    found = {r.post_id: r.campaign_id for r in conversations.copied_reply_campaigns(replies).collect()}
    want = groups_by_all_pairs(replies.collect())
    assert found == want and found


def test_large_campaigns_hold_together(spark):
    """Made-up posts: 3,000 variants of one text, each with two words of its own."""
    base = F.lit(" ".join(f"word{k}" for k in range(30)))
    replies = spark.range(3000).select(
        F.col("id").alias("post_id"), (F.col("id") % 50).alias("user_id"),
        F.concat_ws(" ", base, F.concat(F.lit("a"), F.col("id")), F.concat(F.lit("b"), F.col("id") % 700)).alias("text"))
    found = conversations.copied_reply_campaigns(replies)
    assert found.where("campaign_id = 0").count() == 3000


def test_small_campaigns_among_many_posts_with_the_same_words(spark):
    """Made-up posts of 12 of 100 words, so that each word is in hundreds; 30 of them are copied twice with one word changed."""
    draw = random.Random(1)
    posts = [draw.sample(range(100), 12) for _ in range(3000)]
    posts += [[100 + k, *posts[n][1:]] for n in range(30) for k in range(2)]
    rows = [(k, k, " ".join(f"word{w}" for w in own)) for k, own in enumerate(posts)]
    found = conversations.copied_reply_campaigns(spark.createDataFrame(rows, "post_id long, user_id long, text string"))
    want = {k: k if k < 30 else (k - 3000) // 2 for k in (*range(30), *range(3000, 3060))}
    assert {r.post_id: r.campaign_id for r in found.collect()} == want


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_column_profile_equals_counting(spark, table):
    t = read_tweets(spark, sf_dir(table))
    values = defaultdict(list)

    def walk(kind, path, value):
        if kind.typeName() == "struct":
            for f in kind.fields:
                walk(f.dataType, f"{path}.{f.name}" if path else f.name, None if value is None else value[f.name])
        elif kind.typeName() == "array":
            for v in value or ():
                walk(kind.elementType, f"{path}[]", v)
            if not value:
                empty(kind.elementType, f"{path}[]")
        else:
            values[path].append(value)

    def empty(kind, path):
        if kind.typeName() == "struct":
            for f in kind.fields:
                empty(f.dataType, f"{path}.{f.name}")
        else:
            values[path] += []

    for r in t.collect():
        walk(t.schema, "", r)
    want = {}
    for path, own in values.items():
        filled = Counter(v for v in own if v is not None)
        want[path] = (filled.total(), len(own) - filled.total(), len(filled), max(filled.values(), default=0))
    assert {r.path: tuple(r[1:]) for r in profiles.column_profile(t).collect()} == want and len(want) == 21
    assert {tuple(r[1:]) for r in profiles.column_profile(t.limit(0)).collect()} == {(0, 0, 0, 0)}


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_weekly_lists_equal_counting(spark, table):
    t = read_tweets(spark, sf_dir(table))
    counts = defaultdict(Counter)
    for r in t.collect():
        try:
            at = dt.datetime.strptime(r.created_at, "%a %b %d %H:%M:%S %z %Y").astimezone(dt.timezone.utc).date()
        except ValueError:
            continue
        week, entities = at - dt.timedelta(at.weekday()), r.entities
        counts[week, "top_languages"][r.lang] += 1
        counts[week, "top_countries"][r.place and r.place.country] += 1
        counts[week, "top_hashtags"].update(h and h.text for h in (entities and entities.hashtags) or ())
        counts[week, "top_mentions"].update(m and m.name for m in (entities and entities.user_mentions) or ())
    ranked = {key: {label: (k + 1, n) for k, (label, n) in enumerate(sorted(
        ((x, n) for x, n in own.items() if x is not None), key=lambda x: (-x[1], x[0])))} for key, own in counts.items()}
    want = set()
    for (week, name), own in ranked.items():
        before = ranked.get((week - dt.timedelta(7), name), {})
        want |= {(week, name, k, label, n, *before.get(label, (None, 0))) for label, (k, n) in own.items()
                 if k <= profiles.WEEKLY_LISTS[name][0]}
    assert {tuple(r) for r in profiles.weekly_report_movers(t).collect()} == want


def test_ranks_run_over_range_borders(spark):
    rows = spark.range(5000).select((F.col("id") % 2).alias("g"), F.pmod(F.xxhash64("id"), F.lit(1000)).alias("v"), "id")
    found = rank_all(rows, [F.col("v").desc(), F.col("id")], ["g"]).collect()
    for g in (0, 1):
        own = sorted((r for r in found if r.g == g), key=lambda r: (-r.v, r.id))
        assert [r["rank"] for r in own] == list(range(1, 2501))
