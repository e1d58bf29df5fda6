import pytest

from postlens import jobs
from postlens.operators import authors, hashtags, mentions, rollups, series
from tests.compare import assert_same
from tests.conftest import sf_dir

CASES = [
    ("account_dates", authors.ACCOUNT_DATES_SQL, False),
    ("dedup_posts", authors.DEDUP_POSTS_SQL, False),
    ("author_latest_profile", authors.AUTHOR_LATEST_PROFILE_SQL, False),
    ("most_active_authors", authors.MOST_ACTIVE_AUTHORS_SQL, True),
    ("distinct_authors_per_year", authors.DISTINCT_AUTHORS_PER_YEAR_SQL, True),
    ("verified_authors_by_country", authors.VERIFIED_AUTHORS_BY_COUNTRY_SQL, False),
    ("author_sessions", authors.AUTHOR_SESSIONS_SQL, False),
    ("hourly_hashtag_counts", hashtags.HOURLY_HASHTAG_COUNTS_SQL, False),
    ("hashtag_daily_growth", hashtags.HASHTAG_DAILY_GROWTH_SQL, False),
    ("hashtag_first_seen", hashtags.HASHTAG_FIRST_SEEN_SQL, False),
    ("hashtag_cooccurrence", hashtags.HASHTAG_COOCCURRENCE_SQL, False),
    ("country_hashtag_lift", hashtags.COUNTRY_HASHTAG_LIFT_SQL, False),
    ("retweet_cascades", mentions.RETWEET_CASCADES_SQL, False),
    ("country_posting_hours", rollups.COUNTRY_POSTING_HOURS_SQL, False),
    ("mention_edges", mentions.MENTION_EDGES_SQL, False),
    ("mutual_mentions", mentions.MUTUAL_MENTIONS_SQL, False),
    ("top_mentioned_accounts", mentions.TOP_MENTIONED_ACCOUNTS_SQL, True),
    ("top_retweeted_posts", mentions.TOP_RETWEETED_POSTS_SQL, True),
    ("verified_share_by_country", rollups.VERIFIED_SHARE_BY_COUNTRY_SQL, False),
    ("language_country_rollup", rollups.LANGUAGE_COUNTRY_ROLLUP_SQL, False),
    ("daily_posts_by_language", rollups.DAILY_POSTS_BY_LANGUAGE_SQL, False),
    ("late_arrivals_by_day", rollups.LATE_ARRIVALS_BY_DAY_SQL, False),
    ("posts_by_place_type", rollups.POSTS_BY_PLACE_TYPE_SQL, False),
    ("bar_series", series.BAR_SERIES_SQL, True),
    ("grouped_bar_series", series.GROUPED_BAR_SERIES_SQL, True),
    ("pie_shares", series.PIE_SHARES_SQL, True),
    ("line_series", series.LINE_SERIES_SQL, True),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, duck, sf, name, sql, ordered):
    got = getattr(jobs, name)(spark, sf_dir(sf))
    assert_same(got, duck(sf).sql(sql).df(), ordered=ordered)
