import pytest

from postlens import jobs
from postlens.operators import analyses, relations
from tests.compare import assert_same
from tests.conftest import sf_dir

CASES = [
    ("top_languages", analyses.TOP_LANGUAGES_SQL, True),
    ("top_countries", analyses.TOP_COUNTRIES_SQL, True),
    ("top_hashtags", analyses.TOP_HASHTAGS_SQL, True),
    ("top_hashtag_by_country", analyses.TOP_HASHTAG_BY_COUNTRY_SQL, False),
    ("top3_hashtags_by_country", analyses.TOP3_HASHTAGS_BY_COUNTRY_SQL, False),
    ("verified_split", analyses.VERIFIED_SPLIT_SQL, False),
    ("verified_by_country", analyses.VERIFIED_BY_COUNTRY_SQL, False),
    ("verified_followers_by_language", analyses.VERIFIED_FOLLOWERS_BY_LANGUAGE_SQL, True),
    ("top_mentions", analyses.TOP_MENTIONS_SQL, True),
    ("top_language_by_country", analyses.TOP_LANGUAGE_BY_COUNTRY_SQL, False),
    ("users_per_year", analyses.USERS_PER_YEAR_SQL, True),
    ("users_per_year_in_zone", analyses.USERS_PER_YEAR_IN_ZONE_SQL, True),
    ("hashtag_occurrences", relations.HASHTAG_OCCURRENCES_SQL, False),
    ("country_hashtags", relations.COUNTRY_HASHTAGS_SQL, False),
    ("mention_occurrences", relations.MENTION_OCCURRENCES_SQL, False),
    ("country_verified", relations.COUNTRY_VERIFIED_SQL, False),
    ("country_languages", relations.COUNTRY_LANGUAGES_SQL, False),
    ("country_hashtag_counts", relations.COUNTRY_HASHTAG_COUNTS_SQL, False),
    ("country_language_counts", relations.COUNTRY_LANGUAGE_COUNTS_SQL, False),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, duck, sf, name, sql, ordered):
    got = getattr(jobs, name)(spark, sf_dir(sf))
    assert_same(got, duck(sf).sql(sql).df(), ordered=ordered)
