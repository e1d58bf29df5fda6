"""Fixed schemas for posts.

Reading JSON with a fixed schema avoids an inference pass over the whole input and
keeps nested access stable: if every ``place`` in a file were null, inference would
type it as a string and ``place.country`` would fail.
"""

from pyspark.sql import types as T

CORRUPT_COLUMN = "_corrupt_record"

_HASHTAG = T.StructType([T.StructField("text", T.StringType())])

# The layout the ten standard analyses read: eight leaf fields, all nullable. Follower
# counts are read as doubles, since collectors may write them as 3.0.
REPORT_POST_SCHEMA = T.StructType([
    T.StructField("lang", T.StringType()),
    T.StructField("place", T.StructType([T.StructField("country", T.StringType())])),
    T.StructField("user", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("verified", T.BooleanType()),
        T.StructField("followers_count", T.DoubleType()),
        T.StructField("created_at", T.StringType()),
    ])),
    T.StructField("entities", T.StructType([
        T.StructField("hashtags", T.ArrayType(_HASHTAG)),
        T.StructField("user_mentions", T.ArrayType(
            T.StructType([T.StructField("name", T.StringType())]))),
    ])),
    T.StructField(CORRUPT_COLUMN, T.StringType()),
])

# The full layout of a landed line: a post, a deletion notice or a rate-limit notice.
# Only the fields whose type the post layout fixes are strictly typed (post id,
# author id, follower count, verified flag, the place and author objects, and the two
# entity lists); everything else is read as text so that an odd value elsewhere does
# not mark the whole line corrupt.
LANDED_LINE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("timestamp_ms", T.StringType()),
    T.StructField("place", T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("place_type", T.StringType()),
    ])),
    T.StructField("user", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("screen_name", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("verified", T.BooleanType()),
        T.StructField("followers_count", T.DoubleType()),
        T.StructField("created_at", T.StringType()),
    ])),
    T.StructField("entities", T.StructType([
        T.StructField("hashtags", T.ArrayType(_HASHTAG)),
        T.StructField("user_mentions", T.ArrayType(T.StructType([
            T.StructField("id", T.StringType()),
            T.StructField("screen_name", T.StringType()),
            T.StructField("name", T.StringType()),
        ]))),
    ])),
    T.StructField("retweeted_status", T.StringType()),
    T.StructField("delete", T.StringType()),
    T.StructField("limit", T.StringType()),
    T.StructField(CORRUPT_COLUMN, T.StringType()),
])
