"""A profile of each column of a nested table, and the report's top lists week by week."""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.functions.dates import parse_created_at, utc_date
from postlens.operators.ranking import rank_all


def _field(name: str, struct: Column) -> Column:
    return struct[name]


def _labelled(values: dict[int | str, Column], key: str, name: str) -> Column:
    """The elements of all arrays as one array of structs ``key, name``; null arrays have none."""
    def pair(of: int | str, value: Column) -> Column:
        return F.struct(F.lit(of).alias(key), value.alias(name))

    return F.flatten(F.array(*[F.transform(F.coalesce(v, F.array().cast("array<string>")), partial(pair, of))
                               for of, v in values.items()]))


def _leaf_values(dt: T.DataType, path: str, value: Column, in_list: bool) -> Iterator[tuple[str, Column]]:
    """Each leaf path below ``value`` with an array of its values as text."""
    if isinstance(dt, T.StructType):
        for f in dt.fields:
            inner = F.transform(value, partial(_field, f.name)) if in_list else value[f.name]
            yield from _leaf_values(f.dataType, f"{path}.{f.name}", inner, in_list)
    elif isinstance(dt, T.ArrayType):
        elements = F.flatten(F.filter(value, lambda v: v.isNotNull())) if in_list else value
        yield from _leaf_values(dt.elementType, f"{path}[]", elements, True)
    else:
        yield path, (value if in_list else F.array(value)).cast("array<string>")


def column_profile(df: DataFrame) -> DataFrame:
    """``path, value_count, null_count, distinct_count, top_count`` for each leaf column of ``df``.

    Paths use dots, and ``[]`` for list elements. A leaf in a list has one value per element;
    null and empty lists have none. The table is read once: values are counted per leaf in
    each task before they are shuffled, so a value that most rows share costs no more.
    """
    leaves = [x for f in df.schema for x in _leaf_values(f.dataType, f.name, F.col(f.name), False)]
    places = df.sparkSession.createDataFrame([(k, path) for k, (path, _) in enumerate(leaves)], "leaf INT, path STRING")
    values = _labelled({k: v for k, (_, v) in enumerate(leaves)}, "leaf", "value")
    counts = (df.select(F.explode(values).alias("v")).groupBy("v.leaf", "v.value").agg(F.count(F.lit(1)).alias("n")))
    filled = F.col("value").isNotNull()
    profile = counts.groupBy("leaf").agg(
        F.sum(F.when(filled, F.col("n"))).alias("value_count"), F.sum(F.when(~filled, F.col("n"))).alias("null_count"),
        F.count_if(filled).alias("distinct_count"), F.max(F.when(filled, F.col("n"))).alias("top_count"))
    numbers = ("value_count", "null_count", "distinct_count", "top_count")
    return places.join(profile, "leaf", "left").select("path", *[F.coalesce(c, F.lit(0)).alias(c) for c in numbers])


#: The weekly lists: their length and the label or labels each post adds.
WEEKLY_LISTS = {
    "top_languages": (5, lambda: F.array("lang")),
    "top_countries": (5, lambda: F.array("place.country")),
    "top_hashtags": (10, lambda: F.col("entities.hashtags.text")),
    "top_mentions": (10, lambda: F.col("entities.user_mentions.name")),
}


def weekly_report_movers(t: DataFrame) -> DataFrame:
    """Each week's top languages, countries, hashtags and mentions, with place and count in the week before.

    Weeks run from Monday to Sunday in UTC by post time; posts without a readable time and
    null labels are left out. All labels of a week are ranked, so ``prev_rank`` is exact for
    labels outside last week's list too; it is null, and ``prev_value`` 0, if there were none.
    """
    day = utc_date(parse_created_at(F.col("created_at")))
    week = F.date_sub(day, F.weekday(day))
    labels = _labelled({name: of() for name, (_, of) in WEEKLY_LISTS.items()}, "analysis", "label")
    counts = (t.select(week.alias("week_start"), F.explode(labels).alias("l"))
              .where(F.col("week_start").isNotNull() & F.col("l.label").isNotNull())
              .groupBy("week_start", "l.analysis", "l.label").agg(F.count(F.lit(1)).alias("value")))
    ranked = rank_all(counts, [F.col("value").desc(), F.col("label")], ["week_start", "analysis"])
    length = F.coalesce(*[F.when(F.col("analysis") == name, n) for name, (n, _) in WEEKLY_LISTS.items()])
    before = ranked.select(F.date_add("week_start", 7).alias("week_start"), "analysis", "label",
                           F.col("rank").alias("prev_rank"), F.col("value").alias("prev_value"))
    return (ranked.where(F.col("rank") <= length).join(before, ["week_start", "analysis", "label"], "left")
            .select("week_start", "analysis", F.col("rank").cast("int").alias("rank"), "label", "value", "prev_rank",
                    F.coalesce("prev_value", F.lit(0)).alias("prev_value")))
