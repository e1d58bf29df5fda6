"""A standing archive that nightly loads bring up to date: posts, author profiles, language counts.

The three tables stand in one folder with a common log. A load writes its tables to a new
folder and then adds one row to the log, which names that folder. So readers see all of a
load or nothing, and a load that was stopped half-way is simply run again. A load whose name
is in the log changes nothing.

A load writes the posts that it brings, merged with what the archive held of them, and lists
the rows that these replace. Readers leave out replaced rows. So a load writes as much as it
brings, however many posts the archive holds. Posts are kept in slices of neighbouring ids: as
ids follow time, a load looks for its posts in few slices.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from postlens.functions.dates import utc_date
from postlens.operators.authors import author_profiles, latest_profiles
from postlens.plans.archive import add_counts, lang_counts

REPORT = ("load_date DATE, deliveries BIGINT, new_posts BIGINT, repeated_posts BIGINT, "
          "new_authors BIGINT, archive_posts BIGINT")
LOG = f"load_no BIGINT, {REPORT}, folder STRING, slices ARRAY<BIGINT>"
#: Up to so many replaced rows are sent to every task that looks for them.
FEW_ROWS = 500_000


class StandingArchive:
    """The tables under ``folder``; one load at a time may write to them.

    ``slice_bits`` sets how many neighbouring ids a slice holds; by default about a day and
    a half of posts.
    """

    def __init__(self, spark: SparkSession, folder: str, slice_bits: int = 49):
        self.spark, self.folder, self.slice_bits = spark, folder.rstrip("/"), slice_bits

    def log(self) -> DataFrame:
        """One row for each finished load."""
        try:
            return self.spark.read.schema(LOG).parquet(f"{self.folder}/log")
        except AnalysisException:  # nothing loaded yet
            return self.spark.createDataFrame([], LOG)

    def _loads(self) -> list[Row]:
        return self.log().orderBy("load_no").collect()

    def _versions(self, loads: list[Row], wanted: set[int] | None = None) -> DataFrame | None:
        """Post rows of all loads with their ``load_no``, replaced ones too."""
        paths = [f"{self.folder}/{r.folder}/posts/slice={s}" for r in loads for s in r.slices if wanted is None or s in wanted]
        return self.spark.read.parquet(*paths) if paths else None

    def _table(self, state: Row | None, name: str) -> DataFrame | None:
        return self.spark.read.parquet(f"{self.folder}/{state.folder}/{name}") if state else None

    def _latest(self) -> Row | None:
        return self.log().orderBy(F.desc("load_no")).first()

    def posts(self) -> DataFrame | None:
        """Each post once: all columns of its latest delivery, its ``deliveries`` and its ``author_ids``."""
        loads = self._loads()
        if not loads:
            return None
        replaced = self.spark.read.parquet(*[f"{self.folder}/{r.folder}/replaced" for r in loads])
        return self._versions(loads).join(replaced, ["tweet_id", "load_no"], "left_anti").drop("load_no")

    def authors(self) -> DataFrame | None:
        """Each author's latest profile, as ``author_profiles`` gives it."""
        return self._table(self._latest(), "authors")

    def lang_counts(self) -> DataFrame | None:
        """Deliveries by language, null a group."""
        return self._table(self._latest(), "lang_counts")

    def load(self, load_date: date, rows: DataFrame) -> None:
        """Merge the deliveries ``rows`` into all tables, once for each ``load_date``; without rows, do nothing."""
        loads = self._loads()
        if any(r.load_date == load_date for r in loads):
            return
        state = loads[-1] if loads else None
        load_no = state.load_no + 1 if state else 0
        folder = f"loads/{load_date}-{uuid.uuid4().hex}"
        out = f"{self.folder}/{folder}"
        id_slice = F.shiftright("tweet_id", self.slice_bits)
        touched = {r.s for r in rows.select(id_slice.alias("s")).distinct().collect()}
        if not touched:
            return
        versions = self._versions(loads, touched)
        held = None if versions is None else self._held(versions, rows, f"{out}/replaced")
        if held is None:
            self.spark.createDataFrame([], "tweet_id BIGINT, load_no BIGINT").write.parquet(f"{out}/replaced")
        single = as_posts(rows)
        merged = merge_posts(single if held is None else single.unionByName(held))
        merged.withColumns({"load_no": F.lit(load_no).cast("long"), "slice": id_slice}).write.partitionBy("slice").parquet(f"{out}/posts")

        authors, counts = self._table(state, "authors"), self._table(state, "lang_counts")
        updates = author_updates(rows, None if held is None else author_posts(held))
        (updates if authors is None else latest_profiles(authors.unionByName(updates))).write.parquet(f"{out}/authors")
        added = lang_counts(rows)
        (added if counts is None else add_counts(counts, added)).write.parquet(f"{out}/lang_counts")

        def size(table: DataFrame | None) -> int:
            return 0 if table is None else table.count()

        deliveries = added.agg(F.sum("post_count")).first()[0]
        posts, repeated = (size(self.spark.read.parquet(f"{out}/{name}")) for name in ("posts", "replaced"))
        new_authors = size(self.spark.read.parquet(f"{out}/authors")) - size(authors)
        entry = (load_no, load_date, deliveries, posts - repeated, repeated, new_authors,
                 (state.archive_posts if state else 0) + posts - repeated, folder, sorted(touched))
        self.spark.createDataFrame([entry], LOG).coalesce(1).write.mode("append").parquet(f"{self.folder}/log")

    def _held(self, versions: DataFrame, rows: DataFrame, path: str) -> DataFrame:
        """The current rows of the posts that ``rows`` brings again; lists them under ``path``.

        Only ids are compared with the archive; whole rows are then fetched for those found.
        """
        (versions.select("tweet_id", "load_no").join(rows.select("tweet_id").distinct(), "tweet_id", "left_semi")
         .groupBy("tweet_id").agg(F.max("load_no").alias("load_no")).write.parquet(path))
        replaced = self.spark.read.parquet(path)
        few = replaced.count() <= FEW_ROWS
        return versions.join(F.broadcast(replaced) if few else replaced, ["tweet_id", "load_no"], "left_semi").drop("load_no")


def _order() -> Column:
    """The latest delivery comes last; ties as in ``dedup_posts``, then by a hash of the row."""
    return F.struct("received_at", F.col("lang").isNotNull(), F.coalesce("lang", F.lit("")), F.col("user.id").isNotNull(),
                    F.coalesce("user.id", F.lit(0)), F.xxhash64("created_at", "text", "retweeted_id", "place", "user", "entities"))


def merge_posts(posts: DataFrame) -> DataFrame:
    """One row per ``tweet_id``: the latest one's columns, all deliveries, all authors seen."""
    columns = [c for c in posts.columns if c not in ("deliveries", "author_ids")]
    return (posts.groupBy("tweet_id")
            .agg(F.max_by(F.struct(*columns), _order()).alias("latest"), F.sum("deliveries").alias("deliveries"),
                 F.array_distinct(F.flatten(F.collect_set("author_ids"))).alias("author_ids"))
            .select("latest.*", "deliveries", "author_ids"))


def as_posts(rows: DataFrame) -> DataFrame:
    """Each delivery as a row of the standing post table."""
    return rows.withColumns({"deliveries": F.lit(1).cast("long"), "author_ids": F.array_compact(F.array("user.id"))})


def author_posts(posts: DataFrame) -> DataFrame:
    """Each author with each post that named them: ``user_id, tweet_id``."""
    return posts.select(F.explode("author_ids").alias("user_id"), "tweet_id")


def author_updates(rows: DataFrame, held: DataFrame | None) -> DataFrame:
    """Profiles as of ``rows``; ``post_count`` leaves out posts that ``held`` (``user_id, tweet_id``) has."""
    profiles = author_profiles(rows)
    if held is None:
        return profiles
    pairs = rows.where(F.col("user.id").isNotNull()).select(F.col("user.id").alias("user_id"), "tweet_id").distinct()
    added = pairs.join(held, ["user_id", "tweet_id"], "left_anti").groupBy("user_id").agg(F.count(F.lit(1)).alias("post_count"))
    return profiles.drop("post_count").join(added, "user_id", "left").fillna(0, ["post_count"])


def load_by_day(archive: StandingArchive, rows: DataFrame) -> DataFrame:
    """Load ``rows`` into ``archive`` day by day, by UTC date of ``received_at``; returns the loads' report."""
    day = utc_date("received_at")
    for load_date, in rows.select(day).distinct().orderBy(day).collect():
        archive.load(load_date, rows.where(day == F.lit(load_date)))
    return archive.log().select(*[c.split()[0] for c in REPORT.split(", ")])
