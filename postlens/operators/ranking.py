"""Grouped counts, global top-k and per-group top-n.

Ties are broken by label ascending (binary, which is code-point order), nulls last, so
every ranking is deterministic.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.session import checkpoint_root


def _as_list(x) -> list:
    return [x] if isinstance(x, str) else list(x)


def count_by(df: DataFrame, keys, name: str, counted: str | None = None) -> DataFrame:
    """Group by ``keys`` and count non-null values of ``counted`` (default: the last key).

    Counting the key itself keeps a null group whose count is 0, instead of letting the
    null group win a ranking when most rows lack the key.
    """
    keys = _as_list(keys)
    return df.groupBy(*keys).agg(F.count(counted or keys[-1]).alias(name))


def ordering(metric: str, labels: Sequence[str] | str, metric_nulls_last: bool = False) -> list:
    metric_order = F.col(metric).desc_nulls_last() if metric_nulls_last else F.col(metric).desc()
    return [metric_order] + [F.col(c).asc_nulls_last() for c in _as_list(labels)]


def top_k(df: DataFrame, metric: str, labels, k: int) -> DataFrame:
    """The first ``k`` rows by ``metric`` descending, then labels ascending, nulls last.

    Planned as TakeOrderedAndProject: each partition keeps its own k best rows, so no
    full sort or large shuffle happens.
    """
    return df.orderBy(*ordering(metric, labels)).limit(k)


def top_n_per_group(df: DataFrame, group, metric: str, labels, n: int = 1,
                    rank_col: str = "rn") -> DataFrame:
    """Number rows within each group by ``metric`` descending, labels ascending; keep rn <= n.

    Spark plans a partial WindowGroupLimit before the shuffle, so at most n rows per
    group and map task cross the network even when one group is very large.
    """
    w = Window.partitionBy(*_as_list(group)).orderBy(*ordering(metric, labels))
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def rank_all(df: DataFrame, order: Sequence[Column], group: Sequence[str] = (), name: str = "rank") -> DataFrame:
    """``df`` with each row's place (from 1) in ``order``, among all rows or those of its ``group``.

    A window would sort a whole group in one task. Here rows are sorted into ranges over
    all tasks, and a row's place is its place in its range plus the rows of its group in
    earlier ranges, known from one row per range and group. ``group`` columns must not be
    null; rows that ``order`` leaves tied are numbered in any order.
    """
    checkpoint_root(df.sparkSession)
    keys, ranges = list(group), int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by = [F.col(k).asc() for k in keys] + list(order)
    # Row ids hold the range in their upper bits; the checkpoint keeps them the same for both uses.
    placed = (df.repartitionByRange(ranges, *by).sortWithinPartitions(*by)
              .withColumn("_row", F.monotonically_increasing_id())
              .withColumn("_range", F.shiftright("_row", 33)).checkpoint(eager=True))
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    runs = (placed.groupBy(*keys, "_range").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows"))
            .withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0))).drop("_rows"))
    return (placed.join(runs, [*keys, "_range"])
            .withColumn(name, F.col("_row") - F.col("_first") + F.col("_before") + 1)
            .select(*df.columns, name))
