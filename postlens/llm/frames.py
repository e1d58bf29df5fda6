"""Small helpers the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.session import checkpoint_root


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the cluster's shared checkpoint folder and read from there."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def with_text_results(docs: DataFrame, function: Callable[[list[str | None]], dict], schema: str,
                      keep: list[str] | None = None, rows: int = 500) -> DataFrame:
    """``docs`` with the columns that ``function`` makes from lists of up to ``rows`` texts.

    ``keep`` names the input columns to return (all by default); a new column replaces an
    input column of the same name.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    new = StructType.fromDDL(schema)
    kept = [c for c in (docs.columns if keep is None else keep) if c not in new.names]
    source = docs.select(*kept, F.col("text").alias("_text"))
    result = StructType(source.schema.fields[:-1] + new.fields)
    made = to_arrow_schema(new)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for low in range(0, whole.num_rows, rows):
                batch = whole.slice(low, rows)
                columns = function(batch.column(len(kept)).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    batch.columns[:-1] + [pa.array(columns[f.name], f.type) for f in made],
                    names=result.names)

    return source.mapInArrow(run, result)


def map_columns(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]],
                schema: str) -> DataFrame:
    """``mapInArrow`` for functions that yield dicts of equally long columns."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    target = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in function(batches):
            yield pa.RecordBatch.from_arrays(
                [c.cast(f.type) if isinstance(c := columns[f.name], pa.Array) else pa.array(c, f.type)
                 for f in target], schema=target)

    return df.mapInArrow(run, schema)


def seeded_sample(docs: DataFrame, rows: int, seed: int = 0) -> DataFrame:
    """At most ``rows`` rows of ``docs``, chosen by a seeded hash of ``doc_id``, one for each id.

    Only ids are sorted; the chosen ones, ``rows`` at most, are broadcast to fetch the
    other columns. Of several rows with one id any may be taken.
    """
    chosen = (docs.select("doc_id").where(F.col("doc_id").isNotNull()).distinct()
              .orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(rows))
    return docs.join(F.broadcast(chosen), "doc_id", "left_semi").dropDuplicates(["doc_id"])
