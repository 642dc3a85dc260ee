"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwatch.sources.storage import new_table_dir

#: Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: Parts into which each group of `number_rows` is divided, so no task sorts a whole group.
PARTS = 1024


def save(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write `df` below the session's shared folder and read it back: its lineage ends there,
    and what later jobs read does not depend on any executor staying alive."""
    path = new_table_dir(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def batch_rows(spark: SparkSession, rows: int) -> Iterator[None]:
    """Jobs that run inside send at most `rows` rows at once to Python; long texts then need less memory on both sides."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def number_rows(
    df: DataFrame, group: str, order: Sequence[str | Column], name: str, weight: Column | None = None, total: str = ""
) -> DataFrame:
    """Number the rows of each `group` (an integer column without nulls) from 0 without gaps.

    A group is divided by a hash of the `order` columns into PARTS parts; each part is
    numbered on its own and starts where the parts before it end, so a group that holds
    most rows is still spread over many tasks. Rows equal in all `order` columns are
    numbered in any order. With `weight`, column `total` also gets the sum of the weights
    of all rows of the group numbered before the row.
    """
    df = df.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(PARTS)).cast("int"))
    weight = F.lit(0) if weight is None else weight
    df = df.withColumn("_weight", weight.cast("long"))
    sizes = df.groupBy(group, "_part").agg(F.count("*").alias("_rows"), F.sum("_weight").alias("_sum"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        group,
        "_part",
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"),
        F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_sum_start"),
    )
    inside = Window.partitionBy(group, "_part").orderBy(*order)
    earlier = inside.rowsBetween(Window.unboundedPreceding, -1)
    numbered = df.withColumn("_at", F.row_number().over(inside) - 1).withColumn(
        "_sum_at", F.coalesce(F.sum("_weight").over(earlier), F.lit(0))
    )
    out = numbered.join(starts, [group, "_part"]).withColumn(name, F.col("_start") + F.col("_at"))
    if total:
        out = out.withColumn(total, F.col("_sum_start") + F.col("_sum_at"))
    return out.drop("_part", "_weight", "_start", "_sum_start", "_at", "_sum_at")
