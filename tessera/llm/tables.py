"""Intermediate tables, word counts and running totals shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.layers import new_folder

#: A word: a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

_MADE: ContextVar[list[str] | None] = ContextVar("tables made for the running step", default=None)
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later steps then depend on replicated files instead of on shuffle files of executors
    that may be lost. The shuffle files of the write are freed as soon as it ends.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    if (made := _MADE.get()) is not None:
        made.append(path)
    before = spark.conf.get(_FREE_SHUFFLES, "false")
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[list[str]]:
    """Delete the tables that ``written`` makes inside this block when it ends.

    Gives the list of their folders; one that is taken off the list stays.
    """
    outer, made = _MADE.get(), []
    _MADE.set(made)
    try:
        yield made
    finally:
        _MADE.set(outer)
        for path in made:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Let the session send ``rows`` rows at a time to Python, not 10,000.

    Texts can be long, and all tasks of an executor hold a batch at once, twice over.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)


def n_words(text: Column) -> Column:
    """Words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def with_total_before(rows: DataFrame, key: str, order: list[str], amount: str, cells: int = 1024) -> DataFrame:
    """Add ``before``: the sum of ``amount`` over all earlier rows of the same ``key``.

    Rows of a key are ordered by a hash of ``order`` and then by ``order`` itself, so the
    order is a fixed shuffle. Each key is cut into ``cells`` ranges of that hash: a running
    sum inside every cell plus the total of the cells before it. So a key that holds most
    rows is worked on by up to ``cells`` tasks. ``key`` must not be null.
    """
    placed = rows.withColumn("_place", F.xxhash64(*order)).withColumn("_cell", F.pmod(F.shiftright("_place", 20), F.lit(cells)))
    inside = Window.partitionBy(key, "_cell").orderBy("_place", *order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(key).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    cell_totals = (
        placed.groupBy(key, "_cell").agg(F.sum(amount).alias("_sum"))
        .select(key, "_cell", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_cells_before"))
    )
    return (
        placed.withColumn("_inside", F.coalesce(F.sum(amount).over(inside), F.lit(0)))
        .join(cell_totals, [key, "_cell"])
        .withColumn("before", F.col("_cells_before") + F.col("_inside"))
        .drop("_place", "_cell", "_inside", "_cells_before")
    )
