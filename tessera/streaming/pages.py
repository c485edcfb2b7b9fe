"""Incremental upsert of API page records with Structured Streaming.

Stored pages are read as a file stream. Each micro-batch writes, per contract id, the record
of greatest ``(fetched_at, page_id, record_position)`` among its own pages, so its cost does not
grow with the table. The table is the latest record per id over all batches. A batch has a
folder named after its id: replayed after a failure it writes the same rows there again, and
the checkpoint makes a restart neither lose nor repeat pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import clean_text
from tessera.operators.partitioning import spread
from tessera.operators.store import read_if_there
from tessera.sources.pages import page_records, record_leaves

KEYED_COLUMNS = ("contract_id", "budget", "status", "run_id", "fetched_at", "page_id", "record_position")


def latest_records(pages: DataFrame) -> DataFrame:
    """Per trimmed non-empty contract id, the record of the latest (fetched_at, page_id, position)."""
    pages = spread(pages)
    recs = page_records(pages).where(F.col("page_kind") == "records")
    recs = recs.join(pages.select("page_id", "run_id", "fetched_at"), "page_id")
    leaves = F.map_filter(record_leaves("record_raw"), lambda name, _: name.isin("budget", "status"))
    recs = recs.withColumn("_leaves", leaves)
    rows = recs.select(
        clean_text("contract_id").alias("contract_id"),
        F.try_element_at("_leaves", F.lit("budget")).alias("budget"),
        F.try_element_at("_leaves", F.lit("status")).alias("status"),
        "run_id", "fetched_at", "page_id", "record_position",
    ).where(F.col("contract_id").isNotNull())
    return latest_per_contract(rows)


def latest_per_contract(records: DataFrame) -> DataFrame:
    order = F.struct("fetched_at", "page_id", "record_position")
    best = records.groupBy("contract_id").agg(F.max_by(F.struct(*KEYED_COLUMNS[1:]), order).alias("r"))
    return best.select("contract_id", *[F.col(f"r.{c}").alias(c) for c in KEYED_COLUMNS[1:]])


def run_page_stream(spark: SparkSession, pages_dir: str, pages_glob: str, table_root: str, checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Process every stored page not yet processed (``availableNow``) and return the keyed table."""
    schema = spark.read.option("pathGlobFilter", pages_glob).parquet(pages_dir).schema
    stream = (
        spark.readStream.schema(schema)
        .option("pathGlobFilter", pages_glob)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(pages_dir)
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        latest_records(batch).write.mode("overwrite").parquet(f"{table_root}/batch={batch_id}")

    query = stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    batches = read_if_there(spark, table_root)
    if batches is None:
        return spark.createDataFrame([], "contract_id string, budget string, status string, run_id string, fetched_at timestamp")
    return latest_per_contract(batches).select("contract_id", "budget", "status", "run_id", "fetched_at")
