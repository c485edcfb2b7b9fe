"""Publishing layers: checksummed table writes, date partitions, slices and load audits.

Every write goes to a folder of its own; a manifest with row counts and file checksums is
written last and marks the write as finished. Checksums are computed by reading the
written files back with the ``binaryFile`` source, in parallel on the executors.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Callable
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.loading import LOAD_COLUMNS, load_constraints

HIVE_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
AUDIT_MESSAGE_LIMIT = 2000


class SliceNotFoundError(LookupError):
    """The requested partition slice has no files."""


class ChecksumError(ValueError):
    """A written file no longer matches its manifest."""


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables: the session's checkpoint folder.

    On a cluster it must be configured (``spark.checkpoint.dir``). Only a local-mode session
    without one gets a fresh temporary folder, as in tests.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if folder is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-work-"))
        else:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before writing layers")
        folder = sc.getCheckpointDir()
    return folder.replace("file:", "", 1) if folder.startswith("file:/") else folder


def new_folder(spark: SparkSession, name: str) -> str:
    return f"{work_root(spark).rstrip('/')}/{name}/{uuid.uuid4().hex}"


def run_folder(spark: SparkSession, tables_dir: str, layer: str, run_id: str) -> str:
    """The one home of a layer of a run, the same in every session: finished work is found again."""
    root = spark.conf.get("spark.checkpoint.dir", None) or work_root(spark)
    source = hashlib.sha256(tables_dir.encode()).hexdigest()[:16]
    return f"{root.rstrip('/')}/layers/{source}/{layer}/{run_id}"


def file_checksums(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Path, bytes and SHA-256 of every data file under ``path`` (names starting with _ or . skipped)."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .load(path)
    )
    return files.select(F.col("path"), F.col("length").alias("bytes"), F.sha2(F.col("content"), 256).alias("sha256"))


def content_digest(df: DataFrame, columns=None) -> DataFrame:
    """Order-independent digest of a table: count and xor-free sum of per-row hashes, one row."""
    cols = columns or df.columns
    h = F.xxhash64(*[F.col(f"`{c}`") for c in cols])
    return df.agg(F.count(F.lit(1)).alias("rows"), F.sum(h.cast("decimal(38,0)")).cast("string").alias("digest"))


def finished_tables(spark: SparkSession, root: str) -> DataFrame | None:
    """The recorded tables of a layer that was published before, as ``unchanged``; None if it was not."""
    manifest = _read_if_exists(spark, f"{root}/manifest")
    return None if manifest is None or manifest.isEmpty() else manifest.select("table_name", "rows", F.lit("unchanged").alias("status"))


def publish_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str, rebuild: bool = False) -> DataFrame:
    """Write each table under ``root/<name>`` and the manifest last under ``root/manifest``.

    A root whose manifest exists is finished: without ``rebuild`` nothing is written and
    the recorded rows come back as ``unchanged``.
    """
    if not rebuild and (finished := finished_tables(spark, root)) is not None:
        return finished
    manifest_path = f"{root}/manifest"
    # An empty manifest: a rebuild that breaks off leaves an unfinished layer, not a mixed one.
    spark.createDataFrame([], "table_name string, rows long, status string").write.mode("overwrite").parquet(manifest_path)
    rows = []
    for name, df in tables.items():
        path = f"{root}/{name}"
        df.write.mode("overwrite").parquet(path)
        count = spark.read.parquet(path).count()
        rows.append((name, count, path))
    listing = spark.createDataFrame(rows, "table_name string, rows long, path string")
    sums = file_checksums(spark, [path for _, _, path in rows]).withColumn(
        "table_name", F.regexp_extract(F.col("path"), r"([^/]+)/[^/]+$", 1)
    )
    per_table = sums.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes"),
        F.sha2(F.array_join(F.array_sort(F.collect_list("sha256")), ","), 256).alias("files_sha256"),
    )
    manifest = listing.join(per_table, "table_name", "left").withColumn("status", F.lit("written"))
    manifest.write.mode("overwrite").parquet(manifest_path)
    return spark.read.parquet(manifest_path).select("table_name", "rows", "status")


def _read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def with_start_partition(curated: DataFrame) -> DataFrame:
    return curated.withColumns(
        {"start_year": F.year("start_date").cast("int"), "start_month": F.month("start_date").cast("int")}
    )


def partition_counts(curated: DataFrame) -> DataFrame:
    """Rows per (start year, start month); null dates form the (null, null) partition."""
    return with_start_partition(curated).groupBy("start_year", "start_month").agg(F.count(F.lit(1)).alias("rows"))


def write_partitions(spark: SparkSession, curated: DataFrame, home: str) -> str:
    """Write curated rows by start year and month, ordered by key, and return their folder.

    The folder below ``home`` is named for the digest of the rows: equal input is written
    once, and new input never overwrites what others read. A large month is split over
    tasks; null dates go to Spark's default partition. File checksums are recorded, and rows
    per partition last, which marks the folder as finished.
    """
    digest = content_digest(curated.select("contract_id", "record_hash")).first()
    root = f"{home}/{digest['rows']}-{digest['digest']}"
    if _read_if_exists(spark, f"{root}/manifest") is not None:
        return root
    order = ("start_year", "start_month", "contract_id")
    parts = with_start_partition(curated).repartitionByRange(*order).sortWithinPartitions(*order)
    parts.write.mode("overwrite").partitionBy("start_year", "start_month").parquet(f"{root}/data")
    file_checksums(spark, f"{root}/data").write.mode("overwrite").parquet(f"{root}/files")
    counts = spark.read.parquet(f"{root}/data").groupBy("start_year", "start_month").agg(F.count(F.lit(1)).alias("rows"))
    total = counts.agg(F.sum("rows")).first()[0] or 0
    if total != digest["rows"]:
        raise ChecksumError(f"partitions hold {total} rows, input had {digest['rows']}")
    counts.write.mode("overwrite").parquet(f"{root}/manifest")
    return root


def partition_slice(spark: SparkSession, root: str, year: int, month: int | None = None) -> DataFrame:
    """Rows of one start year, or one year and month, after checking the slice's files.

    The filter is on partition columns, so only that slice's folders are read. An absent
    slice is an error, and so is a file that was changed, added or lost since it was written.
    The partition columns are not returned.
    """
    inside, cond = f"/data/start_year={year}/", F.col("start_year") == year
    if month is not None:
        inside, cond = f"{inside}start_month={month}/", cond & (F.col("start_month") == month)
    recorded = spark.read.parquet(f"{root}/files").where(F.col("path").contains(inside)).select("path", "sha256")
    if recorded.isEmpty():
        raise SliceNotFoundError(f"no partition for year {year}" + (f" month {month}" if month else ""))
    found = file_checksums(spark, f"{root}{inside}").select("path", "sha256")
    damaged = recorded.unionByName(found).groupBy("path", "sha256").count().where("count <> 2").select("path").distinct().count()
    if damaged:
        raise ChecksumError(f"{damaged} files of the slice differ from what was written")
    return spark.read.parquet(f"{root}/data").where(cond).drop("start_year", "start_month")


def load_slice_with_audit(
    spark: SparkSession,
    partitions_root: str,
    load: Callable[[DataFrame], dict[str, int]],
    audit_path: str,
    year: int,
    month: int | None,
    loaded_at: datetime,
) -> DataFrame:
    """Pass the loadable rows of one slice to ``load``, which returns counts, and append and return one audit row.

    A failure is audited, then raised.
    """
    try:
        checked = load_constraints(partition_slice(spark, partitions_root, year, month).select(*LOAD_COLUMNS))
        rows_read, quarantined = checked.agg(F.count(F.lit(1)), F.count_if(~F.col("loadable"))).first()
        counts = load(checked.where(F.col("loadable")).select(*LOAD_COLUMNS))
        audit = (year, month, rows_read, counts["inserted"], counts["updated"], quarantined, "success", None)
        error = None
    except Exception as exc:
        audit = (year, month, 0, 0, 0, 0, "failed", str(exc)[:AUDIT_MESSAGE_LIMIT])
        error = exc
    row = spark.createDataFrame(
        [audit],
        "load_year int, load_month int, rows_read long, records_inserted long, records_updated long, "
        "records_quarantined long, status string, error_message string",
    ).withColumn("loaded_at_utc", F.lit(loaded_at).cast("timestamp"))
    row.write.mode("append").parquet(audit_path)
    if error is not None:
        raise error
    return row
