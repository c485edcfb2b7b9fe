"""Stored layers, which know what they were made from, and keyed targets, which loads build on.

A layer is a set of tables in a folder named for a fingerprint of its inputs. The same inputs find
it again, in any session; changed ones give a new folder and leave readers of the old one alone.
A note written last marks a layer as complete.

A target is cut into buckets by key. A load writes only the buckets in which a row changes, into
new folders, and then a list of the folders that make up the new version.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.layers import work_root
from tessera.operators.loading import TARGET_COLUMNS, hash_upsert, upsert_counts

#: Part of every fingerprint. Raise it when the rules that make a layer change.
RULES = 1
BUCKETS = 64
#: A column whose distinct values take more than this is written as it is. Looking up each new text costs more than it saves.
DICTIONARY_BYTES = 1 << 16


def digest(*parts: object) -> str:
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:24]


def files_fingerprint(spark: SparkSession, *paths: str) -> str:
    """Changes with the name, size or time of any file under ``paths``. File contents are not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    row = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return digest(*files.agg(F.count(F.lit(1)), F.sum(row), F.sum("length")).first())


def store_root(spark: SparkSession, *names: str) -> str:
    """A folder that is the same in every session with the same checkpoint folder."""
    root = spark.conf.get("spark.checkpoint.dir", None) or work_root(spark)
    return "/".join([root.rstrip("/"), "store", *names])


def read_if_there(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


@dataclass(frozen=True)
class Layer:
    """``inputs`` is the fingerprint of what it was made from; ``new`` tells if this call wrote it."""

    spark: SparkSession
    root: str
    inputs: str
    new: bool

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}")


@contextmanager
def split_methods(spark: SparkSession) -> Iterator[None]:
    """Let Spark cut the generated code of wide projections into methods that Java compiles.

    Java leaves methods of more than 8000 bytes interpreted, which makes typing a contract take twice as long.
    """
    name, own = "spark.sql.codegen.hugeMethodLimit", "8000"
    before = spark.conf.get(name)
    spark.conf.set(name, own)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def stored_layer(spark: SparkSession, name: str, inputs: str, build: Callable[[Callable[[str, DataFrame], DataFrame]], dict[str, DataFrame]], rebuild: bool = False) -> Layer:
    """The complete layer made from ``inputs``, or the result of ``build``, written table by table.

    ``build`` gets a function that writes a table of the layer at once and returns the written
    copy, for what the other tables are made from. Two sessions that build a layer at the same
    time each write their own; later ones agree on one of them.
    """
    inputs = digest(RULES, inputs)
    home = store_root(spark, name, inputs)
    complete = None if rebuild else read_if_there(spark, f"{home}/*/complete")
    if complete is not None:
        return Layer(spark, complete.agg(F.min("root")).first()[0], inputs, False)
    root = f"{home}/{uuid.uuid4().hex}"

    def write(table: str, df: DataFrame) -> DataFrame:
        df.write.option("parquet.dictionary.page.size", DICTIONARY_BYTES).parquet(f"{root}/{table}")
        return spark.read.parquet(f"{root}/{table}")

    with split_methods(spark):
        tables = build(write)
        with ThreadPoolExecutor(max(1, len(tables))) as pool:
            for job in [pool.submit(inheritable_thread_target(spark)(write), *table) for table in tables.items()]:
                job.result()
    spark.createDataFrame([(root,)], "root string").coalesce(1).write.parquet(f"{root}/complete")
    return Layer(spark, root, inputs, True)


def note_refresh(spark: SparkSession, tables_dir: str, run_id: str, layers: dict[str, Layer]) -> None:
    """Note which layers a refresh of ``tables_dir`` ended with, unless the last note says the same."""
    home = store_root(spark, "refreshes", digest(tables_dir))
    last, known = _last_note(spark, home)
    rows = sorted((step, layer.root, layer.inputs) for step, layer in layers.items())
    if rows != sorted((r["step"], r["root"], r["inputs"]) for r in known):
        notes = spark.createDataFrame([(last + 1, run_id, *row) for row in rows], "number int, run_id string, step string, root string, inputs string")
        notes.coalesce(1).write.parquet(f"{home}/{last + 1}")


def _last_note(spark: SparkSession, home: str) -> tuple[int, list]:
    notes = read_if_there(spark, f"{home}/*")
    if notes is None:
        return 0, []
    last = notes.agg(F.max("number")).first()[0]
    return last, notes.where(F.col("number") == last).collect()  # one row per step


def last_refresh(spark: SparkSession, tables_dir: str) -> dict[str, Layer] | None:
    """The layers of the last refresh of ``tables_dir`` by step, None before the first."""
    _, notes = _last_note(spark, store_root(spark, "refreshes", digest(tables_dir)))
    return {r["step"]: Layer(spark, r["root"], r["inputs"], False) for r in notes} or None


def _bucket(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


@dataclass(frozen=True)
class Target:
    """A keyed table with one row per contract. One job at a time may load it."""

    spark: SparkSession
    home: str
    first: DataFrame

    @classmethod
    def named(cls, spark: SparkSession, name: str, tables_dir: str) -> Target:
        """The target ``name`` that began as the table ``load_target`` of ``tables_dir``."""
        path = f"{tables_dir.rstrip('/')}/load_target.parquet"
        return cls(spark, store_root(spark, "targets", name, files_fingerprint(spark, path)), spark.read.parquet(path))

    def _folders(self) -> tuple[int, dict[int, str]]:
        """The latest version and the folder of each of its buckets."""
        versions = read_if_there(self.spark, f"{self.home}/versions/*")
        if versions is None:
            return 0, {}
        latest = versions.agg(F.max("version")).first()[0]
        return latest, {r["bucket"]: r["folder"] for r in versions.where(F.col("version") == latest).collect()}  # one row per bucket

    def rows(self) -> DataFrame:
        """The target after the last load."""
        version, folders = self._folders()
        return self.spark.read.parquet(*folders.values()) if version else self.first.select(*TARGET_COLUMNS)

    def load(self, batch: DataFrame, pipeline_run_id: str, loaded_at: datetime) -> tuple[DataFrame, dict[str, int]]:
        """Upsert ``batch`` and return the outcome of every key, and how many were inserted, updated and unchanged.

        Only buckets with an inserted or updated row are written; without one, nothing is.
        """
        version, folders = self._folders()
        outcomes = hash_upsert(batch, self.rows(), pipeline_run_id, loaded_at)
        own = f"{self.home}/loads/{uuid.uuid4().hex}"
        outcomes.withColumn("bucket", _bucket("contract_id")).write.parquet(f"{own}/outcomes")
        outcomes = self.spark.read.parquet(f"{own}/outcomes")
        counts = upsert_counts(outcomes).first().asDict()
        changed = outcomes.where(F.col("outcome").isin("inserted", "updated")).select("bucket").distinct()
        touched = {r["bucket"] for r in changed.collect()} if folders else set(range(BUCKETS))
        if counts["inserted"] + counts["updated"]:
            new = outcomes.where(F.col("bucket").isin(*touched)).select(*TARGET_COLUMNS, "bucket")
            new.repartition("bucket").write.partitionBy("bucket").parquet(f"{own}/rows")
            present = {r["bucket"] for r in outcomes.select("bucket").distinct().collect()}
            folders |= {b: f"{own}/rows/bucket={b}" for b in touched & present}
            listed = self.spark.createDataFrame([(version + 1, b, f) for b, f in folders.items()], "version int, bucket int, folder string")
            listed.coalesce(1).write.parquet(f"{self.home}/versions/{version + 1}")
        return outcomes.drop("bucket"), counts
