"""Landed payload files: content manifests, manifest verification and checksum-gated ingestion.

Payloads are rows of a table with a binary ``content`` column (what ``binaryFile`` gives
for files on storage). Hashing runs on the JVM (``sha2``) in the scan's own tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import strip

MANIFEST_COLUMNS = ("source_name", "run_id", "file", "url", "status_code", "bytes", "sha256", "rows", "fetched_at_utc")


def file_manifest(landed: DataFrame) -> DataFrame:
    """One row per payload: byte count, lower-case hex SHA-256 and fetch time."""
    return landed.select(
        "file_id", "relative_path", F.length("content").cast("long").alias("bytes"),
        F.sha2(F.col("content"), 256).alias("sha256"), F.col("fetched_at"),
    )


def data_lines(content) -> F.Column:
    """Newline-ended lines of a payload minus one header line."""
    text = F.col(content).cast("string") if isinstance(content, str) else content.cast("string")
    return (F.size(F.split(text, "\n")) - 2).cast("long")


def verify_manifest(manifest: DataFrame, landed: DataFrame) -> DataFrame:
    """Status of each distinct manifest entry against the landed files.

    ``missing`` (no file), ``modified`` (hash or byte count differs), ``wrong_rows`` (a
    recorded row count differs from the data lines), else ``ok``; the first failing status
    in that order wins, and repeated entries for one file count once (worst status).
    """
    entries = manifest.select(
        "source_name", "run_id", strip("file").alias("file"), "sha256", "bytes", "rows"
    ).distinct()
    files = landed.select(
        "source_name", "run_id", F.col("relative_path").alias("file"),
        F.sha2(F.col("content"), 256).alias("_actual"), F.length("content").cast("long").alias("_length"),
        data_lines("content").alias("_lines"),
    )
    joined = entries.join(files, ["source_name", "run_id", "file"], "left")
    rank = (
        F.when(F.col("_actual").isNull(), 1)
        .when((F.lower(F.col("sha256")) != F.col("_actual")) | (F.col("bytes") != F.col("_length")), 2)
        .when(F.col("rows").isNotNull() & (F.col("rows") != F.col("_lines")), 3)
        .otherwise(4)
    )
    worst = joined.groupBy("source_name", "run_id", "file").agg(F.min(rank).alias("r"))
    return worst.select(
        "source_name", "run_id", "file",
        F.element_at(F.array(F.lit("missing"), F.lit("modified"), F.lit("wrong_rows"), F.lit("ok")), F.col("r")).alias("status"),
    )


def classify_payloads(landed: DataFrame, manifest: DataFrame) -> DataFrame:
    """Outcome of admitting each landed payload, in fetch order (``fetched_at``, ``file_id``).

    ``rejected``: no pinned hash, or the pin differs from the content hash as text.
    ``unchanged``: the hash is already in the manifest for that source, or an earlier
    admitted payload of that source has it. ``stored`` otherwise. The first admitted payload
    per (source, hash) is found with a grouped minimum -- partial aggregation keeps a hash
    shared by many payloads cheap -- and joined back.
    """
    hashed = landed.select(
        "file_id", "source_name", "run_id", "relative_path", "url", "status_code", "fetched_at", "expected_sha256",
        F.sha2(F.col("content"), 256).alias("sha256"), F.length("content").cast("long").alias("bytes"),
    )
    admitted = hashed.where(F.col("expected_sha256").isNotNull() & (F.col("expected_sha256") == F.col("sha256")))
    first = admitted.groupBy("source_name", "sha256").agg(F.min(F.struct("fetched_at", "file_id")).alias("_first"))
    known = manifest.select("source_name", F.lower(strip("sha256")).alias("sha256")).distinct().withColumn("_known", F.lit(True))
    out = hashed.join(first, ["source_name", "sha256"], "left").join(known, ["source_name", "sha256"], "left")
    is_first = (F.col("_first.fetched_at") == F.col("fetched_at")) & (F.col("_first.file_id") == F.col("file_id"))
    outcome = (
        F.when(F.col("expected_sha256").isNull() | (F.col("expected_sha256") != F.col("sha256")), "rejected")
        .when(F.coalesce(F.col("_known"), F.lit(False)) | ~is_first, "unchanged")
        .otherwise("stored")
    )
    return out.select(
        "file_id", "source_name", "run_id", "relative_path", "url", "status_code", "fetched_at", "sha256", "bytes",
        outcome.alias("outcome"),
    )


def admit_payloads(landed: DataFrame, manifest: DataFrame, known: DataFrame | None, raw_table: str, manifest_table: str) -> DataFrame:
    """Append stored payloads with provenance to ``raw_table`` and one entry each to ``manifest_table``.

    ``known``: what ``manifest_table`` held before, if anything. Its payloads are not written
    again, so a second run on the same files writes nothing. Returns the outcomes, which
    tell what ``landed`` and ``manifest`` alone say.
    """
    outcomes = classify_payloads(landed, manifest).persist()
    stored = outcomes.where(F.col("outcome") == "stored")
    if known is not None:
        stored = stored.join(known.select("source_name", "sha256"), ["source_name", "sha256"], "left_anti")
    if stored.isEmpty():
        return outcomes
    payloads = stored.join(landed.select("file_id", "content"), "file_id")
    payloads.select(
        "source_name", "run_id", "relative_path", "url", "status_code", "fetched_at", "sha256", "bytes", "content"
    ).write.mode("append").partitionBy("source_name").parquet(raw_table)
    stored.select(
        "source_name", "run_id", F.col("relative_path").alias("file"), "url", "status_code", "bytes", "sha256",
        F.lit(None).cast("long").alias("rows"),
        F.date_format(F.col("fetched_at"), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("fetched_at_utc"),
    ).write.mode("append").parquet(manifest_table)
    return outcomes
