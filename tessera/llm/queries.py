"""The corpus operators applied to whole tables: each takes a session and the tables' folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.language import fit_languages, language_of
from tessera.llm.mixing import plan_mix
from tessera.llm.near_copies import group_near_copies
from tessera.llm.packing import pack
from tessera.llm.quality import judge
from tessera.llm.sharding import shard_documents
from tessera.llm.substrings import remove_repeated_passages
from tessera.llm.suffixes import remove_repeated_bytes
from tessera.llm.vector_search import top_matches
from tessera.llm.vectors import fixed_point
from tessera.llm.whitening import fit_whitening, whiten


def held_out() -> Column:
    """One document in four, by a checksum of its id, is kept from the language model for tests."""
    return F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 4 == 2


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all documents takes from each, with sources at weights 1, 2, 3 in turn."""
    plan = plan_mix(documents(spark, tables_dir))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's bytes without the 100-byte strings found earlier."""
    cut = remove_repeated_bytes(documents(spark, tables_dir))
    return cut.select("row.doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans", F.sha2("cut.kept", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's words without the 20-word passages found earlier."""
    cut = remove_repeated_passages(documents(spark, tables_dir))
    words = F.regexp_replace(F.btrim("cut.text", F.lit(" \t\n\v\f\r")), r"[\x20\x09-\x0D]+", " ")
    return cut.select("row.doc_id", "cut.n_words", "cut.n_removed", F.sha2(F.encode(words, "UTF-8"), 256).alias("kept_sha256"))


def quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of each document and whether it passes the base limits and the cascade."""
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = judge(documents(spark, tables_dir), measures=measures).withColumn("base_failed", failed)
    return judged.select("doc_id", *measures, "base_failed", (~F.col("base_failed") & F.col("rejected_by").isNull()).alias("kept"), "rejected_by")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sequence and offset of every document's tokens, in sequences of 4096."""
    return pack(documents(spark, tables_dir), tokenizer_path())


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of each document, from a model fitted without the held-out ones."""
    docs = documents(spark, tables_dir)
    model = fit_languages(docs.where(~held_out()))
    return docs.select("doc_id", held_out().alias("held_out"), language_of(F.col("text"), model).alias("p")).select("doc_id", "held_out", "p.*")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash and the smallest id that links of at most two bits lead to."""
    groups = group_near_copies(documents(spark, tables_dir))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of eight and the slot in it of each document, with shards of nearly equal bytes."""
    placed = shard_documents(documents(spark, tables_dir))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/embeddings.parquet")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding on the first 16 components of all distinct ones, at unit variance; entries in steps of 1/64."""
    vectors = fixed_point(embeddings(spark, tables_dir), "embedding", 64, 1_000_000).select("vec_id", "x")
    fit = fit_whitening(vectors)
    explained = F.array(*[F.lit(float(e / fit.total)) for e in fit.variances]).cast("array<double>")
    return whiten(vectors, fit).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("place")).alias("explained"), F.lit(fit.identity_error).alias("identity_error"),
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten embeddings with the highest inner product for every hundredth one; entries in steps of 1/1024."""
    return top_matches(fixed_point(embeddings(spark, tables_dir), "embedding", 1024), F.col("vec_id") % 100 == 0)
