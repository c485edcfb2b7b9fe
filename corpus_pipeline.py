"""From raw documents to packed training sequences, in stages that each read the last one's table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.language import fit_languages, language_of
from tessera.llm.mixing import mix_documents
from tessera.llm.near_copies import group_near_copies
from tessera.llm.packing import pack
from tessera.llm.queries import documents, held_out, tokenizer_path
from tessera.llm.substrings import remove_repeated_passages
from tessera.llm.tables import temporary_tables, written


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a letter and add the language found in the others as ``lang_pred``.

    Without labelled documents to learn from, that language is ``und``, and all texts with letters stay.
    """
    model = fit_languages(docs.where(~held_out()))
    return docs.where(F.col("text").rlike(r"\p{L}")).withColumn("lang_pred", language_of(F.col("text"), model)["lang_pred"])


def one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-copies, once if its row is repeated.

    Different texts under one id are documents of their own: none is dropped for its id.
    """
    first = group_near_copies(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; a document of which nothing is left goes."""
    cut = remove_repeated_passages(docs).where("cut.n_words > cut.n_removed")
    text = F.col("cut.text")
    own = {"text": text, "n_chars": F.char_length(text).cast("long")}
    return cut.select(*[own.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents, some more than once, so that sources reach their target weights."""
    return mix_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place all tokens in sequences of 4096; ``tessera.llm.packing.sequences`` puts their ids together."""
    return pack(docs, tokenizer_path(), keep_ids=True)


STAGES = [
    ("language", known_language),
    ("near_copies", one_of_near_copies),
    ("repeated_passages", without_repeated_passages),
    ("mix", mixed_sources),
    ("pack", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``; each result is written before the next stage.

    Only the last result stays. What a stage wrote on its way goes when it ends, and its result
    when the next one has read it.
    """
    docs, kept = documents(spark, tables_dir), []
    for name, stage in STAGES:
        with temporary_tables(spark) as made:
            made += kept  # what this stage reads
            docs = written(stage(spark, docs, tables_dir), f"stage-{name}")
            kept = [made.pop()]
    return docs
