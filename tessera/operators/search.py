"""Search by words: a stored index, and the best matches by relevance (BM25).

The index has a row for each word of each text, ordered by word, with the word's weight in that
text. For each word it also keeps the highest weights. They tell, before any text is looked at,
which score the last reported match has at least. Words that cannot reach it even together, such
as "of", then only add to texts that a rarer word has found, so their long lists are not scored
for every query.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Highest weights kept for each word. Queries for more matches score all their words in full.
LEADS = 100
#: Up to so many words, the words themselves are given to the scan, which then skips other parts of the index.
SCANNED_WORDS = 10
#: Scores are compared after rounding to 6 places.
_MARGIN = 1e-5


def words_of(text: str) -> Column:
    """Unbroken runs of letters and digits, as written; none for null."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)), F.array().cast("array<string>"))


def build_index(texts: DataFrame, write: Callable[[str, DataFrame], DataFrame]) -> dict[str, DataFrame]:
    """The tables of an index of ``texts`` (id, text): ``postings``, written by ``write``, and ``words``."""
    split = texts.select("id", words_of("text").alias("words")).withColumn("length", F.size("words"))
    n, mean = split.agg(F.count(F.lit(1)), F.avg("length")).first()
    counts = split.select("id", "length", F.explode("words").alias("word")).groupBy("id", "length", F.lower("word").alias("word")).agg(F.count(F.lit(1)).alias("f"))
    weight = 2.2 * F.col("f") / (F.col("f") + 1.2 * (0.25 + 0.75 * F.col("length") / F.lit(mean or 1.0)))
    ordered = counts.select("word", "id", weight.alias("weight")).repartitionByRange("word", "id").sortWithinPartitions("word", "id")
    postings = write("postings", ordered)
    place = F.row_number().over(Window.partitionBy("word").orderBy(F.desc("weight")))
    leads = postings.withColumn("place", place).where(F.col("place") <= LEADS).groupBy("word").agg(F.sort_array(F.collect_list("weight"), asc=False).alias("leads"))
    having = postings.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return {"words": having.join(leads, "word").select("word", F.log1p((n - F.col("n") + 0.5) / (F.col("n") + 0.5)).alias("rarity"), "leads")}


def search(postings: DataFrame, words: DataFrame, queries: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` best texts for each distinct ``query``: query, rank, id, score. Ties go to the smaller id."""
    asked = queries.select("query").distinct().select("query", F.explode(words_of("query")).alias("word")).select("query", F.lower("word").alias("word")).distinct()
    few = [r["word"] for r in asked.select("word").distinct().limit(SCANNED_WORDS + 1).collect()]
    if len(few) <= SCANNED_WORDS:
        postings, words = (t.where(F.col("word").isin(few)) for t in (postings, words))
    by_query = Window.partitionBy("query")
    most = F.col("rarity") * F.col("leads")[0]
    sure = F.coalesce(F.col("rarity") * F.get("leads", F.lit(top - 1)), F.lit(0.0))
    terms = asked.join(words, "word").select("query", "word", "rarity", most.alias("most"), sure.alias("sure")).select(
        "query", "word", "rarity", "most", (F.max("sure").over(by_query) - _MARGIN).alias("needed"),
        F.sum("most").over(by_query.orderBy("most", "word")).alias("together"),
    )
    terms = terms.withColumn("minor", F.col("together") < F.col("needed"))
    terms = terms.withColumn("minor_most", F.sum(F.when(F.col("minor"), F.col("most")).otherwise(0.0)).over(by_query))
    found = postings.join(terms.where("NOT minor"), "word").groupBy("query", "id", "needed", "minor_most").agg(F.sum(F.col("rarity") * F.col("weight")).alias("part"))
    found = found.where("part + minor_most >= needed").select("query", "id", "part")
    minor = terms.where("minor").select("query", "word", "rarity")
    added = found.select("query", "id").join(minor, "query").join(postings, ["word", "id"]).select("query", "id", F.col("rarity") * F.col("weight"))
    scores = found.union(added).groupBy("query", "id").agg(F.round(F.sum("part"), 6).alias("score"))
    rank = F.row_number().over(by_query.orderBy(F.desc("score"), "id"))
    return scores.withColumn("rank", rank).where(F.col("rank") <= top).select("query", "rank", "id", "score")
