"""Regional bulletins: award amounts as the regions publish them, one comma-separated file each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.casts import parse_number
from tessera.functions.text import clean_text

SOURCE = "regional_bulletin"
HEADER = "contract_id,amount,region,note"


def bulletin_lines(landed: DataFrame) -> DataFrame:
    """Every line below the header of each bulletin, and each bulletin that cannot be used as one row.

    ``problem`` says why a line or bulletin is left out and is null for the others. ``line`` counts
    from 1 for the header; it is null for a bulletin. An empty end of a file is no line.
    """
    lines = F.split(F.col("content").cast("string"), "\n", -1)
    files = landed.where(F.col("source_name") == SOURCE).select(
        "file_id", "fetched_at", lines.alias("lines"),
        F.when(~F.equal_null("expected_sha256", F.sha2("content", 256)), "hash_not_as_pinned").when(~F.equal_null(F.get(lines, F.lit(0)), F.lit(HEADER)), "other_header").alias("unusable"),
    )
    rows = files.where("unusable IS NULL").select("file_id", "fetched_at", F.size("lines").alias("n"), F.posexplode("lines").alias("place", "text"))
    rows = rows.where("place > 0 AND NOT (place = n - 1 AND text = '')").withColumn("fields", F.split("text", ",", -1))
    contract_id = clean_text(F.get("fields", F.lit(0)))
    problem = F.when(F.size("fields") != 4, "not_four_fields").when(contract_id.isNull(), "no_contract_id")
    read = rows.select(
        "file_id", "fetched_at", (F.col("place") + 1).alias("line"), contract_id.alias("contract_id"),
        parse_number(F.get("fields", F.lit(1))).value.alias("amount"), problem.alias("problem"),
    )
    left_out = files.where("unusable IS NOT NULL").select("file_id", "fetched_at", F.col("unusable").alias("problem"))
    return read.unionByName(left_out, allowMissingColumns=True)


def check_awards(lines: DataFrame, tagged: DataFrame) -> DataFrame:
    """The latest bulletin amount of each contract against its award in a staged run.

    ``tagged``: all rows of the run with their quarantine codes in ``_errors``.
    """
    latest = F.max_by("amount", F.struct("fetched_at", "file_id", "line"))
    listed = lines.where("problem IS NULL").groupBy("contract_id").agg(latest.alias("bulletin_amount"))
    kept = F.size("_errors") == 0
    run = tagged.groupBy("contract_id").agg(F.bool_or(kept).alias("kept"), F.max(F.when(kept, F.col("award_amount_php"))).alias("award_amount"))
    ours, theirs = F.col("award_amount"), F.col("bulletin_amount")
    outcome = (
        F.when(F.col("kept").isNull(), "unknown").when(~F.col("kept"), "quarantined").when(ours.isNull() | theirs.isNull(), "no_amount")
        .when(F.abs(ours - theirs) <= 1e-6 * F.greatest(F.lit(1.0), F.abs(ours)), "same").otherwise("differs")
    )
    return listed.join(run, "contract_id", "left").select("contract_id", outcome.alias("outcome"), "bulletin_amount", "award_amount")
