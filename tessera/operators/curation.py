"""Curation: match region labels to the gazetteer, derive metrics, hash records, quarantine ranges.

Region matching works on *distinct* labels, never on contract rows: labels and gazetteer
names are exploded into match keys and equi-joined, so the only non-equi step (alias
text inside a region name) runs between two lookup tables whose size is checked. The
per-label result then joins back to the contracts with a size-checked broadcast, which
also keeps a hot label (one region holding a large share of rows) from skewing a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.casts import round_half_even
from tessera.functions.hashing import record_hash
from tessera.functions.regions import region_keys
from tessera.functions.text import clean_text, join_codes, normalise, strip
from tessera.operators.joins import checked_broadcast

DELAY_STATUS = "On-Going"
PROGRESS_RANGE = (0.0, 100.0)
DEFAULT_AS_OF = date(2026, 1, 22)

RENAMED_COLUMNS = {"status": "status_name", "budget_php": "project_cost", "progress_pct": "physical_accomplishment"}

# Curated contract columns, in output order.
CURATED_COLUMNS = (
    "contract_id", "contract_name", "description", "category", "infra_type", "status_name",
    "procurement_status_code", "region", "region_psgc_code", "region_psgc_name", "region_matches_psgc",
    "implementing_office", "infra_year", "program_name", "source_of_funds", "funding_instrument",
    "project_cost", "abc_php", "award_amount_php", "award_savings_php", "award_to_abc_pct",
    "physical_accomplishment", "start_date", "completion_date", "contract_effectivity_date",
    "expiry_date", "date_of_award", "latitude", "longitude", "contractor_count", "is_joint_venture",
    "bidder_count", "is_delayed", "delay_as_of_date", "warning_codes", "source_name", "source_revision",
    "raw_run_id", "pipeline_run_id", "_ingested_at_utc", "staged_at_utc", "processed_at_utc", "record_hash",
)
# Columns left out of the record hash: warnings, run ids and processing times.
HASH_EXCLUDED = (
    "warning_codes", "raw_run_id", "pipeline_run_id", "_ingested_at_utc", "staged_at_utc",
    "processed_at_utc", "record_hash",
)
HASH_COLUMNS = tuple(c for c in CURATED_COLUMNS if c not in HASH_EXCLUDED)

REGION_AMBIGUOUS = "W_REGION_AMBIGUOUS_IN_PSGC"
REGION_UNMATCHED = "W_REGION_NOT_IN_PSGC"
PROGRESS_CODE = "Q_PROGRESS_OUT_OF_RANGE"
ORPHAN_CODE = "Q_ORPHAN_CONTRACT_ID"


class EmptyGazetteerError(ValueError):
    """The gazetteer has no row at the requested level."""


def gazetteer_level(gazetteer: DataFrame, level: str = "Reg", check: bool = True) -> DataFrame:
    """Rows of one geographic level with trimmed code and name; an empty result is an error."""
    regions = gazetteer.where(strip("geographic_level") == F.lit(level)).select(
        strip("psgc_code").alias("psgc_code"), strip("name").alias("region_name")
    )
    if check and regions.limit(1).count() == 0:
        raise EmptyGazetteerError(f"no gazetteer rows at level {level!r}")
    return regions


def match_labels(labels: DataFrame, regions: DataFrame, aliases: DataFrame | None) -> DataFrame:
    """Match distinct labels (column ``region_label``) to regions.

    Candidates share any region key. Only a label with no candidate falls back to its alias:
    regions whose normalised name contains the alias target. One distinct candidate is
    ``matched``, several ``ambiguous``, none ``unmatched``; code and name only when matched.
    """
    regions = checked_broadcast(regions)
    label_keys = labels.select("region_label", F.explode(region_keys("region_label")).alias("key"))
    region_key_rows = regions.select("psgc_code", "region_name", F.explode(region_keys("region_name")).alias("key"))
    by_key = (
        label_keys.join(region_key_rows, "key")
        .select("region_label", "psgc_code", "region_name")
        .distinct()
    )
    no_key = labels.join(by_key.select("region_label").distinct(), "region_label", "left_anti")
    if aliases is not None:
        # Alias targets against region names: two lookup tables, both checked small.
        alias_candidates = (
            checked_broadcast(aliases.select(normalise("alias").alias("alias_key"), normalise("target").alias("target_key")))
            .join(regions.select("psgc_code", "region_name", normalise("region_name").alias("name_key")),
                  F.col("name_key").contains(F.col("target_key")))
            .select("alias_key", "psgc_code", "region_name")
        )
        by_alias = (
            no_key.withColumn("alias_key", normalise("region_label"))
            .join(checked_broadcast(alias_candidates), "alias_key")
            .select("region_label", "psgc_code", "region_name")
            .distinct()
        )
        candidates = by_key.unionByName(by_alias)
    else:
        candidates = by_key
    per_label = candidates.groupBy("region_label").agg(
        F.count(F.lit(1)).alias("n"), F.min("psgc_code").alias("code"), F.min("region_name").alias("name")
    )
    return (
        labels.join(per_label, "region_label", "left")
        .select(
            "region_label",
            F.when(F.col("n") == 1, F.col("code")).alias("psgc_code"),
            F.when(F.col("n") == 1, F.col("name")).alias("psgc_name"),
            F.when(F.col("n") == 1, "matched").when(F.col("n") > 1, "ambiguous").otherwise("unmatched").alias("match_status"),
        )
    )


def distinct_labels(contracts: DataFrame, column: str = "region") -> DataFrame:
    return contracts.select(F.col(column).alias("region_label")).where(F.col("region_label").isNotNull()).distinct()


def enrich_regions(contracts: DataFrame, matches: DataFrame) -> DataFrame:
    """Add ``region_psgc_code``, ``region_psgc_name``, ``region_matches_psgc`` and ``_region_warning``.

    A left join on the label: no row is dropped or repeated (labels are distinct in ``matches``).
    """
    m = checked_broadcast(
        matches.select(
            F.col("region_label").alias("_label"),
            F.col("psgc_code").alias("region_psgc_code"),
            F.col("psgc_name").alias("region_psgc_name"),
            F.col("match_status").alias("_match_status"),
        )
    )
    joined = contracts.join(m, contracts["region"] == m["_label"], "left").drop("_label")
    return joined.withColumns(
        {
            "region_matches_psgc": F.coalesce(F.col("_match_status") == "matched", F.lit(False)),
            "_region_warning": F.when(F.col("region").isNull(), F.lit(None))
            .when(F.col("_match_status") == "ambiguous", F.lit(REGION_AMBIGUOUS))
            .when(F.coalesce(F.col("_match_status"), F.lit("unmatched")) == "unmatched", F.lit(REGION_UNMATCHED)),
        }
    ).drop("_match_status")


def award_savings(abc: Column, award: Column) -> Column:
    return F.when(abc.isNotNull() & award.isNotNull(), abc - award)


def award_to_abc_pct(abc: Column, award: Column) -> Column:
    """award / abc * 100, rounded half to even at 4 places, when abc > 0."""
    return F.when(abc.isNotNull() & award.isNotNull() & (abc > 0), round_half_even(award / abc * F.lit(100.0), 4))


def delay_flag(status: Column, expiry: Column, progress: Column, as_of: date) -> Column:
    """On-Going, expiry strictly before ``as_of`` and progress below 100; unknown is false."""
    return F.coalesce((status == DELAY_STATUS) & (expiry < F.lit(as_of)) & (progress < 100), F.lit(False))


def progress_out_of_range(progress: Column) -> Column:
    return F.coalesce((progress < PROGRESS_RANGE[0]) | (progress > PROGRESS_RANGE[1]), F.lit(False))


def merge_codes(existing: Column, new_codes: Column) -> Column:
    """Sorted, de-duplicated union of a pipe-joined list and a code array; null when empty."""
    old = F.filter(F.split(F.coalesce(existing, F.lit("")), r"\|"), lambda p: p != "")
    merged = F.array_sort(F.array_distinct(F.concat(old, F.coalesce(new_codes, F.array().cast("array<string>")))))
    return join_codes(merged)


@dataclass(frozen=True)
class CurationContext:
    processed_at: datetime
    pipeline_run_id: str | None = None
    as_of: date = DEFAULT_AS_OF


def enriched_contracts(staged: DataFrame, matches: DataFrame, ctx: CurationContext) -> DataFrame:
    """Staged contracts with every curated column, before the progress quarantine."""
    out = enrich_regions(staged.withColumnsRenamed(RENAMED_COLUMNS), matches)
    abc, award = F.col("abc_php"), F.col("award_amount_php")
    out = out.withColumns(
        {
            "award_savings_php": award_savings(abc, award),
            "award_to_abc_pct": award_to_abc_pct(abc, award),
            "is_delayed": delay_flag(F.col("status_name"), F.col("expiry_date"), F.col("physical_accomplishment"), ctx.as_of),
            "delay_as_of_date": F.lit(ctx.as_of).cast("date"),
            "warning_codes": merge_codes(F.col("warning_codes"), F.array_compact(F.array(F.col("_region_warning")))),
            "processed_at_utc": F.lit(ctx.processed_at).cast("timestamp"),
            "_out_of_range": progress_out_of_range(F.col("physical_accomplishment")),
        }
    )
    if ctx.pipeline_run_id is not None:
        out = out.withColumn("pipeline_run_id", F.lit(ctx.pipeline_run_id))
    return out.withColumn("record_hash", record_hash(out, HASH_COLUMNS))


@dataclass
class CurationResult:
    enriched: DataFrame
    contracts: DataFrame
    quarantine: DataFrame
    members: DataFrame
    member_quarantine: DataFrame
    region_table: DataFrame


def curate_contracts(
    staged: DataFrame,
    members: DataFrame,
    regions: DataFrame,
    aliases: DataFrame | None,
    ctx: CurationContext,
    materialize=None,
) -> CurationResult:
    """Staged contracts and members -> curated tables, quarantines and the region match table.

    ``materialize`` (for example ``DataFrame.checkpoint``) is applied to the enriched frame
    that all outputs read, so they share one computation and a short lineage.
    """
    matches = match_labels(distinct_labels(staged), regions, aliases)
    enriched = enriched_contracts(staged, matches, ctx)
    if materialize is not None:
        enriched = materialize(enriched)
    curated = enriched.where(~F.col("_out_of_range")).select(*CURATED_COLUMNS)
    rejected = enriched.where(F.col("_out_of_range")).select(
        F.lit(PROGRESS_CODE).alias("error_codes"),
        *CURATED_COLUMNS,
        F.lit(ctx.processed_at).cast("timestamp").alias("quarantined_at_utc"),
    )
    kept_keys = curated.select("contract_id", "region_psgc_code")
    all_keys = enriched.select("contract_id")
    member_curated = members.join(kept_keys, "contract_id", "inner").withColumn(
        "processed_at_utc", F.lit(ctx.processed_at).cast("timestamp")
    )
    member_orphans = members.join(all_keys, "contract_id", "left_anti").select(
        F.lit(ORPHAN_CODE).alias("error_codes"), *members.columns
    )
    label_counts = staged.groupBy(F.col("region").alias("region_label")).agg(F.count(F.lit(1)).alias("contracts"))
    region_table = matches.join(label_counts, "region_label", "left").withColumn(
        "contracts", F.coalesce(F.col("contracts"), F.lit(0)).cast("long")
    )
    return CurationResult(enriched, curated, rejected, member_curated, member_orphans, region_table)


def member_fates(members: DataFrame, staged_keys: DataFrame, quarantined_keys: DataFrame) -> DataFrame:
    """Classify member rows: ``kept`` (parent staged), ``dropped`` (only a quarantined parent), else ``orphan``."""
    staged_k = staged_keys.select(F.col("contract_id").alias("_sk")).distinct().withColumn("_staged", F.lit(True))
    quarantined_k = quarantined_keys.select(F.col("contract_id").alias("_qk")).distinct().withColumn("_quarantined", F.lit(True))
    joined = members.join(staged_k, members["contract_id"].eqNullSafe(staged_k["_sk"]), "left").join(
        quarantined_k, members["contract_id"].eqNullSafe(quarantined_k["_qk"]), "left"
    )
    return joined.select(
        *members.columns,
        F.when(F.col("_staged"), "kept").when(F.col("_quarantined"), "dropped").otherwise("orphan").alias("fate"),
    )


__all__ = [
    "CURATED_COLUMNS",
    "HASH_COLUMNS",
    "CurationContext",
    "curate_contracts",
    "gazetteer_level",
    "match_labels",
    "enrich_regions",
    "clean_text",
]
