"""Named queries over the contract tables. Each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds one Parquet table per name (``contract_snapshot.parquet``,
``psgc_gazetteer.parquet``, ...). Lineage times are derived from the data (the run id's
own timestamp), never from the clock, so a rerun returns the same rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import casts
from tessera.functions.nested import nested_to_json, same_values, value_text
from tessera.functions.parties import dedupe_members, parse_members, rebuild_winner_names
from tessera.functions.regions import region_keys
from tessera.functions.text import clean_text, join_codes, strip
from tessera.operators import curation as cur
from tessera.operators import staging as st
from tessera.operators import store
from tessera.operators.partitioning import spread
from tessera.operators.partitioning import stored as materialize
from tessera.plans.frames import one_call, shared_plan
from tessera.sources.contracts import contract_scan as gate_columns
from tessera.sources.contracts import latest_run_scan as scan_latest
from tessera.sources.contracts import read_table, schema_problems

AS_OF = cur.DEFAULT_AS_OF

# Reference SQL (DuckDB, tables registered as views under their names) for queries whose
# result plain SQL can state; tests compare the Spark queries with them.
CLEANED_TEXT_VALUES_SQL = r"""
WITH v AS (
  SELECT DISTINCT 'description' AS source_column, description AS raw FROM contract_snapshot
  UNION SELECT DISTINCT 'category', category FROM contract_snapshot
  UNION SELECT DISTINCT 'status', status FROM contract_snapshot
  UNION SELECT DISTINCT 'region', region FROM contract_snapshot
  UNION SELECT DISTINCT 'province', province FROM contract_snapshot
)
SELECT source_column, raw, NULLIF(regexp_replace(raw, '^\s+|\s+$', '', 'g'), '') AS cleaned
FROM v WHERE raw IS NOT NULL
"""

BOOLEAN_WORD_VALUES_SQL = r"""
WITH v AS (
  SELECT DISTINCT 'verified' AS source_column, CAST(verified AS VARCHAR) AS raw FROM contract_snapshot
  UNION SELECT DISTINCT 'isVerifiedByDpwh', CAST(isVerifiedByDpwh AS VARCHAR) FROM contract_snapshot
  UNION SELECT DISTINCT 'isVerifiedByPublic', CAST(isVerifiedByPublic AS VARCHAR) FROM contract_snapshot
  UNION SELECT DISTINCT 'isLive', CAST(isLive AS VARCHAR) FROM contract_snapshot
  UNION SELECT DISTINCT 'hasImages', CAST(hasImages AS VARCHAR) FROM contract_snapshot
), w AS (SELECT source_column, raw, lower(NULLIF(regexp_replace(raw, '^\s+|\s+$', '', 'g'), '')) AS t FROM v)
SELECT source_column, raw,
  CASE WHEN t IN ('true', 't', '1', 'yes') THEN true WHEN t IN ('false', 'f', '0', 'no') THEN false END AS value,
  (t IS NOT NULL AND t NOT IN ('true', 't', '1', 'yes', 'false', 'f', '0', 'no')) AS bad
FROM w
"""

WHOLE_YEAR_VALUES_SQL = r"""
WITH v AS (SELECT DISTINCT infraYear AS raw FROM contract_snapshot WHERE infraYear IS NOT NULL),
t AS (SELECT raw, replace(NULLIF(regexp_replace(raw, '^\s+|\s+$', '', 'g'), ''), ',', '') AS s FROM v),
n AS (SELECT raw, s, CASE WHEN regexp_full_match(s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(s AS DOUBLE) END AS x FROM t)
SELECT raw,
  CASE WHEN x = round(x) THEN CAST(x AS BIGINT) END AS value,
  (s IS NOT NULL AND x IS NULL) OR (x IS NOT NULL AND x <> round(x)) AS bad
FROM n
"""

REPEATED_AND_BLANK_KEYS_SQL = r"""
WITH latest AS (SELECT source_name, max(run_id) AS run_id FROM contract_snapshot GROUP BY source_name),
r AS (
  SELECT coalesce(NULLIF(regexp_replace(c.contractId, '^\s+|\s+$', '', 'g'), ''), '') AS k
  FROM contract_snapshot c JOIN latest l ON c.source_name = l.source_name AND c.run_id = l.run_id
),
counts AS (SELECT k, count(*) AS n FROM r GROUP BY k)
SELECT k AS contract_key, 'Q_MISSING_CONTRACT_ID' AS code, n AS rows FROM counts WHERE k = ''
UNION ALL
SELECT k, 'Q_DUPLICATE_CONTRACT_ID', n FROM counts WHERE k <> '' AND n > 1
"""

LATEST_RUN_ROWS_SQL = r"""
WITH latest AS (SELECT source_name, max(run_id) AS run_id FROM contract_snapshot GROUP BY source_name)
SELECT c.source_name, c.run_id, c.contractId, c.status
FROM contract_snapshot c JOIN latest l ON c.source_name = l.source_name AND c.run_id = l.run_id
"""

REGION_LEVEL_ROWS_SQL = r"""
SELECT regexp_replace(psgc_code, '^\s+|\s+$', '', 'g') AS psgc_code,
       regexp_replace(name, '^\s+|\s+$', '', 'g') AS region_name
FROM psgc_gazetteer
WHERE regexp_replace(geographic_level, '^\s+|\s+$', '', 'g') = 'Reg'
ORDER BY psgc_code
"""

def raw_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "contract_snapshot")


def latest_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shared_plan(spark, tables_dir, "latest_raw", lambda: spread(scan_latest(gate_columns(raw_snapshot(spark, tables_dir)))))


def latest_run_id(spark: SparkSession, tables_dir: str) -> str:
    # One tiny aggregate over a single column; the value is a lineage parameter.
    return raw_snapshot(spark, tables_dir).agg(F.max("run_id")).first()[0]


def staging_context(spark: SparkSession, tables_dir: str) -> st.StagingContext:
    def build():
        run_id = latest_run_id(spark, tables_dir)
        return st.StagingContext(staged_at=st.run_time_of(run_id), environ=None)

    return shared_plan(spark, tables_dir, "staging_context", build)


def typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shared_plan(spark, tables_dir, "typed", lambda: st.typed_frame(latest_raw(spark, tables_dir)))


def staged_layer(spark: SparkSession, tables_dir: str, rebuild: bool = False) -> store.Layer:
    """The stored staging tables of the latest run: contracts, members, quarantine, summary and tagged rows."""

    def build(write) -> dict[str, DataFrame]:
        ctx = staging_context(spark, tables_dir)
        t = write("tagged", st.tag_rules(st.with_key_flags(typed(spark, tables_dir))))
        return {
            "contracts": st.staged_contracts(t, ctx), "members": st.staged_members(t, ctx), "quarantine": st.staging_quarantine(t, ctx),
            "summary": st.staging_summary(t), "code_counts": st.code_counts(t),
        }

    def layer() -> store.Layer:
        return store.stored_layer(spark, "staged", store.files_fingerprint(spark, f"{tables_dir}/contract_snapshot.parquet"), build, rebuild)

    return shared_plan(spark, tables_dir, "staged_layer", layer)


def tagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staged_layer(spark, tables_dir).table("tagged")


def staging(spark: SparkSession, tables_dir: str) -> st.StagingResult:
    layer = staged_layer(spark, tables_dir)
    return st.StagingResult(*[layer.table(name) for name in ("tagged", "contracts", "members", "quarantine")])


def regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cur.gazetteer_level(read_table(spark, tables_dir, "psgc_gazetteer"), "Reg")


def aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "region_aliases")


def curated_layer(spark: SparkSession, tables_dir: str, as_of: date = AS_OF) -> store.Layer:
    """The stored curation tables of the staged layer, named like the parts of ``CurationResult``."""

    def build(write) -> dict[str, DataFrame]:
        staged = staging(spark, tables_dir)
        cctx = cur.CurationContext(processed_at=staging_context(spark, tables_dir).staged_at, as_of=as_of)
        result = cur.curate_contracts(
            staged.contracts, staged.members, regions(spark, tables_dir), aliases(spark, tables_dir), cctx, materialize=lambda df: write("enriched", df)
        )
        return {name: getattr(result, name) for name in CURATED_TABLES}

    def layer() -> store.Layer:
        lookups = store.files_fingerprint(spark, *[f"{tables_dir}/{t}.parquet" for t in ("psgc_gazetteer", "region_aliases")])
        return store.stored_layer(spark, "curated", store.digest(staged_layer(spark, tables_dir).inputs, lookups, as_of), build)

    return shared_plan(spark, tables_dir, f"curated_layer:{as_of.isoformat()}", layer)


CURATED_TABLES = ("contracts", "quarantine", "members", "member_quarantine", "region_table")


def curation(spark: SparkSession, tables_dir: str, as_of: date = AS_OF) -> cur.CurationResult:
    layer = curated_layer(spark, tables_dir, as_of)
    return cur.CurationResult(*[layer.table(name) for name in ("enriched", *CURATED_TABLES)])


# ---------------------------------------------------------------- staging jobs


@one_call
def stage_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept staged contracts of the latest raw run (typed, checked, one row per contract)."""
    return staging(spark, tables_dir).contracts.select(
        "contract_id", "status", "region", "budget_php", "abc_php", "award_amount_php", "progress_pct",
        "start_date", "completion_date", "expiry_date", "infra_year", "contractor_count", "is_joint_venture",
        "bidder_count",
    )


@one_call
def staging_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the latest run with a quarantine code, raw values kept."""
    q = staging(spark, tables_dir).quarantine
    return q.select(F.col("contractId").alias("contract_id_raw"), "error_codes", "status", "abc", "startDate")


@one_call
def staged_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct member of each kept contract."""
    m = staging(spark, tables_dir).members
    return m.select(
        "contract_id", "member_position", "display_name", "contractor_name", "former_name",
        "contractor_source_id", "has_revoked_marker", "name_truncated",
    )


@one_call
def typed_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (raw row, parse code) of the latest run."""
    t = tagged(spark, tables_dir).withColumn("contract_id_raw", F.col("_raw.contractId"))
    return st.rule_rows(t, ["typed_projection"], "contract_id_raw")


@one_call
def tag_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted error and warning codes of every raw row of the latest run."""
    t = tagged(spark, tables_dir)
    return t.select(
        F.col("_raw.contractId").alias("contract_id_raw"),
        join_codes(F.col("_errors")).alias("error_codes"),
        join_codes(F.col("_warnings")).alias("warning_codes"),
    )


@one_call
def key_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged keys with the number of raw rows carrying each key code."""
    keyed = tagged(spark, tables_dir)
    rows = st.rule_rows(keyed.withColumn("contract_key", F.coalesce(F.col("contract_id"), F.lit(""))), ["key_rules"], "contract_key")
    return rows.groupBy("contract_key", "code").agg(F.count(F.lit(1)).alias("rows"))


@one_call
def quarantine_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Side of every raw row: ``quarantine`` when it has an error code, else ``kept``."""
    t = tagged(spark, tables_dir)
    return t.select(
        F.col("_raw.contractId").alias("contract_id_raw"),
        F.when(F.size("_errors") > 0, "quarantine").otherwise("kept").alias("side"),
        join_codes(F.col("_errors")).alias("error_codes"),
    )


@one_call
def lineage_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lineage of the kept staged contracts."""
    c = staging(spark, tables_dir).contracts
    return c.select("contract_id", "source_name", "source_revision", "raw_run_id", "pipeline_run_id", "staged_at_utc")


def _kept_rule_rows(spark: SparkSession, tables_dir: str, group: str) -> DataFrame:
    t = st.kept_rows(tagged(spark, tables_dir))
    return st.rule_rows(t, [group], "contract_id")


@one_call
def domain_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status, progress and negative-amount warnings of kept contracts."""
    return _kept_rule_rows(spark, tables_dir, "domain_rules")


@one_call
def coordinate_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partial and out-of-country coordinate warnings of kept contracts."""
    return _kept_rule_rows(spark, tables_dir, "coordinate_rules")


@one_call
def date_order_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date-order warnings of kept contracts."""
    return _kept_rule_rows(spark, tables_dir, "date_order_rules")


@one_call
def contractor_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contractor and winner-name warnings of kept contracts."""
    return _kept_rule_rows(spark, tables_dir, "contractor_rules")


@one_call
def rule_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per code: errors over all rows, warnings over kept rows only."""
    return st.code_counts(tagged(spark, tables_dir))


@one_call
def status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept staged rows per status (null as ``Missing``), largest first."""
    c = staging(spark, tables_dir).contracts
    return (
        c.groupBy(F.coalesce(F.col("status"), F.lit("Missing")).alias("status"))
        .agg(F.count(F.lit(1)).alias("contracts"))
        .orderBy(F.desc("contracts"), F.asc("status"))
    )


# ---------------------------------------------------------------- column parsers


def _distinct_values(raw: DataFrame, columns, keep_null: bool = False) -> DataFrame:
    types = {f.name: f.dataType for f in raw.schema.fields}
    parts = []
    for c in columns:
        text = value_text(c, types[c]) if isinstance(types[c], T.BooleanType) else F.col(c).cast("string")
        if isinstance(types[c], T.BooleanType):
            text = F.when(F.col(c), "true").when(~F.col(c), "false")
        part = raw.select(F.lit(c).alias("source_column"), text.alias("raw"))
        if not keep_null:
            part = part.where(F.col("raw").isNotNull())
        parts.append(part)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


@one_call
def clean_text_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw text values of five text columns with their cleaned form."""
    vals = _distinct_values(raw_snapshot(spark, tables_dir), ["description", "category", "status", "region", "province"])
    return vals.select("source_column", "raw", clean_text("raw").alias("cleaned"))


@one_call
def parse_number_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct amount texts with their parsed value and bad flag."""
    vals = _distinct_values(raw_snapshot(spark, tables_dir), ["abc", "awardAmount"])
    p = casts.parse_number("raw")
    return vals.select("source_column", "raw", p.value.alias("value"), p.bad.alias("bad"))


@one_call
def parse_integer_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct year texts with their whole-number value and bad flag."""
    vals = raw_snapshot(spark, tables_dir).select(F.col("infraYear").alias("raw")).where(F.col("raw").isNotNull()).distinct()
    p = casts.parse_integer("raw")
    return vals.select("raw", p.value.alias("value"), p.bad.alias("bad"))


@one_call
def parse_datetime_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct date and date-time texts with their parse result and flags."""
    cols = list(st.DATE_COLUMNS) + list(st.TIMESTAMP_COLUMNS)
    vals = _distinct_values(raw_snapshot(spark, tables_dir), cols)
    vals, p = casts.parse_datetime_frame(vals, "raw")
    return vals.select(
        "source_column", "raw", p.value.alias("parsed"), F.to_date(p.value).alias("as_date"),
        p.bad.alias("bad"), p.used_alternate.alias("used_alternate"), p.placeholder.alias("placeholder"),
    )


@one_call
def parse_bool_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct boolean-like values (null included) with their three-valued parse."""
    vals = _distinct_values(raw_snapshot(spark, tables_dir), list(st.BOOL_COLUMNS), keep_null=True)
    p = casts.parse_bool("raw")
    return vals.select("source_column", "raw", p.value.alias("value"), p.bad.alias("bad"))


@one_call
def nested_json_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical JSON and element count of the three list columns, per latest-run row with an id."""
    raw = latest_raw(spark, tables_dir).where(clean_text("contractId").isNotNull())
    types = {f.name: f.dataType for f in raw.schema.fields}
    parts = []
    for c in st.NESTED_COLUMNS:
        text, count = nested_to_json(c, types[c])
        parts.append(raw.select(F.col("contractId").alias("contract_id_raw"), F.lit(c).alias("source_column"), text.alias("json"), count.alias("count")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@one_call
def same_values_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (copy, original) value pairs of the copy columns and whether they agree."""
    raw = latest_raw(spark, tables_dir)
    types = {f.name: f.dataType for f in raw.schema.fields}
    parts = []
    for copy, original in st.DUPLICATE_COLUMNS.items():
        parts.append(
            raw.select(
                F.lit(copy).alias("copy_column"),
                value_text(copy, types[copy]).alias("copy_value"),
                value_text(original, types[original]).alias("original_value"),
                same_values(copy, original, types[copy], types[original]).alias("agree"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def _contractor_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_snapshot(spark, tables_dir).select("contractor").where(F.col("contractor").isNotNull()).distinct()


@one_call
def explode_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every member of every distinct party string, before de-duplication."""
    vals = _contractor_values(spark, tables_dir)
    m = vals.select("contractor", F.explode(parse_members("contractor")).alias("m"))
    return m.select(
        "contractor", F.col("m.position").alias("position"), F.col("m.member_raw").alias("member_raw"),
        F.col("m.display_name").alias("display_name"), F.col("m.contractor_name").alias("contractor_name"),
        F.col("m.former_name").alias("former_name"), F.col("m.source_id").alias("source_id"),
        F.col("m.revoked").alias("revoked"), F.col("m.truncated").alias("truncated"),
    )


@one_call
def dedupe_member_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member count, joint-venture and repeat flags of each distinct party string."""
    vals = _contractor_values(spark, tables_dir).withColumn("_all", parse_members("contractor"))
    vals = vals.withColumn("_kept", dedupe_members(F.col("_all")))
    return vals.select(
        "contractor",
        F.size("_kept").cast("long").alias("contractor_count"),
        (F.size("_kept") > 1).alias("is_joint_venture"),
        (F.size("_kept") != F.size("_all")).alias("had_repeat"),
    )


@one_call
def rebuild_winner_name_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuilt winner names of each distinct (party string, winner names) pair."""
    pairs = (
        raw_snapshot(spark, tables_dir)
        .select("contractor", F.col("winnerNames").alias("winner_names"))
        .where(F.col("contractor").isNotNull())
        .distinct()
    )
    rebuilt = F.coalesce(rebuild_winner_names(dedupe_members(parse_members("contractor"))), F.lit(""))
    pairs = pairs.withColumn("rebuilt", rebuilt)
    trimmed = F.coalesce(strip("winner_names"), F.lit(""))
    return pairs.select("contractor", "winner_names", "rebuilt", F.coalesce(F.col("rebuilt") == trimmed, F.lit(False)).alias("matches"))


# ---------------------------------------------------------------- curation jobs


@one_call
def curate_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated contracts: region match, award metrics, delay flag and record hash."""
    c = curation(spark, tables_dir).contracts
    return c.select(
        "contract_id", "status_name", "region_psgc_code", "region_psgc_name", "region_matches_psgc",
        "project_cost", "award_savings_php", "award_to_abc_pct", "physical_accomplishment", "is_delayed",
        "delay_as_of_date", "record_hash",
    )


@one_call
def curated_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged members whose contract survives curation, with its region code."""
    m = curation(spark, tables_dir).members
    return m.select("contract_id", "member_position", "contractor_name", "contractor_source_id", "region_psgc_code")


@one_call
def curation_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged contracts quarantined for progress outside 0..100."""
    q = curation(spark, tables_dir).quarantine
    return q.select("contract_id", "error_codes", "physical_accomplishment", "region_psgc_code")


@one_call
def delay_rate_by_region(spark: SparkSession, tables_dir: str, min_contracts: int = 30) -> DataFrame:
    """Count and delay rate of On-Going curated contracts per raw region label (null as ``Unknown``)."""
    from tessera.operators.analytics import delay_rate_by_region as rate

    return rate(curation(spark, tables_dir).contracts, min_contracts)


@one_call
def award_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Savings and award-to-approved-budget percentage of kept staged contracts."""
    c = staging(spark, tables_dir).contracts
    abc, award = F.col("abc_php"), F.col("award_amount_php")
    return c.select("contract_id", cur.award_savings(abc, award).alias("award_savings_php"), cur.award_to_abc_pct(abc, award).alias("award_to_abc_pct"))


@one_call
def delay_flag(spark: SparkSession, tables_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Delay flag of kept staged contracts as of the snapshot date."""
    c = staging(spark, tables_dir).contracts
    return c.select("contract_id", cur.delay_flag(F.col("status"), F.col("expiry_date"), F.col("progress_pct"), as_of).alias("is_delayed"))


@one_call
def range_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each kept staged contract goes to the progress quarantine."""
    c = staging(spark, tables_dir).contracts
    out = cur.progress_out_of_range(F.col("progress_pct"))
    return c.select("contract_id", out.alias("quarantined"), F.when(out, F.lit(cur.PROGRESS_CODE)).alias("error_codes"))


@one_call
def gazetteer_level(spark: SparkSession, tables_dir: str, level: str = "Reg") -> DataFrame:
    """Gazetteer rows of one level with trimmed code and name, ordered by code."""
    return cur.gazetteer_level(read_table(spark, tables_dir, "psgc_gazetteer"), level).orderBy("psgc_code")


@one_call
def match_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match status of each distinct trimmed region label of the latest run."""
    labels = latest_raw(spark, tables_dir).select(clean_text("region").alias("region_label")).where(F.col("region_label").isNotNull()).distinct()
    return cur.match_labels(labels, regions(spark, tables_dir), aliases(spark, tables_dir))


@one_call
def enrich_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region code, name, match flag and warning of every kept staged contract."""
    staged = staging(spark, tables_dir).contracts
    matches = cur.match_labels(cur.distinct_labels(staged), regions(spark, tables_dir), aliases(spark, tables_dir))
    e = cur.enrich_regions(staged, matches)
    return e.select("contract_id", "region_psgc_code", "region_psgc_name", "region_matches_psgc", F.col("_region_warning").alias("region_warning"))


@one_call
def region_keys_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match keys of every distinct region label and gazetteer region name."""
    labels = raw_snapshot(spark, tables_dir).select(F.col("region").alias("text")).where(F.col("text").isNotNull())
    names = regions(spark, tables_dir).select(F.col("region_name").alias("text"))
    texts = labels.unionByName(names).distinct()
    return texts.select("text", F.explode(region_keys("text")).alias("key")).distinct()


@one_call
def region_match_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct staged region label: match result and contracts before the progress quarantine."""
    t = curation(spark, tables_dir).region_table
    return t.select("region_label", "psgc_code", "psgc_name", "match_status", "contracts")


@one_call
def member_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fate of each member of every latest-run row: kept, dropped (quarantined parent) or orphan."""
    t = tagged(spark, tables_dir)
    members = t.where(F.col("contractor_raw").isNotNull()).select(
        "contract_id", F.explode("_members_all").alias("m")
    ).select("contract_id", F.col("m.position").alias("position"))
    staged_keys = st.kept_rows(t).select("contract_id")
    quarantined_keys = st.quarantined_rows(t).select("contract_id")
    return cur.member_fates(members, staged_keys, quarantined_keys).select("contract_id", "position", "fate")


@one_call
def record_hashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record hash of every curated contract."""
    return curation(spark, tables_dir).contracts.select("contract_id", "record_hash")


@one_call
def merge_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged warnings merged with region warnings per curated contract."""
    return curation(spark, tables_dir).contracts.select("contract_id", "warning_codes")


@one_call
def contract_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing and unexpected column names of the raw snapshot against the 52-column contract."""
    return schema_problems(spark, raw_snapshot(spark, tables_dir))


@one_call
def latest_run_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows of the latest run of each source."""
    return latest_raw(spark, tables_dir).select("source_name", "run_id", "contractId", "status")
