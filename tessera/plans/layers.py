"""Named queries over written layers, the load target, landed files and snapshot changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.hashing import record_hash
from tessera.operators import analytics as an
from tessera.operators import curation as cur
from tessera.operators import history as hs
from tessera.operators import layers as ly
from tessera.operators import loading as ld
from tessera.operators import staging as st
from tessera.operators import store
from tessera.operators.partitioning import spread, stored
from tessera.plans.contracts import curated_layer, curation, latest_run_id, staged_layer, staging, staging_context
from tessera.plans.frames import one_call, shared_plan
from tessera.sources import files as fs
from tessera.sources.contracts import SOURCE_COLUMNS, latest_run_scan, read_table
from tessera.sources.contracts import contract_scan as gate_columns
from tessera.functions.text import clean_text


def _load_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curation(spark, tables_dir).contracts.select(*ld.LOAD_COLUMNS)


def _checked(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shared_plan(spark, tables_dir, "load_checked", lambda: ld.load_constraints(_load_input(spark, tables_dir)))


def _run_stamp(spark: SparkSession, tables_dir: str):
    ctx = staging_context(spark, tables_dir)
    return ctx.resolved_run_id(), ctx.staged_at


@one_call
def load_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loadable flag and load rule codes of every curated row."""
    return _checked(spark, tables_dir).select("contract_id", "loadable", "error_codes")


@one_call
def load_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated rows that break a load rule, codes in rule order."""
    return _checked(spark, tables_dir).where(~F.col("loadable")).select("contract_id", "error_codes", "project_cost", "status_name")


@one_call
def hash_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the upsert of all loadable rows into the given target does to each key. Nothing is written."""
    run_id, loaded_at = _run_stamp(spark, tables_dir)
    loadable = _checked(spark, tables_dir).where(F.col("loadable")).select(*ld.LOAD_COLUMNS)
    upserted = ld.hash_upsert(loadable, read_table(spark, tables_dir, "load_target"), run_id, loaded_at)
    return upserted.select("contract_id", "record_hash", "pipeline_run_id", "loaded_at_utc", "outcome")


@one_call
def load_contracts(spark: SparkSession, tables_dir: str, target: str = "contracts") -> DataFrame:
    """Upsert the loadable curated rows into the stored target of that name, which earlier loads left; outcome per key.

    The first load starts from the table ``load_target``. Rejected rows and the counts of the load are written beside it.
    """
    run_id, loaded_at = _run_stamp(spark, tables_dir)
    checked = _checked(spark, tables_dir)
    outcomes, counts = store.Target.named(spark, target, tables_dir).load(checked.where(F.col("loadable")).select(*ld.LOAD_COLUMNS), run_id, loaded_at)
    root = ly.new_folder(spark, "load")
    checked.where(~F.col("loadable")).write.parquet(f"{root}/quarantine")
    spark.createDataFrame([counts]).write.parquet(f"{root}/counts")
    return outcomes.select("contract_id", "project_cost", "status_name", "is_delayed", "record_hash", "outcome")


@one_call
def target_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loadable keys missing from the target or with another hash; extra target keys as warnings."""
    loadable = _checked(spark, tables_dir).where(F.col("loadable"))
    return ld.target_diff(loadable, read_table(spark, tables_dir, "load_target"))


def partitioned_layer(spark: SparkSession, tables_dir: str) -> store.Layer:
    """Curated contracts by start year and month. The layer's table ``place`` names their folder."""

    def build(write) -> dict[str, DataFrame]:
        home = ly.run_folder(spark, tables_dir, "partitions", latest_run_id(spark, tables_dir))
        return {"place": spark.createDataFrame([(ly.write_partitions(spark, curation(spark, tables_dir).contracts, home),)], "root string")}

    return shared_plan(
        spark, tables_dir, "partitioned_layer", lambda: store.stored_layer(spark, "partitioned", curated_layer(spark, tables_dir).inputs, build)
    )


def _partitions_root(spark: SparkSession, tables_dir: str) -> str:
    return partitioned_layer(spark, tables_dir).table("place").first()["root"]


@one_call
def partition_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write curated contracts by start year and month; rows per partition."""
    root = _partitions_root(spark, tables_dir)
    return spark.read.parquet(f"{root}/manifest").select("start_year", "start_month", "rows")


def _busiest_slice(spark: SparkSession, root: str):
    m = spark.read.parquet(f"{root}/manifest").where(F.col("start_year").isNotNull())
    return m.orderBy(F.desc("rows"), F.desc("start_year"), F.desc("start_month")).select("start_year", "start_month").first()


@one_call
def partition_slice(spark: SparkSession, tables_dir: str, year: int | None = None, month: int | None = None) -> DataFrame:
    """One year-month slice of the partitioned contracts (the largest one when none is given)."""
    root = _partitions_root(spark, tables_dir)
    if year is None:
        pick = _busiest_slice(spark, root)
        year, month = pick["start_year"], pick["start_month"]
    return ly.partition_slice(spark, root, year, month).select("contract_id", "start_date", "status_name", "project_cost")


@one_call
def load_partition_slice(spark: SparkSession, tables_dir: str, year: int | None = None, month: int | None = None, target: str = "slices") -> DataFrame:
    """Load one slice into the stored target of that name and return its audit row. Later loads of the target build on it."""
    root = _partitions_root(spark, tables_dir)
    if year is None:
        pick = _busiest_slice(spark, root)
        year, month = pick["start_year"], pick["start_month"]
    run_id, loaded_at = _run_stamp(spark, tables_dir)
    stored = store.Target.named(spark, target, tables_dir)
    audit_path = ly.run_folder(spark, tables_dir, "load_audit", target)  # one table that every load adds to
    row = ly.load_slice_with_audit(spark, root, lambda rows: stored.load(rows, run_id, loaded_at)[1], audit_path, year, month, loaded_at)
    return row.drop("loaded_at_utc")


@one_call
def refresh_contracts(spark: SparkSession, tables_dir: str, target: str = "refresh") -> DataFrame:
    """Bring the staged, curated and partitioned layers and the stored target up to date with the latest raw run.

    A step whose input has not changed since it finished is ``unchanged`` and writes nothing. When a
    step fails, the next refresh goes on from there. One row per step with its row counts.
    """
    staged, curated, parts = (layer(spark, tables_dir) for layer in (staged_layer, curated_layer, partitioned_layer))
    stored = store.Target.named(spark, target, tables_dir)

    def load(write) -> dict[str, DataFrame]:
        checked = _checked(spark, tables_dir)
        loadable = checked.where(F.col("loadable")).select(*ld.LOAD_COLUMNS)
        _, counts = stored.load(loadable, *_run_stamp(spark, tables_dir))
        amiss = ld.target_diff(loadable, stored.rows()).where("severity = 'FAIL'").count()
        if amiss:
            raise RuntimeError(f"{amiss} loadable contracts are not in the target as they should be")
        return {"quarantine": checked.where(~F.col("loadable")), "counts": spark.createDataFrame([counts])}

    loaded = store.stored_layer(spark, "loaded", store.digest(curated.inputs, stored.home), load)
    steps = [("stage", staged, staged), ("curate", curated, curated), ("partition", parts, None), ("load", loaded, loaded)]
    kept = {"stage": staged.table("contracts").count(), "curate": curated.table("contracts").count()}
    rows = []
    for step, layer, rejects in steps:
        rejected = rejects.table("quarantine").count() if rejects else 0
        own = kept[step] if step in kept else kept["curate"] - rejected
        rows.append((step, own + rejected, own, rejected, "complete" if layer.new else "unchanged"))
    store.note_refresh(spark, tables_dir, latest_run_id(spark, tables_dir), {step: layer for step, layer, _ in steps})
    return spark.createDataFrame(rows, "step string, rows_in long, rows_kept long, rows_quarantined long, status string")


@one_call
def layer_publish(spark: SparkSession, tables_dir: str, rebuild: bool = False) -> DataFrame:
    """Publish the staging tables of the latest run with a manifest written last; a finished run is left alone."""
    root = ly.run_folder(spark, tables_dir, "staging", latest_run_id(spark, tables_dir))
    if not rebuild and (finished := ly.finished_tables(spark, root)) is not None:
        return finished
    result = staging(spark, tables_dir)
    tables = {"contracts": result.contracts, "members": result.members, "quarantine": result.quarantine}
    return ly.publish_tables(spark, tables, root, rebuild)


@one_call
def reconcile_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the layers of the last refresh agree in rows, and belong to the latest raw run.

    Only stored layers are read. Tables that were never refreshed are refreshed first. Partitions made from
    another curated layer than the last one warn; without any their check is skipped.
    """
    layers = store.last_refresh(spark, tables_dir)
    if layers is None:
        refresh_contracts(spark, tables_dir)
        layers = store.last_refresh(spark, tables_dir)
    staged, curated, parts = (layers.get(step) for step in ("stage", "curate", "partition"))
    raw, raw_run = latest_run_scan(read_table(spark, tables_dir, "contract_snapshot")).count(), latest_run_id(spark, tables_dir)
    kept = {id(layer): layer.table("contracts").count() for layer in (staged, curated)}
    counts = [(name, before, kept[id(layer)] + layer.table("quarantine").count()) for name, before, layer in (
        ("raw_to_staged", raw, staged), ("staged_to_curated", kept[id(staged)], curated),
    )]
    out = [(name, "PASS" if expected == actual else "FAIL", expected, actual) for name, expected, actual in counts]
    if parts is None:
        out.append(("curated_to_partitions", "SKIP", kept[id(curated)], None))
    else:
        rows = spark.read.parquet(f"{parts.table('place').first()['root']}/manifest").agg(F.sum("rows")).first()[0] or 0
        stale = parts.inputs != store.digest(store.RULES, curated.inputs)
        out.append(("curated_to_partitions", "WARN" if stale else "PASS" if rows == kept[id(curated)] else "FAIL", kept[id(curated)], rows))
    staged_run, curated_run = (layer.table("contracts").agg(F.max("raw_run_id")).first()[0] for layer in (staged, curated))
    # A layer without rows has no run of its own.
    runs = [("staged_from_latest_raw", staged_run in (raw_run, None)), ("curated_from_latest_staged", curated_run in (staged_run, None))]
    out += [(name, "PASS" if latest else "FAIL", None, None) for name, latest in runs]
    return spark.createDataFrame(out, "check_name string, status string, expected long, actual long")


@one_call
def check_invariants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of seven curated-table invariants, each recomputed from its rule."""
    c = curation(spark, tables_dir).contracts
    tol = F.lit(1e-6)

    def differs(stored, expected):
        close = F.abs(stored - expected) <= tol * F.greatest(F.lit(1.0), F.abs(expected))
        return ~F.coalesce((stored.isNull() & expected.isNull()) | close, F.lit(False))

    keys = c.groupBy("contract_id").agg(F.count(F.lit(1)).alias("n"))
    key_bad = keys.agg(F.sum(F.when(F.col("contract_id").isNull() | (F.col("n") > 1), F.col("n")).otherwise(0)).alias("v"))
    abc, award = F.col("abc_php"), F.col("award_amount_php")
    checks = c.select(
        (F.col("physical_accomplishment") < 0) | (F.col("physical_accomplishment") > 100),
        F.col("record_hash") != record_hash(c, cur.HASH_COLUMNS),
        differs(F.col("award_savings_php"), cur.award_savings(abc, award)),
        differs(F.col("award_to_abc_pct"), cur.award_to_abc_pct(abc, award)),
        F.col("is_delayed") != cur.delay_flag(F.col("status_name"), F.col("expiry_date"), F.col("physical_accomplishment"), F.col("delay_as_of_date")),
        F.col("region_matches_psgc") != F.col("region_psgc_code").isNotNull(),
    ).toDF("progress_range", "record_hash", "award_savings", "award_to_abc_pct", "is_delayed", "region_flag")
    counts = checks.agg(*[F.count_if(F.coalesce(F.col(n), F.lit(False))).alias(n) for n in checks.columns])
    both = counts.withColumn("_k", F.lit(1)).join(key_bad.withColumn("_k", F.lit(1)), "_k").withColumnRenamed("v", "key")
    names = ["key"] + checks.columns
    out = both.select(F.explode(F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).cast("long").alias("violations")) for n in names])).alias("s"))
    return out.select("s.check_name", "s.violations", F.when(F.col("s.violations") == 0, "PASS").otherwise("FAIL").alias("status"))


@one_call
def snapshot_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify each contract id across the two latest raw runs: new, changed, unchanged, gone, ambiguous."""
    raw = read_table(spark, tables_dir, "contract_snapshot").withColumn("_id", clean_text("contractId")).where(F.col("_id").isNotNull())
    runs = raw.select("run_id").distinct().orderBy(F.desc("run_id")).limit(2).collect()
    later = runs[0]["run_id"]
    earlier = runs[1]["run_id"] if len(runs) > 1 else None
    row_hash = F.sha2(F.to_json(F.struct(*SOURCE_COLUMNS), {"ignoreNullFields": "false"}), 256)  # tells which columns are null
    per_run = raw.where(F.col("run_id").isin([r for r in (later, earlier) if r])).groupBy("_id", "run_id").agg(
        F.countDistinct(row_hash).alias("versions"), F.min(row_hash).alias("row"),
    )
    a = per_run.where(F.col("run_id") == later).select("_id", F.col("versions").alias("va"), F.col("row").alias("ra"))
    b = per_run.where(F.col("run_id") == F.lit(earlier)).select("_id", F.col("versions").alias("vb"), F.col("row").alias("rb"))
    j = a.join(b, "_id", "full_outer")
    change = (
        F.when((F.col("va") > 1) | (F.col("vb") > 1), "ambiguous")
        .when(F.col("vb").isNull(), "new")
        .when(F.col("va").isNull(), "gone")
        .when(F.col("ra") == F.col("rb"), "unchanged")
        .otherwise("changed")
    )
    return j.select(F.col("_id").alias("contract_id"), change.alias("change"))


@one_call
def contract_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each contract's versions over all raw runs, one for each change of a tracked value.

    The versions that a run opens are stored. They are found again as long as that run and those before it
    are unchanged, so a new latest run only adds to them.
    """
    raw = gate_columns(read_table(spark, tables_dir, "contract_snapshot"))
    row = F.xxhash64(*SOURCE_COLUMNS).cast("decimal(38,0)")
    runs = raw.groupBy("run_id").agg(F.count(F.lit(1)).alias("rows"), F.sum(row).alias("digest")).orderBy("run_id").collect()  # one row per run
    versions, inputs = None, ""
    for run in runs:
        def build(write, run_id=run["run_id"], before=versions) -> dict[str, DataFrame]:
            tagged = stored(st.tagged_run(spread(latest_run_scan(raw, run_id))).select("contract_id", "_errors", *hs.TRACKED))
            return {"versions": hs.new_versions(before, st.kept_rows(tagged), run_id)}

        layer = store.stored_layer(spark, "history", store.digest(inputs, *run), build)
        inputs, own = layer.inputs, layer.table("versions")
        versions = own if versions is None else versions.unionByName(own)
    return hs.closed_versions(versions)


@one_call
def format_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write curated contracts in four formats, read each back whole and filtered, report rows and bytes."""
    curated = curation(spark, tables_dir).contracts
    schema = curated.schema
    root = ly.new_folder(spark, "formats")
    writers = {
        "csv": lambda df, p: df.write.options(header="true", escape='"').csv(p),
        "jsonl": lambda df, p: df.write.json(p),
        "parquet_snappy": lambda df, p: df.write.option("compression", "snappy").parquet(p),
        "parquet_zstd": lambda df, p: df.write.option("compression", "zstd").parquet(p),
    }
    readers = {
        "csv": lambda p: spark.read.schema(schema).options(header="true", escape='"', multiLine="true").csv(p),
        "jsonl": lambda p: spark.read.schema(schema).json(p),
        "parquet_snappy": lambda p: spark.read.schema(schema).parquet(p),
        "parquet_zstd": lambda p: spark.read.schema(schema).parquet(p),
    }
    rows = []
    for fmt, write in writers.items():
        path = f"{root}/{fmt}"
        write(curated, path)
        back = readers[fmt](path)
        full = back.count()
        filtered = back.where(F.col("status_name") == "On-Going").count()
        size = (
            spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).agg(F.sum("length")).first()[0]
        )
        rows.append((fmt, full, filtered, int(size or 0)))
    return spark.createDataFrame(rows, "format string, rows_full long, rows_filtered long, bytes long")


@one_call
def export_data_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the repeatable sample as CSV and Parquet, the region population as CSV, and a checksum manifest."""
    from tessera.plans.documents import chosen_population

    sample = an.seeded_sample(curation(spark, tables_dir).contracts, 1000, 42)
    root = ly.new_folder(spark, "data_product")
    sample.coalesce(1).write.option("header", "true").csv(f"{root}/sample_csv")
    sample.coalesce(1).write.parquet(f"{root}/sample_parquet")
    chosen_population(spark, tables_dir).coalesce(1).write.option("header", "true").csv(f"{root}/population_csv")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "part-*").load(root)
    files.select("path", F.col("length").alias("bytes"), F.sha2("content", 256).alias("sha256")).write.parquet(f"{root}/manifest")
    return spark.read.parquet(f"{root}/sample_parquet").select("contract_id", "status_name", "project_cost", "is_delayed").orderBy("contract_id")


@one_call
def file_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte count and SHA-256 of every landed payload."""
    return fs.file_manifest(read_table(spark, tables_dir, "landed_files"))


@one_call
def verify_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest entries checked against the landed files."""
    return fs.verify_manifest(read_table(spark, tables_dir, "file_manifest"), read_table(spark, tables_dir, "landed_files"))


@one_call
def ingest_verified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admit checksum-verified payloads to the append-only raw table of this folder's files; outcome per payload."""
    root = store.store_root(spark, "raw_files", store.digest(tables_dir))
    landed, manifest = (read_table(spark, tables_dir, name) for name in ("landed_files", "file_manifest"))
    out = fs.admit_payloads(landed, manifest, store.read_if_there(spark, f"{root}/manifest"), f"{root}/payloads", f"{root}/manifest")
    return out.select("file_id", "source_name", "run_id", "sha256", "bytes", "outcome")


@one_call
def validate_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every layer check as PASS, FAIL, WARN or SKIP rows, followed by one total row per status.

    Manifest entries that are missing, modified or miscounted fail; row accounting and the
    curated invariants come from their own checks; population gaps warn; target keys that
    are missing or carry another hash fail, extra target keys warn. When a curated
    invariant fails, the partition and target checks are skipped.
    """
    from tessera.plans.documents import population_coverage

    manifest = verify_manifest(spark, tables_dir).groupBy("status").agg(F.count(F.lit(1)).alias("n"))
    manifest_rows = manifest.select(
        F.concat(F.lit("manifest_"), F.col("status")).alias("check_name"),
        F.when(F.col("status") == "ok", "PASS").otherwise("FAIL").alias("status"),
        F.concat(F.col("n").cast("string"), F.lit(" entries")).alias("detail"),
    )
    invariants = check_invariants(spark, tables_dir)
    invariants_ok = invariants.where(F.col("status") != "PASS").limit(1).count() == 0
    invariant_rows = invariants.select(
        F.concat(F.lit("invariant_"), F.col("check_name")).alias("check_name"), "status",
        F.concat(F.col("violations").cast("string"), F.lit(" violations")).alias("detail"),
    )
    reconcile = reconcile_layers(spark, tables_dir)
    reconcile_rows = reconcile.select(
        "check_name",
        F.when(F.lit(not invariants_ok) & (F.col("check_name") == "curated_to_partitions"), "SKIP").otherwise(F.col("status")).alias("status"),
        F.concat_ws(" / ", F.col("expected").cast("string"), F.col("actual").cast("string")).alias("detail"),
    )
    gaps = population_coverage(spark, tables_dir)
    gap_rows = gaps.select(
        F.concat(F.lit("population_doc_"), F.col("doc_id").cast("string")).alias("check_name"),
        F.when(F.col("has_gap"), "WARN").otherwise("PASS").alias("status"),
        F.concat_ws(" ", F.lit("null values"), F.col("null_values").cast("string"), F.lit("unmatched"), F.col("unmatched_labels").cast("string")).alias("detail"),
    )
    if invariants_ok:
        diff = target_diff(spark, tables_dir).groupBy("problem", "severity").agg(F.count(F.lit(1)).alias("n"))
        target_rows = diff.select(
            F.concat(F.lit("target_"), F.col("problem")).alias("check_name"), F.col("severity").alias("status"),
            F.concat(F.col("n").cast("string"), F.lit(" keys")).alias("detail"),
        )
    else:
        target_rows = spark.createDataFrame([("target_diff", "SKIP", "curated invariants failed")], "check_name string, status string, detail string")
    checks = manifest_rows.unionByName(invariant_rows).unionByName(reconcile_rows).unionByName(gap_rows).unionByName(target_rows)
    checks = materialize_small(checks)
    totals = checks.groupBy("status").agg(F.count(F.lit(1)).alias("n")).select(
        F.concat(F.lit("total_"), F.lower("status")).alias("check_name"), F.col("status"), F.col("n").cast("string").alias("detail"),
    )
    return checks.unionByName(totals)


def materialize_small(df: DataFrame) -> DataFrame:
    """Checkpoint a small report so its totals are computed from the same rows."""
    from tessera.plans.contracts import materialize

    return materialize(df)
