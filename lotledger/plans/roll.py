"""Jobs that load, audit, publish and merge the property roll."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from lotledger.domain import (
    DELIVERED_PERIOD,
    LOT_KEY,
    PERIOD_KEY,
    STORED_PERIOD,
    Period,
)
from lotledger.functions.dates import in_period
from lotledger.operators import quality, roll_audit, roll_history
from lotledger.operators.joins import build_key_prefilter
from lotledger.operators.roll import (
    ROLL_FIELDS,
    ROLL_LAYOUT,
    commune_totals,
    filter_communes,
    parse_roll,
    filter_valid_rows,
    roll_validation_rules,
    deduplicate_roll,
    cast_roll_fields,
    rejected_lines,
    with_property_key,
)
from lotledger.operators.roll_index import (
    parse_index_entries,
    union_index_entries,
    record_type,
    deduplicate_index_entries,
)
from lotledger.operators.rows import top_n_rows
from lotledger.plans import inputs
from lotledger.session import checkpointed, run_concurrently, resolve_output_folder
from lotledger.sources import keyed_json
from lotledger.sources.fixed_width import read_fixed_width
from lotledger.sources.keyed_json import Layout
from lotledger.sources.period_store import PeriodStore
from lotledger.sources.revisions import (
    VersionedTable,
    read_versioned_table,
    upsert_rows,
)
from lotledger.sources.snapshots import (
    NO_SUCCESS_MARKER_OPTIONS,
    load_or_build,
    publish,
    read_snapshot,
    withdraw,
    write_snapshot,
)
from lotledger.sources.tables import read_table

logger = logging.getLogger(__name__)

# The communes for which reports are offered.
SERVED_COMMUNES = (15108, 7401)
PREVIEW_ROWS = 5


def _publish_index(roll: DataFrame, key_counts: DataFrame, output_root: str) -> None:
    """Write the JSON index if all keys are unique, and record the counts and the outcome."""
    try:
        folder = keyed_json.write_keyed_json(
            roll, "property_key", f"{output_root}/index", key_counts
        )
        outcome = f"written to {folder}"
    except keyed_json.DuplicateKeyError as error:
        outcome = f"refused: {error}"
        logger.warning("roll index %s", outcome)
    audit = key_counts.agg(
        coalesce(F.sum("n_rows"), lit(0)).alias("n_rows"), count("*").alias("n_keys")
    )
    write_snapshot(audit.withColumn("index", lit(outcome)), f"{output_root}/audit")


def roll_etl(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    commune_codes: Sequence[int] = SERVED_COMMUNES,
    refresh: bool = False,
) -> DataFrame:
    """Build a typed, audited snapshot of the selected communes from the national roll files.

    A complete ``snapshot`` of the same communes is reused unless ``refresh`` is set. Also writes
    ``preview``, ``repeated_keys``, the JSON ``index``, and an ``audit`` recording the row and key
    counts and whether duplicate keys prevented the index write. Rebuilding the snapshot always
    invalidates the previous index.
    """
    output_root = resolve_output_folder(spark, output_dir)

    def build_snapshot() -> DataFrame:
        withdraw(spark, f"{output_root}/index")
        text_folder = inputs.ensure_roll_text_folder(spark, input_dir, output_root)
        typed_roll = cast_roll_fields(read_fixed_width(spark, text_folder, ROLL_LAYOUT))
        filtered_roll = with_property_key(filter_communes(typed_roll, commune_codes))
        return filtered_roll.select("property_key", *ROLL_FIELDS)

    cache_key = f"communes {sorted(set(commune_codes))}"
    roll = load_or_build(
        spark, f"{output_root}/snapshot", build_snapshot, refresh, built_for=cache_key
    )

    def audit_keys() -> None:
        key_counts = checkpointed(quality.key_counts(roll, "property_key"))
        duplicates = quality.find_duplicate_rows(roll, "property_key", key_counts)
        run_concurrently(
            spark,
            lambda: write_snapshot(duplicates, f"{output_root}/repeated_keys"),
            lambda: _publish_index(roll, key_counts, output_root),
        )

    preview = top_n_rows(roll, PREVIEW_ROWS, ROLL_FIELDS)
    run_concurrently(
        spark, audit_keys, lambda: write_snapshot(preview, f"{output_root}/preview")
    )
    return roll


def national_roll_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load every valid roll line into a typed table partitioned by period and commune.

    Writes ``roll`` and ``file_counts``. Invalid lines go to ``quarantine``.
    """
    output_root = resolve_output_folder(spark, output_dir)
    lines = inputs.roll_lines(spark, input_dir)
    valid_rows = with_property_key(filter_valid_rows(parse_roll(lines))).select(
        "line_id", "file_name", "property_key", *ROLL_FIELDS
    )
    loaded, quarantined = run_concurrently(
        spark,
        lambda: write_snapshot(
            valid_rows,
            f"{output_root}/roll",
            [*PERIOD_KEY, "commune_code"],
            rebalance=True,
        ),
        lambda: write_snapshot(rejected_lines(lines), f"{output_root}/quarantine"),
    )
    write_snapshot(
        roll_audit.load_counts(lines, loaded, quarantined), f"{output_root}/file_counts"
    )
    return loaded


def roll_line_rejects(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List every rule violation per roll line. Writes ``findings`` and ``finding_counts``."""
    output_root = resolve_output_folder(spark, output_dir)
    lines = inputs.roll_lines(spark, input_dir)
    violations = write_snapshot(
        roll_audit.line_violations(lines), f"{output_root}/findings"
    )
    counts = violations.groupBy("file_name", "rule_name").agg(
        count("*").alias("n_lines")
    )
    write_snapshot(counts, f"{output_root}/finding_counts")
    return violations


def roll_period_reload(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    period: Period = DELIVERED_PERIOD,
) -> DataFrame:
    """Load one semester into the multi-period ``store``, overwriting that semester's data.

    Invalid lines and lines from other periods go to ``set_aside``. Returns the store's totals by
    period and commune.
    """
    output_root = resolve_output_folder(spark, output_dir)
    lines = inputs.roll_lines(spark, input_dir)
    incoming_roll = deduplicate_roll(parse_roll(lines), period=period, row_id="line_id")
    rejected = rejected_lines(lines, other_period=~in_period(period))
    store = PeriodStore(spark, f"{output_root}/store")
    run_concurrently(
        spark,
        lambda: store.start_with(inputs.read_stored_roll(spark, input_dir)),
        lambda: store.replace(period, incoming_roll),
        lambda: write_snapshot(rejected, f"{output_root}/set_aside"),
    )
    return commune_totals(store.read())


def roll_key_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the roll's rows, distinct keys and duplicate keys, per commune and nationally."""
    return roll_audit.commune_key_audit(parse_roll(inputs.roll_lines(spark, input_dir)))


def roll_duplicate_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """List all lines with a duplicate property key, numbered in key order for review."""
    roll = with_property_key(parse_roll(inputs.roll_lines(spark, input_dir)))
    lines = roll.select("line_id", "property_key", *ROLL_FIELDS)
    return quality.number_duplicate_rows(lines, "property_key", "line_id").select(
        "line_id",
        "sort_no",
        "property_key",
        col("n_rows").alias("n_lines"),
        *ROLL_FIELDS,
    )


def _export_index(
    spark: SparkSession, input_dir: str, output_root: str
) -> tuple[str, DataFrame]:
    roll = checkpointed(with_property_key(inputs.read_current_roll(spark, input_dir)))
    return (
        keyed_json.write_keyed_json(roll, "property_key", f"{output_root}/index"),
        roll,
    )


def roll_index_export(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the current roll as a JSON ``index`` by property key, then read it back."""
    folder, _ = _export_index(
        spark, input_dir, resolve_output_folder(spark, output_dir)
    )
    entries = keyed_json.read_export(spark, folder, record_type())
    return entries.select(col("key").alias("property_key"), "value.*")


def roll_index_import(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    layout: Layout = Layout.BY_NAME,
) -> DataFrame:
    """Read JSON index files of either layout as roll rows. Invalid input goes to ``quarantine``.

    By default, ``.jsonl`` files are parsed as JSON Lines and all others as a single JSON object.
    """
    entries, invalid = inputs.read_index_entries(
        spark, input_dir, record_type(), layout
    )
    write_snapshot(invalid, f"{resolve_output_folder(spark, output_dir)}/quarantine")
    return parse_index_entries(entries)


def restore_roll(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    export_folder: str,
    layout: Layout = Layout.BY_NAME,
    n_exported: int | None = None,
) -> DataFrame:
    """Restore a ``store`` of all periods from an exported index and the archived ``index_files``.

    Deduplication prefers the exported entry, then the last archived entry by file name and
    position. Invalid files and lines, and entries missing a property key or period, go to
    ``quarantine``. If ``n_exported`` is given, the store is committed only if it contains exactly
    that many exported entries.
    """
    output_root = resolve_output_folder(spark, output_dir)
    record_schema = record_type()
    (exported, invalid_lines), (archived, invalid_files) = run_concurrently(
        spark,
        lambda: keyed_json.split_index_folder(
            spark, export_folder, record_schema, Layout.LINES
        ),
        lambda: inputs.read_index_entries(spark, input_dir, record_schema, layout),
    )
    valid_entries, invalid_entries = quality.split_rejects(
        checkpointed(union_index_entries(exported, archived)), roll_validation_rules()
    )
    quarantine = invalid_lines.unionByName(invalid_files).unionByName(
        invalid_entries.select("file_name", "entry_no", "property_key", "reason"),
        allowMissingColumns=True,
    )
    restored_roll = deduplicate_index_entries(valid_entries)

    def write_and_validate(folder: str) -> None:
        restored_roll.write.options(**NO_SUCCESS_MARKER_OPTIONS).partitionBy(
            *PERIOD_KEY
        ).parquet(folder)
        n_restored = (
            spark.read.schema(restored_roll.schema)
            .parquet(folder)
            .filter("origin = 'export'")
            .count()
        )
        if n_exported not in (None, n_restored):
            raise RuntimeError(
                f"{n_exported} entries were exported, but {n_restored} came back"
            )

    run_concurrently(
        spark,
        lambda: publish(spark, f"{output_root}/store", write_and_validate),
        lambda: write_snapshot(quarantine, f"{output_root}/quarantine"),
    )
    return read_snapshot(
        spark, f"{output_root}/store", restored_roll.schema.toNullable().toDDL()
    )


def roll_index_restore(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the current roll's ``index``, restore from it, and verify the round-trip row count."""
    output_root = resolve_output_folder(spark, output_dir)
    folder, roll = _export_index(spark, input_dir, output_root)
    return restore_roll(
        spark, input_dir, output_root, export_folder=folder, n_exported=roll.count()
    )


def roll_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert delivered roll files into ``master``, which holds the latest record per property.

    Only affected buckets are rewritten. Invalid lines go to ``quarantine``. Files are recorded in
    ``merged_files`` as the final step and skipped on later runs. If a run fails before that step,
    the next run merges them again, which is safe because the merge is idempotent.
    """
    output_root = resolve_output_folder(spark, output_dir)
    initial_rows = roll_history.initial_master(
        read_table(spark, input_dir, "roll_snapshots")
    )
    master = VersionedTable(
        spark, f"{output_root}/master", LOT_KEY, initial_rows.schema
    )

    lines, merged_files_path = (
        inputs.read_roll_deliveries(spark, input_dir),
        f"{output_root}/merged_files",
    )
    fingerprints = roll_history.file_fingerprints(lines)
    _, pending_files = run_concurrently(
        spark,
        lambda: master.start_with(lambda: initial_rows),
        lambda: checkpointed(
            fingerprints.subtract(
                read_versioned_table(spark, merged_files_path, fingerprints.schema)
            )
        ),
    )
    if not pending_files.isEmpty():
        lines = build_key_prefilter(pending_files.select("file_name"))(lines)
        valid_rows = filter_valid_rows(parse_roll(lines, ()))
        invalid_lines = rejected_lines(lines.drop("delivery"))
        run_concurrently(
            spark,
            lambda: master.revise(
                valid_rows, partial(roll_history.merge_into_master, lines=lines)
            ),
            lambda: upsert_rows(
                invalid_lines, f"{output_root}/quarantine", ["file_name", "line_id"]
            ),
        )
        upsert_rows(pending_files, merged_files_path, ["file_name"])
    return roll_history.master_outcomes(master.read())


def roll_changes(
    spark: SparkSession,
    input_dir: str,
    *,
    old_period: Period = STORED_PERIOD,
    new_period: Period = DELIVERED_PERIOD,
) -> DataFrame:
    """Return the properties added, removed or changed between the stored and delivered rolls."""
    lines = parse_roll(inputs.roll_lines(spark, input_dir))
    return roll_history.compare_rolls(
        inputs.read_stored_roll(spark, input_dir, period=old_period),
        deduplicate_roll(lines, period=new_period, row_id="line_id"),
    )


def roll_versions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each property's address, use and location to ``versions``."""
    stored_roll = inputs.read_stored_roll(
        spark, input_dir, ["address", "use_code", "location_code"]
    )
    path = f"{resolve_output_folder(spark, output_dir)}/versions"
    return write_snapshot(roll_history.property_versions(stored_roll), path)
