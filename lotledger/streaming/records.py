"""Streaming jobs for roll lines, treasury rows, certificates and captured property details."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size

from lotledger.domain import AS_OF, LOT_KEY, PERIOD_KEY
from lotledger.operators import arrears, certificates, roll, valuation
from lotledger.operators.history import latest_certificates
from lotledger.operators.ledger import deduplicate_statement_rows
from lotledger.operators.rows import latest
from lotledger.session import run_concurrently, resolve_output_folder
from lotledger.sources.pdf import Decoder, plain_pdf_pages
from lotledger.streaming.arrivals import DEFAULT_BATCHES, read_arrivals
from lotledger.streaming.sinks import (
    BATCH_ID_COLUMN,
    get_latest_updates,
    maintain_derived_groups,
    write_append_stream,
    maintain_running_totals,
    write_update_stream,
)


def roll_ingest_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    n_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Upsert incoming roll lines into the typed ``roll`` table and maintain ``commune_totals``.

    The highest line id wins regardless of arrival order. Invalid lines go to ``quarantine``.
    """
    out = resolve_output_folder(spark, output_dir)
    lines = read_arrivals(spark, input_dir, "roll_lines", out, n_batches)
    valid_lines = roll.filter_valid_rows(roll.parse_roll(lines)).select(
        "line_id", *roll.ROLL_FIELDS
    )
    latest_lines = roll.merge_latest_lines(valid_lines.withColumn("n_lines", lit(1)))
    roll_sink, _ = run_concurrently(
        spark,
        lambda: write_update_stream(latest_lines, out, "roll"),
        lambda: write_append_stream(roll.rejected_lines(lines), out, "quarantine"),
    )

    def aggregate_by_commune(df: DataFrame) -> DataFrame:
        return roll.commune_totals(df, F.sum("n_lines").alias("n_lines"))

    versions = roll_sink.stream().select(
        *LOT_KEY, *PERIOD_KEY, BATCH_ID_COLUMN, "n_lines", "assessed_total"
    )
    return maintain_running_totals(
        versions, out, "commune_totals", LOT_KEY + PERIOD_KEY, aggregate_by_commune
    )


def arrears_state_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = AS_OF,
    n_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain each commune's overdue debt in ``commune_totals`` as treasury rows arrive.

    A property's latest capture supersedes older ones, even if its rows arrive out of order or
    across batches. Totals are stored per ``as_of`` date; a new date is backfilled from the stored
    ``ledger`` rather than from the input files.
    """
    out = resolve_output_folder(spark, output_dir)
    movements = read_arrivals(spark, input_dir, "movements", out, n_batches)
    unsettled = deduplicate_statement_rows(
        movements, ["captured_at"], keep=arrears.is_unsettled()
    )
    overdue = arrears.overdue_by_capture(
        write_append_stream(unsettled, out, "ledger").stream(), as_of
    )
    get_latest_captures = partial(latest, keys=LOT_KEY, order=["captured_at"])
    captures = write_update_stream(
        overdue, out, f"captures/{as_of}", get_latest_captures
    ).stream()
    versions = captures.select(
        *LOT_KEY, "captured_at", BATCH_ID_COLUMN, "n_overdue", "overdue_clp"
    )
    return maintain_running_totals(
        versions, out, f"commune_totals/{as_of}", LOT_KEY, arrears.commune_arrears
    )


def certificate_history_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    decode: Decoder = plain_pdf_pages,
    n_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Parse incoming certificates and keep the latest per property and period in ``history``.

    Each file is decoded once, into the ``mined`` table. Files that are corrupt, unmatched or
    missing a key also go to ``quarantine``.
    """
    out = resolve_output_folder(spark, output_dir)
    files = read_arrivals(spark, input_dir, "certificate_files", out, n_batches)
    pdfs = certificates.certificate_pdfs(files)
    extracted = write_append_stream(
        certificates.extract_from_files(pdfs, decode), out, "mined"
    ).stream()
    assessments = extracted.filter(certificates.has_assessment()).select(
        *LOT_KEY,
        *PERIOD_KEY,
        "amount",
        "file_path",
        "modified_at",
        lit(1).alias("n_files"),
    )
    history_sink, _ = run_concurrently(
        spark,
        lambda: write_update_stream(latest_certificates(assessments), out, "history"),
        lambda: write_append_stream(
            certificates.rejected_documents(extracted), out, "quarantine"
        ),
    )
    return get_latest_updates(history_sink.rows(), LOT_KEY + PERIOD_KEY)


def valuation_change_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    n_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Record every change to a property's assessed total in ``changes`` as captures arrive.

    Late captures are ordered by event time, and any changes they invalidate are retracted. The few
    changes between captures in the same minute are stored with that minute's bucket in ``slots``.
    """
    out = resolve_output_folder(spark, output_dir)
    details = read_arrivals(spark, input_dir, "property_details", out, n_batches)
    parsed = valuation.parse_amounts(details, {"total": "total_text"}).dropna(
        subset="total"
    )
    bucket_sink = write_update_stream(valuation.bucket_captures(parsed), out, "slots")
    bucket_key = [*LOT_KEY, "slot"]

    def derive_changes(bucket_updates: DataFrame) -> DataFrame:
        return valuation.changes_between_buckets(
            get_latest_updates(bucket_updates, bucket_key)
        )

    cross_bucket_changes = maintain_derived_groups(
        bucket_sink.stream().drop("changes"), out, "changes", LOT_KEY, derive_changes
    )
    # Filtering first is safe: a bucket only gains captures, so once it has a change it always will.
    buckets_with_changes = (
        bucket_sink.rows().filter(size("changes") > 0).drop("first", "last")
    )
    return valuation.assessed_total_changes(
        get_latest_updates(buckets_with_changes, bucket_key), cross_bucket_changes
    )
