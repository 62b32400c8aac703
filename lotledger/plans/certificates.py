"""Batch jobs that decode and parse assessment certificates and build histories from them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from lotledger.domain import AS_OF, LOT_KEY
from lotledger.operators import certificates, history
from lotledger.operators.refiling import UNFILEABLE_STATUSES, plan_refiling
from lotledger.plans import inputs
from lotledger.session import checkpointed, run_concurrently, resolve_output_folder
from lotledger.sources.pdf import Decoder, extract_document_pages, plain_pdf_pages
from lotledger.sources.series_files import read_series, write_series
from lotledger.sources.snapshots import (
    append_parts,
    read_parts,
    write_snapshot,
    write_snapshots,
)
from lotledger.sources.tables import KEY_SCHEMA, read_table

_PAGES_SCHEMA = (
    f"file_path string, page_no int, {KEY_SCHEMA}, page_text string, failure string"
)


def certificate_inventory(spark: SparkSession, input_dir: str) -> DataFrame:
    """List downloads with their property, period and size, flagging corrupt and duplicate files."""
    return certificates.build_inventory(inputs.read_downloaded_pdfs(spark, input_dir))


def certificate_page_texts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    decode: Decoder = plain_pdf_pages,
    files_per_commit: int = 1_000_000,
) -> DataFrame:
    """Decode all certificates into the ``pages`` table, recording failures instead of aborting.

    Commits in batches of about ``files_per_commit`` files. Later runs decode only uncommitted
    files, whether resuming after an interruption or picking up new downloads.
    """

    def extract_pages(files: DataFrame) -> DataFrame:
        pages = extract_document_pages(files, decode)
        return pages.select("file_path", "page_no", *LOT_KEY, "page_text", "failure")

    path = f"{resolve_output_folder(spark, output_dir)}/pages"
    processed_files = read_parts(spark, path, _PAGES_SCHEMA).select("file_path")
    append_parts(
        spark,
        path,
        map(
            extract_pages,
            inputs.iter_new_pdf_batches(input_dir, processed_files, files_per_commit),
        ),
    )
    return read_parts(spark, path, _PAGES_SCHEMA)


def certificate_refiling(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    decode: Decoder = plain_pdf_pages,
) -> DataFrame:
    """Identify each downloaded file's property and semester from its text.

    Misplaced and misnamed files are listed with their target path in ``to_refile``, and corrupt
    and unidentified ones in ``set_aside``. No files are moved.
    """
    files = inputs.certificate_files(spark, input_dir, glob="*")
    plan = checkpointed(
        plan_refiling(files, read_table(spark, input_dir, "communes"), decode)
    )
    status = col("status")
    unfileable = plan.filter(status.isin(*UNFILEABLE_STATUSES))
    misplaced = plan.filter(~status.isin(*UNFILEABLE_STATUSES, "in_place"))
    write_snapshots(
        resolve_output_folder(spark, output_dir),
        to_refile=misplaced.select("file_path", "target_path", status.alias("reason")),
        set_aside=unfileable.select("file_path", status.alias("reason")),
    )
    return plan


def certificate_fetch_plan(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = AS_OF,
) -> DataFrame:
    """Determine the certificate download status for each property and recent semester.

    ``plan`` is partitioned by status: ``to_fetch`` is the download list, ``not_offered`` contains
    the skipped periods and ``held`` the certificates already downloaded.
    """
    plan = history.plan_certificate_fetches(
        inputs.read_current_roll(spark, input_dir, ()),
        inputs.read_downloaded_pdfs(spark, input_dir),
        inputs.read_available_periods(spark, input_dir),
        as_of,
    )
    return write_snapshot(
        plan, f"{resolve_output_folder(spark, output_dir)}/plan", ["status"]
    )


def assessment_history(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = AS_OF,
    decode: Decoder = plain_pdf_pages,
) -> DataFrame:
    """Extract each property's recent assessed totals by semester from the PDF certificates.

    Writes the ``series`` as JSON, and lists files that yielded no assessment in ``set_aside``.
    """
    output_path = resolve_output_folder(spark, output_dir)
    extracted = checkpointed(
        certificates.extract_from_files(
            inputs.read_downloaded_pdfs(spark, input_dir), decode
        )
    )
    series = history.recent_history(extracted, as_of)
    run_concurrently(
        spark,
        lambda: write_series(series, f"{output_path}/series"),
        lambda: write_snapshot(
            certificates.rejected_documents(extracted), f"{output_path}/set_aside"
        ),
    )
    return series


def certificate_assessments(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract each certificate's total from its combined pages. Writes ``mined`` and ``rejected``."""
    documents = checkpointed(inputs.read_certificate_statements(spark, input_dir))
    write_snapshots(
        resolve_output_folder(spark, output_dir),
        mined=documents.filter(certificates.has_assessment()).drop("status"),
        rejected=certificates.rejected_documents(documents),
    )
    return documents


def history_series_export(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each property's full assessment history as chart-ready JSON ``series``."""
    series = history.history_series(
        inputs.read_certificate_statements(spark, input_dir)
    )
    folder = write_series(series, f"{resolve_output_folder(spark, output_dir)}/series")
    exported = history.parse_series_json(read_series(spark, folder))
    n_points = size("amounts").cast("bigint").alias("n_points")
    return exported.select(*LOT_KEY, n_points, "labels", "amounts")


def assessment_growth(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each property's change in certified assessment between known semesters."""
    return history.with_growth(inputs.read_certified_totals(spark, input_dir))


def assessment_panel(
    spark: SparkSession, input_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Build a gapless series for each certified property, forward-filling its last known total."""
    return history.build_panel(inputs.read_certified_totals(spark, input_dir), as_of)


def certificate_roll_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile certified assessments with the roll for the same semester."""
    roll_history = inputs.read_stored_roll(spark, input_dir, ["assessed_total"])
    return history.reconcile_with_roll(
        inputs.read_certified_totals(spark, input_dir), roll_history
    )
