"""Jobs that build, refresh and export property reports."""

from datetime import UTC, date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from lotledger.domain import (
    AS_OF,
    BLOCK_KEY,
    LOT_KEY,
    PESOS_PER_UNIT,
    STORED_PERIOD,
    Period,
)
from lotledger.operators.addresses import rejected_requests, select_subjects
from lotledger.operators.ratio_studies import land_ratios
from lotledger.operators.report import (
    REPORT_SCHEMA,
    build_reports,
    build_property_summaries,
    stale_reports,
)
from lotledger.operators.report_page import render_pages
from lotledger.plans import inputs
from lotledger.plans.arrears import property_arrears
from lotledger.session import checkpointed, resolve_output_folder
from lotledger.sources.files import publish_files
from lotledger.sources.pdf import Decoder, plain_pdf_pages
from lotledger.sources.revisions import VersionedTable
from lotledger.sources.snapshots import pin_setting, write_snapshot, write_snapshots
from lotledger.sources.tables import read_table

# When the stored reports were built.
REPORT_CUTOFF = datetime(2025, 5, 1, tzinfo=UTC)


def property_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = AS_OF,
    rate: Decimal = PESOS_PER_UNIT,
    decode: Decoder = plain_pdf_pages,
    requests: DataFrame | None = None,
) -> DataFrame:
    """Build the full tax report for every request from the raw roll, pages and certificates.

    Every request is written to either ``reports`` or ``rejected_requests``. Pass ``requests`` to
    override the landed requests. Only the pages and certificates of the requested blocks are
    parsed. To also avoid reparsing the roll on every run, use ``answer_requests``.
    """
    roll, resolved = inputs.load_roll_and_requests(spark, input_dir, requests=requests)
    documents = inputs.read_report_documents(spark, input_dir, decode)
    reports, _ = write_snapshots(
        resolve_output_folder(spark, output_dir),
        reports=build_reports(select_subjects(resolved), roll, documents, as_of, rate),
        rejected_requests=rejected_requests(resolved),
    )
    return reports


def report_page_export(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = AS_OF,
    rate: Decimal = PESOS_PER_UNIT,
    decode: Decoder = plain_pdf_pages,
) -> DataFrame:
    """Write each report to ``pages`` as an HTML file with its history chart and comparables.

    Returns one row per file, with its name and size.
    """
    output_root = resolve_output_folder(spark, output_dir)
    reports = property_report(
        spark, input_dir, output_root, as_of=as_of, rate=rate, decode=decode
    )
    pages = render_pages(reports).withColumn(
        "n_bytes", length("file_bytes").cast("bigint")
    )
    return publish_files(pages, f"{output_root}/pages")


def report_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: datetime = REPORT_CUTOFF,
    as_of: date = AS_OF,
    rate: Decimal = PESOS_PER_UNIT,
    decode: Decoder = plain_pdf_pages,
) -> DataFrame:
    """Rebuild the reports in ``report_store`` affected by documents landed since ``cutoff``.

    A missing store is first initialised as of the cutoff; a store built with a different ``as_of``
    or ``rate`` raises an error. Only buckets containing a stale report are rewritten. Returns the
    refreshed requests, with a flag for each type of update.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/report_store"
    pin_setting(spark, path, "as_of", as_of)
    pin_setting(spark, path, "rate", f"{Decimal(rate).normalize():f}")
    roll = checkpointed(inputs.read_current_roll(spark, input_dir, ["address"]))
    documents = inputs.read_report_documents(spark, input_dir, decode)

    def build_initial_reports() -> DataFrame:
        requests = inputs.read_resolved_requests(spark, input_dir, roll)
        subjects = checkpointed(
            select_subjects(requests.filter(col("requested_at") < cutoff))
        )
        return build_reports(
            subjects,
            roll,
            documents.landed(lambda landed_at: landed_at < cutoff),
            as_of,
            rate,
        )

    store = VersionedTable(spark, path, BLOCK_KEY, REPORT_SCHEMA)
    store.start_with(build_initial_reports)
    new_documents = documents.landed(lambda landed_at: landed_at >= cutoff)
    stale = checkpointed(
        stale_reports(store.read().select("request_id", *LOT_KEY), roll, new_documents)
    )
    rebuilt = build_reports(
        stale.select("request_id", *LOT_KEY), roll, documents, as_of, rate
    )
    store.revise(
        stale,
        lambda existing: existing.join(stale, "request_id", "anti").unionByName(
            rebuilt
        ),
    )
    return stale


def property_dossier(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    period: Period = STORED_PERIOD,
    as_of: date = AS_OF,
    rate: Decimal = PESOS_PER_UNIT,
) -> DataFrame:
    """Summarise each roll property's land ratio, arrears and certified assessment in one row.

    Writes ``dossiers``, partitioned by commune.
    """
    summaries = build_property_summaries(
        inputs.read_stored_roll(
            spark, input_dir, ["address", "use_code", "assessed_total"], period
        ),
        land_ratios(read_table(spark, input_dir, "property_details"), rate),
        property_arrears(spark, input_dir, as_of=as_of),
        inputs.read_certificate_statements(spark, input_dir),
    )
    path = f"{resolve_output_folder(spark, output_dir)}/dossiers"
    return write_snapshot(summaries, path, ["commune_code"], rebalance=True)
