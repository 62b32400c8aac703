"""Steps that transform certificates into a time series for charting."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lotledger.domain import AS_OF, LOT_KEY
from lotledger.operators import certificates, history
from lotledger.plans import inputs
from lotledger.sources import pdf
from lotledger.sources.tables import read_table


def period_grid(
    spark: SparkSession, input_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Generate one row per roll property and semester that its history should cover."""
    return history.period_grid(
        inputs.read_current_roll(spark, input_dir, ()).select(*LOT_KEY), as_of
    )


def available_periods(
    spark: SparkSession, input_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Flag the semesters for which the portal offers a certificate, per property."""
    grid = period_grid(spark, input_dir, as_of=as_of)
    return history.flag_offered_periods(
        grid, inputs.read_available_periods(spark, input_dir)
    )


def document_pages(
    spark: SparkSession, input_dir: str, *, decode: pdf.Decoder = pdf.plain_pdf_pages
) -> DataFrame:
    """Extract the text of each page from every downloaded file."""
    files = inputs.certificate_files(spark, input_dir).drop("modified_at")
    return pdf.extract_document_pages(files, decode).select(
        "file_path", "page_no", "page_text", "failure"
    )


def assemble_text(spark: SparkSession, input_dir: str) -> DataFrame:
    """Concatenate each certificate's pages into its full text."""
    return certificates.assemble_text(read_table(spark, input_dir, "certificate_pages"))


def extract_assessments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the first assessed total from every downloaded PDF."""
    return certificates.extract_from_files(
        inputs.read_downloaded_pdfs(spark, input_dir)
    )


def with_period_label(spark: SparkSession, input_dir: str) -> DataFrame:
    """Add the period label used in charts to every certified total."""
    return history.with_period_label(inputs.read_certified_totals(spark, input_dir))


def history_series(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate each property's extracted assessments into arrays of labels and amounts."""
    return history.history_series(inputs.read_certificate_statements(spark, input_dir))


def series_json(spark: SparkSession, input_dir: str) -> DataFrame:
    """Serialise each property's series to JSON."""
    return history.series_json(history_series(spark, input_dir))
