"""Input readers shared by several jobs.

Index files, certificates and roll text files are each read from a folder of raw files named after
the table, falling back to the landed Parquet table.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit, pmod, regexp_replace, xxhash64
from pyspark.sql.types import DataType

from lotledger.domain import Period
from lotledger.operators.addresses import (
    match_raw_addresses,
    resolve_request_communes,
    resolve_requests,
    select_subjects,
)
from lotledger.operators.certificates import (
    certificate_pdfs,
    is_pdf,
    extract_from_pages,
    parse_path_key,
)
from lotledger.operators.history import certified_totals, offered_periods
from lotledger.operators.portals import (
    PAGE_COLUMNS,
    latest_usable_pages,
    parse_detail_pages,
)
from lotledger.operators.report import Documents, RowFilter
from lotledger.operators.requests import deduplicate_requests
from lotledger.operators.roll import (
    ATTRIBUTES,
    current_roll,
    deduplicate_roll,
    valued_lots,
)
from lotledger.session import (
    checkpointed,
    run_concurrently,
    new_scratch_folder,
    get_shuffle_partitions,
    materialize,
)
from lotledger.sources.files import with_contents
from lotledger.sources.fixed_width import read_numbered_lines
from lotledger.sources.folders import is_folder, list_partition_numbers
from lotledger.sources.keyed_json import Layout, split_index_files, split_index_folder
from lotledger.sources.listing import list_documents
from lotledger.sources.pages import extract_options
from lotledger.sources.pdf import Decoder
from lotledger.sources.snapshots import write_lines
from lotledger.sources.tables import read_documents, read_table


def roll_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the delivered roll lines. For folder input, file name order determines recency."""
    if is_folder(spark, f"{input_dir}/roll_lines"):
        return read_numbered_lines(spark, f"{input_dir}/roll_lines")
    return read_documents(spark, input_dir, "roll_lines")


def read_roll_deliveries(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read roll lines with a sort key that is stable across runs: ``delivery``, then ``line_id``.

    For landed lines, the ids already define that order. For folder input, the key is the file name
    and line number, independent of any other files in the folder.
    """
    if is_folder(spark, f"{input_dir}/roll_lines"):
        lines = read_numbered_lines(spark, f"{input_dir}/roll_lines", per_file=True)
        return lines.withColumn("delivery", col("file_name"))
    return roll_lines(spark, input_dir).withColumn("delivery", lit(""))


def ensure_roll_text_folder(
    spark: SparkSession, input_dir: str, output_dir: str
) -> str:
    """Return the fixed-width roll folder, exporting the table under ``output_dir`` if needed."""
    if is_folder(spark, f"{input_dir}/roll_lines"):
        return f"{input_dir}/roll_lines"
    # Readers strip a byte order mark at the start of a file, so prepend a blank line to keep it.
    bom_safe_text = regexp_replace("line_text", "^\ufeff", "\n\ufeff")
    return write_lines(
        roll_lines(spark, input_dir).select(bom_safe_text), f"{output_dir}/landed_lines"
    )


def read_index_entries(
    spark: SparkSession,
    input_dir: str,
    value_type: DataType,
    layout: Layout = Layout.BY_NAME,
) -> tuple[DataFrame, DataFrame]:
    """Read the JSON index files, returning their entries and the invalid files and lines."""
    if is_folder(spark, f"{input_dir}/index_files"):
        return split_index_folder(spark, f"{input_dir}/index_files", value_type, layout)
    return split_index_files(
        read_documents(spark, input_dir, "index_files"), value_type, layout
    )


def _commune_filter(commune_code: Column, codes: Sequence[int] | None) -> Column:
    return lit(True) if codes is None else commune_code.isin(list(codes))


def certificate_files(
    spark: SparkSession,
    input_dir: str,
    glob: str = "*.pdf",
    codes: Sequence[int] | None = None,
) -> DataFrame:
    """Read one row per downloaded certificate, optionally filtered to the commune ``codes``.

    For folder input, listing skips other communes' subfolders and file names must match ``glob``.
    """
    folder = f"{input_dir}/certificate_files"
    commune_code = parse_path_key()["commune_code"]
    commune_filter = _commune_filter(commune_code, codes)
    if is_folder(spark, folder):
        listing = list_documents(
            spark, folder, glob, skip=commune_code.isNotNull() & ~commune_filter
        )
        return with_contents(listing.filter(commune_filter), folder)
    return read_documents(spark, input_dir, "certificate_files").filter(commune_filter)


def _iter_new_pdfs_from_folder(
    folder: str, processed: DataFrame, batch_size: int
) -> Iterator[DataFrame]:
    spark = processed.sparkSession
    pending = materialize(
        list_documents(spark, folder).join(processed, "file_path", "anti")
    )
    n_batches = math.ceil(pending.count() / batch_size)
    staging_dir = new_scratch_folder(spark)
    hash_bucket = pmod(xxhash64("file_path"), lit(max(n_batches, 1)))
    batched_files = pending.withColumn("portion", hash_bucket).hint(
        "rebalance", "portion"
    )
    batched_files.write.partitionBy("portion").parquet(staging_dir)
    for batch_id in list_partition_numbers(spark, staging_dir, "portion"):
        listing = spark.read.schema(pending.schema).parquet(
            f"{staging_dir}/portion={batch_id}"
        )
        yield with_contents(
            listing.repartition(get_shuffle_partitions(spark), "file_path"), folder
        )


def _iter_new_pdfs_from_table(
    files: DataFrame, processed: DataFrame, batch_size: int
) -> Iterator[DataFrame]:
    pdfs = files.withColumn("landed_in", col("_metadata.file_path")).filter(is_pdf())
    paths = pdfs.select("landed_in", "file_path")
    pending_counts = (
        paths.join(processed, "file_path", "anti").groupBy("landed_in").count()
    )
    batches, n_assigned = defaultdict(list), 0
    for source_file, n_pending in sorted(pending_counts.collect()):
        batches[n_assigned // batch_size].append(source_file)
        n_assigned += n_pending
    # A processed certificate can only appear in a pending source file if it was ingested twice.
    duplicates = materialize(
        paths.join(pending_counts, "landed_in", "semi").join(
            processed, "file_path", "semi"
        )
    )
    for batch in batches.values():
        yield pdfs.filter(col("landed_in").isin(batch)).join(
            duplicates, "file_path", "anti"
        )


def iter_new_pdf_batches(
    input_dir: str, processed: DataFrame, batch_size: int
) -> Iterator[DataFrame]:
    """Yield batches of about ``batch_size`` PDFs whose ``file_path`` is not in ``processed``.

    New files are identified by path alone, and each batch reads only its own file contents.
    A Parquet file in the landed table is never split across batches.
    """
    spark = processed.sparkSession
    folder = f"{input_dir}/certificate_files"
    if is_folder(spark, folder):
        return map(
            certificate_pdfs, _iter_new_pdfs_from_folder(folder, processed, batch_size)
        )
    files = read_table(spark, input_dir, "certificate_files")
    return map(
        certificate_pdfs, _iter_new_pdfs_from_table(files, processed, batch_size)
    )


def read_downloaded_pdfs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the downloaded ``.pdf`` files, with the property key parsed from each path."""
    return certificate_pdfs(certificate_files(spark, input_dir))


def read_available_periods(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the available certificate periods from the saved search forms."""
    forms = read_documents(spark, input_dir, "menu_pages").select("chosen", "html")
    return offered_periods(extract_options(forms))


def read_saved_pages(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    """Read one portal's saved pages, with their id, property key and fetch time."""
    return read_documents(spark, input_dir, table_name).select(*PAGE_COLUMNS, "html")


def read_report_documents(
    spark: SparkSession,
    input_dir: str,
    decoder: Decoder,
    codes: Sequence[int] | None = None,
) -> Documents:
    """Read the pages and certificates used to build reports, optionally filtered by commune."""
    commune_filter = _commune_filter(col("commune_code"), codes)
    return Documents(
        read_saved_pages(spark, input_dir, "detail_pages").filter(commune_filter),
        read_saved_pages(spark, input_dir, "treasury_pages").filter(commune_filter),
        certificate_pdfs(certificate_files(spark, input_dir, codes=codes)),
        decoder,
    )


def read_portal_totals(
    spark: SparkSession, input_dir: str, prefilter: RowFilter | None = None
) -> DataFrame:
    """Read the address and total from each property's latest usable detail page."""
    fields = ["address", "total_text"]
    pages = read_saved_pages(spark, input_dir, "detail_pages")
    return latest_usable_pages(
        parse_detail_pages(prefilter(pages) if prefilter else pages, fields), fields
    )


def read_current_roll(
    spark: SparkSession, input_dir: str, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Read the current roll from the delivered lines."""
    return current_roll(roll_lines(spark, input_dir), attributes)


def read_stored_roll(
    spark: SparkSession,
    input_dir: str,
    attributes: Sequence[str] = ATTRIBUTES,
    period: Period | None = None,
) -> DataFrame:
    """Read and deduplicate the stored rolls, optionally filtered to one period."""
    return deduplicate_roll(
        read_table(spark, input_dir, "roll_snapshots"), attributes, period
    )


def read_stored_lots(
    spark: SparkSession, input_dir: str, period: Period, attributes: Sequence[str] = ()
) -> DataFrame:
    """Read the lots with a positive assessed total from the stored roll for ``period``."""
    return valued_lots(
        read_table(spark, input_dir, "roll_snapshots"), period, attributes
    )


def read_raw_requests(spark: SparkSession, input_dir: str, *fields: str) -> DataFrame:
    """Read deduplicated requests with the raw values of the selected fields."""
    requests = read_table(spark, input_dir, "report_requests")
    return deduplicate_requests(requests.select("request_id", *fields))


def match_request_places(
    spark: SparkSession, input_dir: str, requests: DataFrame | None = None
) -> DataFrame:
    """Match ``requests`` (by default, all landed requests) to the ``communes`` table."""
    if requests is None:
        requests = read_table(spark, input_dir, "report_requests")
    return resolve_request_communes(requests, read_table(spark, input_dir, "communes"))


def collect_requested_communes(matched_requests: DataFrame) -> list[int]:
    """Collect the distinct requested commune codes. The ``communes`` table bounds their count."""
    return matched_requests.agg(collect_set("commune_code")).first()[0]


def read_resolved_requests(
    spark: SparkSession, input_dir: str, roll: DataFrame
) -> DataFrame:
    """Read all landed requests and resolve them against ``roll``."""
    raw_requests = read_table(spark, input_dir, "report_requests")
    return resolve_requests(
        match_request_places(spark, input_dir, raw_requests),
        match_raw_addresses(roll, raw_requests),
    )


def load_roll_and_requests(
    spark: SparkSession,
    input_dir: str,
    attributes: Sequence[str] = (),
    requests: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Load and checkpoint the current roll with addresses and the requests resolved against it."""
    roll, matched_requests = run_concurrently(
        spark,
        lambda: checkpointed(
            read_current_roll(spark, input_dir, ["address", *attributes])
        ),
        lambda: checkpointed(match_request_places(spark, input_dir, requests)),
    )
    return roll, checkpointed(
        resolve_requests(matched_requests, match_raw_addresses(roll, matched_requests))
    )


def load_requested_properties(
    spark: SparkSession, input_dir: str, roll: DataFrame
) -> DataFrame:
    """Load and checkpoint the id and property of each request that resolves against ``roll``."""
    return checkpointed(select_subjects(read_resolved_requests(spark, input_dir, roll)))


def read_certificate_statements(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the first statement of each certificate from its stored page text."""
    return extract_from_pages(read_table(spark, input_dir, "certificate_pages"))


def read_certified_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the certified total for each property and period from the stored page text."""
    return certified_totals(read_certificate_statements(spark, input_dir))
