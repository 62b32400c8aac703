"""Two-stage report pipeline: persist the roll once, then serve requests from it separately."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from lotledger.domain import AS_OF, LOT_KEY, PERIOD_KEY, PESOS_PER_UNIT
from lotledger.operators.addresses import (
    match_raw_addresses,
    resolve_requests,
    select_subjects,
)
from lotledger.operators.report import build_responses, build_reports
from lotledger.operators.roll import filter_communes
from lotledger.operators.rows import latest
from lotledger.plans import inputs
from lotledger.session import checkpointed, resolve_output_folder
from lotledger.sources.pdf import Decoder, plain_pdf_pages
from lotledger.sources.snapshots import (
    find_current_version,
    read_snapshot,
    write_snapshot,
)
from lotledger.sources.tables import ROLL_SCHEMA


def prepare_roll(
    spark: SparkSession, input_dir: str, output_dir: str, *, refresh: bool = False
) -> DataFrame:
    """Write the current roll for all communes to ``roll``, partitioned by commune.

    An existing complete snapshot is reused without reparsing, unless ``refresh`` is set.
    """
    path = f"{output_dir}/roll"
    if refresh or find_current_version(spark, path) is None:
        roll = inputs.read_current_roll(spark, input_dir)
        write_snapshot(roll, path, ["commune_code"], rebalance=True)
    return read_snapshot(spark, path, ROLL_SCHEMA)


def _read_roll_for_communes(
    spark: SparkSession, store_path: str, commune_codes: list[int]
) -> DataFrame:
    """Read the latest record for each property from the given commune partitions."""
    stored_roll = read_snapshot(spark, store_path, f"line_id bigint, {ROLL_SCHEMA}")
    order_cols = [*PERIOD_KEY, "line_id"]
    lines = filter_communes(stored_roll, commune_codes).select(
        *LOT_KEY, *order_cols, "address", "assessed_total"
    )
    return latest(lines, LOT_KEY, order_cols)


def answer_requests(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    roll_store: str,
    as_of: date = AS_OF,
    rate: Decimal = PESOS_PER_UNIT,
    decode: Decoder = plain_pdf_pages,
    requests: DataFrame | None = None,
) -> DataFrame:
    """Write each request's full report or rejection reason to ``answers``, using a stored roll.

    ``roll_store`` is the ``roll`` table written by ``prepare_roll`` or ``national_roll_load``; a
    missing or partially written table raises an error. The raw roll is not needed, and page scans
    are filtered to the requested communes. Pass ``requests`` to override the landed requests.
    """
    matched_requests = checkpointed(
        inputs.match_request_places(spark, input_dir, requests)
    )
    commune_codes = inputs.collect_requested_communes(matched_requests)
    roll = checkpointed(_read_roll_for_communes(spark, roll_store, commune_codes))
    resolved = checkpointed(
        resolve_requests(matched_requests, match_raw_addresses(roll, matched_requests))
    )
    documents = inputs.read_report_documents(spark, input_dir, decode, commune_codes)
    reports = build_reports(select_subjects(resolved), roll, documents, as_of, rate)
    path = f"{resolve_output_folder(spark, output_dir)}/answers"
    return write_snapshot(build_responses(resolved, roll, reports), path)


def prepared_roll_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = AS_OF,
    rate: Decimal = PESOS_PER_UNIT,
    refresh: bool = False,
) -> DataFrame:
    """Build the ``roll`` table if needed, then serve all landed requests from it."""
    output_root = resolve_output_folder(spark, output_dir)
    prepare_roll(spark, input_dir, output_root, refresh=refresh)
    return answer_requests(
        spark,
        input_dir,
        output_root,
        roll_store=f"{output_root}/roll",
        as_of=as_of,
        rate=rate,
    )
