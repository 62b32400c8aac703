"""Streaming jobs for incoming report requests."""

from datetime import date
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lotledger.domain import AS_OF, PESOS_PER_UNIT
from lotledger.operators import requests as request_ops
from lotledger.operators.addresses import rejected_requests, select_subjects
from lotledger.operators.portals import parse_detail_pages, parse_statement_pages
from lotledger.operators.records import (
    RECORD_SCHEMA,
    reports_from_records,
    resolve_in_records,
)
from lotledger.operators.report import REPORT_SCHEMA
from lotledger.plans import inputs
from lotledger.plans.record_store import property_record_store
from lotledger.session import (
    checkpointed,
    run_concurrently,
    resolve_output_folder,
    materialize,
)
from lotledger.sources.pdf import Decoder, plain_pdf_pages
from lotledger.sources.snapshots import (
    pin_setting,
    read_commune_partitions,
    read_parts,
    write_part,
)
from lotledger.streaming.arrivals import DEFAULT_BATCHES, read_arrivals
from lotledger.streaming.sinks import (
    for_each_batch,
    get_latest_updates,
    maintain_derived_groups,
    write_append_stream,
    write_update_stream,
)


def property_report_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = AS_OF,
    rate: Decimal = PESOS_PER_UNIT,
    decode: Decoder = plain_pdf_pages,
    refresh: bool = False,
    n_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Process each incoming report request once, writing to ``reports`` or ``rejected_requests``.

    The property ``records`` table is built from the roll, pages and certificates on the first run
    and on ``refresh``. Each batch reads only the partitions for its own communes and appends one
    part to each output table.
    """
    out = resolve_output_folder(spark, output_dir)
    property_record_store(spark, input_dir, out, decode=decode, refresh=refresh)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        place_matches = checkpointed(
            inputs.match_request_places(spark, input_dir, materialize(batch_df, spark))
        )
        commune_codes = inputs.collect_requested_communes(place_matches)
        records = read_commune_partitions(
            spark, f"{out}/records", RECORD_SCHEMA, commune_codes
        )
        resolved = checkpointed(resolve_in_records(place_matches, records))
        reports = reports_from_records(select_subjects(resolved), records, as_of, rate)
        run_concurrently(
            spark,
            lambda: write_part(reports, f"{out}/reports", batch_id),
            lambda: write_part(
                rejected_requests(resolved), f"{out}/rejected_requests", batch_id
            ),
        )

    requests = read_arrivals(spark, input_dir, "report_requests", out, n_batches)
    for_each_batch(
        request_ops.deduplicate_requests(requests), out, "reports", process_batch
    )
    return read_parts(spark, f"{out}/reports", REPORT_SCHEMA)


def request_demand_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    n_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain request counts per commune and day in ``demand``, deduplicating redeliveries."""
    out = resolve_output_folder(spark, output_dir)
    requests = read_arrivals(spark, input_dir, "report_requests", out, n_batches)
    demand_sink = write_update_stream(request_ops.daily_demand(requests), out, "demand")
    return get_latest_updates(demand_sink.rows(), ["request_day", "commune_form"])


def request_bursts_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    gap_minutes: int = 30,
    n_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Sessionise requests for the same address into ``bursts``, so one report can serve each.

    A late request may merge two bursts, so an address's bursts are recomputed on every update.
    """
    out = resolve_output_folder(spark, output_dir)
    pin_setting(spark, out, "gap_minutes", gap_minutes)
    address_key = request_ops.REQUEST_ADDRESS_KEY
    requests = read_arrivals(spark, input_dir, "report_requests", out, n_batches)
    bucket_sink = write_update_stream(
        request_ops.bucket_requests(requests, gap_minutes), out, "slots"
    )

    def derive_bursts(updates: DataFrame) -> DataFrame:
        return request_ops.sessionise_requests(
            get_latest_updates(updates, [*address_key, "slot"]), gap_minutes
        )

    return maintain_derived_groups(
        bucket_sink.stream(), out, "bursts", address_key, derive_bursts
    )


def _to_fetch_events(pages: DataFrame, kind: str) -> DataFrame:
    event_time = col("fetched_at").alias("happened_at")
    return pages.filter("is_usable").select(
        "request_id", lit(kind).alias("kind"), event_time
    )


def request_page_latency_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    limit_minutes: int = 30,
    n_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Track in ``request_states`` which requests both portals served within ``limit_minutes``.

    Requests and usable pages are buffered in a stream-stream join, so either may arrive first.
    Those that match within the time limit are written to ``events``.
    """
    out = resolve_output_folder(spark, output_dir)
    pin_setting(spark, out, "limit_minutes", limit_minutes)
    table_names = ["report_requests", "detail_pages", "treasury_pages"]
    requests, *page_streams = run_concurrently(
        spark,
        *[
            partial(read_arrivals, spark, input_dir, name, out, n_batches)
            for name in table_names
        ],
    )
    details, statements = (
        pages.dropna(subset="request_id").select("request_id", "fetched_at", "html")
        for pages in page_streams
    )
    fetches = _to_fetch_events(parse_detail_pages(details, fields=()), "detail").union(
        _to_fetch_events(parse_statement_pages(statements, cells={}), "treasury")
    )
    event_sink = write_append_stream(
        request_ops.filter_timely_events(requests, fetches, limit_minutes),
        out,
        "events",
    )
    state_sink = write_update_stream(
        request_ops.service_times(event_sink.stream()), out, "request_states"
    )
    return get_latest_updates(state_sink.rows(), ["request_id"])
