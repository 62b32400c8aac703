"""Precompute property records from the roll, pages and certificates to serve report requests."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lotledger.domain import AS_OF, LOT_KEY, PESOS_PER_UNIT
from lotledger.operators.addresses import resolve_request_communes, select_subjects
from lotledger.operators.certificates import extract_from_files, rejected_documents
from lotledger.operators.joins import lookup_by_key
from lotledger.operators.portals import (
    parse_detail_pages,
    parse_statement_pages,
    unusable_pages,
)
from lotledger.operators.records import (
    RECORD_SCHEMA,
    build_property_records,
    reports_from_records,
    resolve_in_records,
)
from lotledger.operators.requests import REQUEST_FIELDS
from lotledger.plans import inputs
from lotledger.session import checkpointed, run_concurrently, resolve_output_folder
from lotledger.sources.pdf import Decoder, plain_pdf_pages
from lotledger.sources.snapshots import (
    read_commune_partitions,
    read_snapshot,
    reuse_or_publish,
    write_snapshots,
)
from lotledger.sources.tables import read_table


def property_record_store(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    decode: Decoder = plain_pdf_pages,
    refresh: bool = False,
) -> DataFrame:
    """Write one denormalised record per roll property to ``records``, partitioned by commune.

    Failed fetches go to ``unusable_pages``, and certificates that are corrupt, unmatched or missing
    a key go to ``set_aside``, each with a reason. An existing complete store is reused without
    rerunning extraction, unless ``refresh`` is set.
    """
    output_root = resolve_output_folder(spark, output_dir)

    def build_and_write_records(folder: str) -> None:
        documents = inputs.read_report_documents(spark, input_dir, decode)
        details, statements, assessments = run_concurrently(
            spark,
            lambda: checkpointed(parse_detail_pages(documents.detail_pages)),
            lambda: checkpointed(parse_statement_pages(documents.treasury_pages)),
            lambda: checkpointed(extract_from_files(documents.pdfs, decode)),
        )
        detail_failures = unusable_pages(details).withColumn("portal", lit("detail"))
        treasury_failures = unusable_pages(statements).withColumn(
            "portal", lit("treasury")
        )
        failed_pages = detail_failures.union(treasury_failures)
        write_snapshots(
            output_root,
            unusable_pages=failed_pages,
            set_aside=rejected_documents(assessments),
        )
        roll = inputs.read_current_roll(spark, input_dir, ["address"])
        records = build_property_records(roll, details, statements, assessments)
        sorted_records = records.hint("rebalance", "commune_code").sortWithinPartitions(
            *LOT_KEY
        )
        sorted_records.write.partitionBy("commune_code").parquet(folder)

    reuse_or_publish(spark, f"{output_root}/records", build_and_write_records, refresh)
    return read_snapshot(spark, f"{output_root}/records", RECORD_SCHEMA)


def answer_from_records(
    spark: SparkSession,
    input_dir: str,
    *,
    record_store: str,
    as_of: date = AS_OF,
    rate: Decimal = PESOS_PER_UNIT,
    requests: DataFrame | None = None,
    communes: DataFrame | None = None,
) -> DataFrame:
    """Return each request's ``status`` and, if ``ok``, its report, using only the record store.

    ``record_store`` is the ``records`` table written by ``property_record_store``; a missing or
    partially written table raises an error. Only the requested commune partitions are read.
    ``requests`` and the ``communes`` lookup table default to the landed tables.
    """
    requests = (
        read_table(spark, input_dir, "report_requests")
        if requests is None
        else requests
    )
    communes = (
        read_table(spark, input_dir, "communes") if communes is None else communes
    )
    matched_requests = checkpointed(resolve_request_communes(requests, communes))
    records = read_commune_partitions(
        spark,
        record_store,
        RECORD_SCHEMA,
        inputs.collect_requested_communes(matched_requests),
    )
    resolved = checkpointed(resolve_in_records(matched_requests, records))
    reports = reports_from_records(select_subjects(resolved), records, as_of, rate)
    statuses = resolved.select("request_id", "status", *LOT_KEY)
    return lookup_by_key(statuses, reports.drop(*LOT_KEY), ["request_id"])


def answer_one_request(
    spark: SparkSession,
    input_dir: str,
    *,
    record_store: str,
    region: str,
    commune: str,
    street: str,
    number: str,
    as_of: date = AS_OF,
    rate: Decimal = PESOS_PER_UNIT,
    communes: DataFrame | None = None,
) -> DataFrame:
    """Return the response for one user-entered address from its commune's property records."""
    value_name_pairs = zip((region, commune, street, number), REQUEST_FIELDS)
    fields = (lit(value).cast("string").alias(name) for value, name in value_name_pairs)
    request = spark.range(1, numPartitions=1).select(
        col("id").alias("request_id"), *fields
    )
    options = {
        "record_store": record_store,
        "as_of": as_of,
        "rate": rate,
        "communes": communes,
    }
    return answer_from_records(spark, input_dir, requests=request, **options)
