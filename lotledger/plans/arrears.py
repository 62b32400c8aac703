"""Batch jobs that process treasury instalments and arrears."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lotledger.domain import AS_OF, LOT_KEY, PERIOD_KEY, STORED_PERIOD, Period
from lotledger.operators import arrears, ledger
from lotledger.operators.joins import build_key_prefilter, lookup_by_key
from lotledger.operators.portals import (
    latest_usable_pages,
    parse_statement_pages,
    explode_statement_rows,
    unusable_pages,
)
from lotledger.operators.roll import deduplicate_roll
from lotledger.plans import inputs
from lotledger.session import checkpointed, run_concurrently, resolve_output_folder
from lotledger.sources.revisions import VersionedTable, upsert_rows
from lotledger.sources.snapshots import write_snapshot, write_snapshots
from lotledger.sources.tables import read_table


def _load_statement_pages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse all treasury pages and checkpoint the result so they are read only once."""
    return checkpointed(
        parse_statement_pages(
            inputs.read_saved_pages(spark, input_dir, "treasury_pages")
        )
    )


def _load_unsettled_ledger(spark: SparkSession, input_dir: str) -> DataFrame:
    return arrears.latest_unsettled_ledger(read_table(spark, input_dir, "movements"))


def arrears_statement(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = AS_OF,
) -> DataFrame:
    """Return the overdue and next instalments from each property's latest usable treasury page.

    Writes ``instalments``, and quarantines ``unusable_pages`` and ``faulty_rows`` with a reason.
    """
    pages = _load_statement_pages(spark, input_dir)
    rows = explode_statement_rows(latest_usable_pages(pages, ["body_rows"]))
    instalments, *_ = write_snapshots(
        resolve_output_folder(spark, output_dir),
        instalments=arrears.overdue_and_next(arrears.classify_instalments(rows, as_of)),
        faulty_rows=arrears.rejected_instalments(rows),
        unusable_pages=unusable_pages(pages),
    )
    return instalments


def ledger_refresh(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace each property's rows in the ``ledger`` with those from its latest statement.

    The ledger is initialised from the stored captures, and only buckets affected by the pages are
    rewritten. Failed fetches are upserted into ``unusable_pages``.
    """
    output_path = resolve_output_folder(spark, output_dir)
    initial_rows = ledger.initial_ledger(read_table(spark, input_dir, "movements"))
    table = VersionedTable(spark, f"{output_path}/ledger", LOT_KEY, initial_rows.schema)
    _, pages = run_concurrently(
        spark,
        lambda: table.start_with(lambda: initial_rows),
        lambda: _load_statement_pages(spark, input_dir),
    )
    merge = partial(ledger.merge_statements, pages=pages)
    merged, _ = run_concurrently(
        spark,
        lambda: table.revise(pages.filter("is_usable"), merge),
        lambda: upsert_rows(
            unusable_pages(pages), f"{output_path}/unusable_pages", ["page_id"]
        ),
    )
    return ledger.ledger_rows(merged)


def instalment_status(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = AS_OF,
) -> DataFrame:
    """Parse each current ledger row and classify it as settled, overdue, upcoming or invalid.

    Writes ``typed_ledger``, and writes invalid rows with their raw cells to ``quarantine``.
    """
    output_path = resolve_output_folder(spark, output_dir)
    rows = ledger.latest_statements(read_table(spark, input_dir, "movements"))
    parsed = write_snapshot(
        arrears.parse_ledger(rows, as_of), f"{output_path}/typed_ledger"
    )
    invalid = parsed.dropna(subset="raw_cells").withColumnRenamed("status", "reason")
    write_snapshot(
        invalid.select(*LOT_KEY, "row_no", "raw_cells.*", "reason"),
        f"{output_path}/quarantine",
    )
    return parsed.drop("raw_cells")


def first_instalments(
    spark: SparkSession, input_dir: str, *, page_size: int = 100
) -> DataFrame:
    """Return the first treasury page of each property's statement, with the total row count."""
    return ledger.first_page(read_table(spark, input_dir, "movements"), page_size)


def property_arrears(
    spark: SparkSession, input_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Summarise each property's overdue instalments and identify the next one due."""
    return arrears.summarise_arrears(_load_unsettled_ledger(spark, input_dir), as_of)


def arrears_ageing(
    spark: SparkSession, input_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Break down each commune's outstanding debt by currency and age band."""
    outstanding = arrears.classify_instalments(
        _load_unsettled_ledger(spark, input_dir), as_of
    )
    return arrears.summarise_debt_ageing(outstanding, as_of)


def top_debtors(
    spark: SparkSession,
    input_dir: str,
    *,
    n_debtors: int = 10,
    as_of: date = AS_OF,
    period: Period = STORED_PERIOD,
) -> DataFrame:
    """List each commune's largest debtors, with their address and share of its overdue debt."""
    summary = property_arrears(spark, input_dir, as_of=as_of)
    debtors = checkpointed(arrears.largest_debtors(summary, n_debtors))
    filter_to_debtors = build_key_prefilter(debtors.select(*LOT_KEY))
    snapshots = filter_to_debtors(read_table(spark, input_dir, "roll_snapshots"))
    roll = deduplicate_roll(snapshots, ["address", "assessed_total"], period)
    return lookup_by_key(debtors, roll.drop(*PERIOD_KEY))


def delinquency_streaks(
    spark: SparkSession, input_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Find each property's longest and current streak of unpaid due dates."""
    rows = ledger.latest_statements(read_table(spark, input_dir, "movements"))
    return arrears.unpaid_streaks(rows, as_of)


def balance_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Derive payments and new charges by comparing each property's successive statements."""
    return ledger.statement_changes(read_table(spark, input_dir, "movements"))


def arrears_to_assessment(
    spark: SparkSession, input_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Join each overdue instalment to the assessment and tax in effect as of its due date."""
    outstanding = arrears.classify_instalments(
        _load_unsettled_ledger(spark, input_dir), as_of
    )
    roll_history = inputs.read_stored_roll(
        spark, input_dir, ["quarterly_tax", "assessed_total"]
    )
    return arrears.join_roll_as_of_due_date(outstanding, roll_history)
