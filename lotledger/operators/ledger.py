"""The treasury ledger. Each statement is a full snapshot for a property; the latest is current."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    inline,
    inline_outer,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    nullif,
    struct,
    when,
)

from lotledger.domain import LOT_KEY
from lotledger.functions.dates import as_date
from lotledger.functions.logic import first_matching_rule
from lotledger.functions.numbers import MONEY_TOTAL, as_money
from lotledger.functions.text import trimmed
from lotledger.operators.groups import apply_per_group
from lotledger.operators.joins import lookup_skewed
from lotledger.operators.portals import STATEMENT_CELLS
from lotledger.operators.rows import top_n_rows, with_parsed_columns

CELL_COLUMNS = tuple(STATEMENT_CELLS)
_ROWS_PER_CHUNK = 1000


def _pack_row_chunks(df: DataFrame, statement_key: Sequence[str]) -> DataFrame:
    """Collect each statement's distinct rows into ``sheet`` arrays, one per range of row numbers.

    Duplicates are removed before the shuffle, and long statements are split across tasks.
    """
    chunk_id = expr(f"row_no div {_ROWS_PER_CHUNK}").alias("sheet_no")
    chunk = collect_set(struct("row_no", *CELL_COLUMNS)).alias("sheet")
    return df.groupBy(*LOT_KEY, *statement_key, chunk_id).agg(chunk).drop("sheet_no")


def deduplicate_statement_rows(
    df: DataFrame, order: Sequence[str], keep: Column | None = None
) -> DataFrame:
    """Deduplicate each statement's rows. Rows failing ``keep`` collapse to one row of null cells."""
    cells = ["row_no", *CELL_COLUMNS]
    if keep is not None:
        cells = [when(keep, col(name)).alias(name) for name in cells]
    return df.select(*LOT_KEY, *order, *cells).distinct()


def latest_statements(
    df: DataFrame, order: Sequence[str] = ("captured_at",), keep: Column | None = None
) -> DataFrame:
    """Return the deduplicated rows of each property's latest statement by ``order``.

    ``keep`` selects the rows the caller needs, reducing shuffle size. A statement's other rows
    collapse to one row of null cells, so the latest statement is still identified and no property
    is dropped. The table is scanned once: the rows and the latest keys reuse the same shuffle.
    """
    deduplicated = deduplicate_statement_rows(df, order, keep)
    # A max over a plain column uses hash aggregation; a struct forces sort aggregation.
    sort_key = order[0] if len(order) == 1 else struct(*order)
    latest_keys = deduplicated.groupBy(*LOT_KEY).agg(
        *[max_by(name, sort_key) for name in order]
    )
    return lookup_skewed(
        deduplicated, latest_keys.toDF(*LOT_KEY, *order), [*LOT_KEY, *order], "inner"
    )


def first_page(movements: DataFrame, page_size: int) -> DataFrame:
    """Return the first ``page_size`` rows and total row count of each property's latest statement."""
    statements = latest_statements(movements)
    row_counts = statements.groupBy(*LOT_KEY).agg(count("row_no").alias("n_rows"))
    page_rows = top_n_rows(
        statements, page_size, ["row_no"], by=LOT_KEY, position="shown_no"
    )
    return page_rows.join(row_counts, LOT_KEY).select(
        *LOT_KEY, "row_no", "shown_no", "n_rows", *CELL_COLUMNS
    )


def initial_ledger(movements: DataFrame) -> DataFrame:
    """Build the ledger from stored snapshots, before any page is merged. ``page_id`` is null."""
    return latest_statements(movements).select(
        *LOT_KEY,
        col("captured_at").alias("read_at"),
        lit(None).cast("bigint").alias("page_id"),
        "row_no",
        *[trimmed(cell).alias(cell) for cell in CELL_COLUMNS],
    )


def merge_statements(ledger: DataFrame, pages: DataFrame) -> DataFrame:
    """Upsert usable pages into the ledger. The latest statement replaces all of a property's rows.

    An empty statement is kept as a tombstone row with a null ``row_no``, so that a late-arriving
    older statement cannot restore its rows.
    """
    updates = pages.filter("is_usable").select(
        *LOT_KEY,
        col("fetched_at").alias("read_at"),
        "page_id",
        inline_outer("body_rows"),
    )
    return latest_statements(
        ledger.unionByName(updates.drop("n_cells")), ["read_at", "page_id"]
    )


def ledger_rows(ledger: DataFrame) -> DataFrame:
    """Return the instalment rows of a stored ledger, each with its ``origin``."""
    origin = when(isnull("page_id"), "stored").otherwise("page").alias("origin")
    return ledger.filter(isnotnull("row_no")).select(
        *LOT_KEY, "row_no", origin, "read_at", *CELL_COLUMNS
    )


def _capture_timeline(movements: DataFrame) -> DataFrame:
    """Return each snapshot with the ``previous_at`` and ``next_at`` timestamps for its property."""

    def adjacent_timestamps(window: WindowSpec) -> dict[str, Column]:
        return {
            "previous_at": lag("captured_at").over(window),
            "next_at": lead("captured_at").over(window),
        }

    return apply_per_group(
        movements.select(*LOT_KEY, "captured_at").distinct(),
        LOT_KEY,
        lambda df, aggregator: aggregator.sliding(
            df, ["captured_at"], 1, adjacent_timestamps
        ),
    )


def _comparable_balances(movements: DataFrame) -> DataFrame:
    """Return the deduplicated, parseable rows of snapshots that have a previous or next snapshot."""
    snapshot_key = [*LOT_KEY, "captured_at"]
    chunks = _pack_row_chunks(movements, ["captured_at"])
    has_adjacent_snapshot = coalesce("previous_at", "next_at").isNotNull()
    rows = lookup_skewed(chunks, _capture_timeline(movements), snapshot_key).select(
        *snapshot_key,
        "previous_at",
        "next_at",
        inline(when(has_adjacent_snapshot, col("sheet"))),
    )
    parsed_cols = {
        "due_date": as_date("due_text"),
        "currency": nullif(trimmed("currency"), lit("")),
        "balance": as_money("balance_text"),
    }
    return with_parsed_columns(rows, parsed_cols).dropna(subset=list(parsed_cols))


def statement_changes(movements: DataFrame) -> DataFrame:
    """Return balance changes per due date and currency between consecutive snapshots.

    Each row is emitted as the new side of the comparison with the previous snapshot and the old
    side of the comparison with the next, so a single aggregation sums and matches both sides.
    """

    def comparison_side(is_new: bool, start_col: str, end_col: str) -> Column:
        interval = [
            col(start_col).alias("previous_at"),
            col(end_col).alias("captured_at"),
        ]
        return struct(lit(is_new).alias("is_new"), *interval)

    def sum_balance(condition: Column) -> Column:
        return F.sum(when(condition, col("balance"))).cast(MONEY_TOTAL)

    sides = array(
        comparison_side(True, "previous_at", "captured_at"),
        comparison_side(False, "captured_at", "next_at"),
    )
    is_new = col("is_new")
    old_balance = col("old_balance")
    new_balance = col("new_balance")
    comparisons = (
        _comparable_balances(movements)
        .select(*LOT_KEY, "due_date", "currency", "balance", inline(sides))
        .dropna(subset=["previous_at", "captured_at"])
        .groupBy(*LOT_KEY, "captured_at", "due_date", "currency", "previous_at")
        .agg(
            sum_balance(~is_new).alias("old_balance"),
            sum_balance(is_new).alias("new_balance"),
        )
    )
    change_rules = {
        "appeared": old_balance.isNull(),
        "vanished": new_balance.isNull(),
        "cleared": new_balance == 0,
        "reduced": new_balance < old_balance,
    }
    changes = comparisons.filter(~old_balance.eqNullSafe(new_balance))
    return changes.withColumn(
        "change_type", first_matching_rule(change_rules, "increased")
    )
