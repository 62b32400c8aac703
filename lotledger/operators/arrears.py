"""Classify instalments by payment status and aggregate arrears."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    isnotnull,
    isnull,
    lit,
    max_by,
    nullif,
    struct,
    try_element_at,
    when,
)

from lotledger.domain import LOT_KEY
from lotledger.functions.dates import as_date, period_number, period_number_from_date
from lotledger.functions.logic import evaluate_once, first_matching_rule
from lotledger.functions.numbers import MONEY_TOTAL, as_money, safe_divide, total
from lotledger.functions.text import trimmed
from lotledger.operators.joins import lookup_skewed
from lotledger.operators.ledger import CELL_COLUMNS, latest_statements
from lotledger.operators.quality import has_blank, require_fields, split_rejects
from lotledger.operators.rows import top_n_rows, nest_rows, collect_sorted_list
from lotledger.session import checkpointed

PESO_CURRENCY = "CLP"
SETTLED_BALANCE_TEXT = "0"
INSTALMENT_COLUMNS = ("due_date", "currency", "balance")
# Inclusive upper bound of each age band, in days; older debts fall into OLDEST_BAND.
AGE_BANDS = {"not_due": -1, "0-90": 90, "91-365": 365, "366-1095": 1095}
OLDEST_BAND = "over_1095"


def is_unsettled() -> Column:
    """Return whether the trimmed balance is not ``0``; ``0,00``, ``-500`` and words are unsettled.

    Most rows are settled, so the first comparison short-circuits to avoid trimming them.
    """
    return (col("balance_text") != SETTLED_BALANCE_TEXT) & (
        trimmed("balance_text") != SETTLED_BALANCE_TEXT
    )


def parse_due_dates(df: DataFrame, column: str = "due_text") -> DataFrame:
    """Add ``due_date``, which is null unless the text is a valid ``dd-MM-yyyy`` date."""
    return df.withColumn("due_date", evaluate_once(as_date(column)))


def _rejection_rules() -> dict[str, Column]:
    return {"incomplete": has_blank(CELL_COLUMNS), "bad_date": isnull("due_date")}


def rejected_instalments(ledger: DataFrame) -> DataFrame:
    """Return rows with blank cells or invalid dates, with their raw cells and a ``reason``."""
    _, rejected = split_rejects(parse_due_dates(ledger), _rejection_rules())
    return rejected.drop("due_date")


def parse_instalments(ledger: DataFrame, as_of: date) -> DataFrame:
    """Add ``due_date``, ``balance`` and ``status``. An unsettled row due on ``as_of`` is overdue."""
    status_rules = {
        **_rejection_rules(),
        "settled": ~is_unsettled(),
        "overdue": col("due_date") <= as_of,
    }
    return parse_due_dates(ledger).withColumns(
        {
            "status": first_matching_rule(status_rules, "upcoming"),
            "balance": as_money("balance_text"),
            "balance_text": trimmed("balance_text"),
            "currency": nullif(trimmed("currency"), lit("")),
        }
    )


def parse_ledger(ledger: DataFrame, as_of: date) -> DataFrame:
    """Parse and classify every row. Invalid rows keep their original values in ``raw_cells``."""
    status = col("status")
    return parse_instalments(
        ledger.withColumn("raw_cells", struct(*CELL_COLUMNS)), as_of
    ).select(
        *LOT_KEY,
        "row_no",
        *INSTALMENT_COLUMNS,
        status,
        when(status == "overdue", datediff(lit(as_of), "due_date")).alias(
            "days_overdue"
        ),
        when(status.isin(*_rejection_rules()), col("raw_cells")).alias("raw_cells"),
    )


def classify_instalments(ledger: DataFrame, as_of: date) -> DataFrame:
    """Return parsed outstanding instalments, with ``status`` either ``overdue`` or ``upcoming``."""
    parsed = parse_instalments(ledger.filter(is_unsettled()), as_of)
    return parsed.filter(col("status").isin("overdue", "upcoming"))


def latest_unsettled_ledger(movements: DataFrame) -> DataFrame:
    """Return the unsettled rows of each property's latest capture, and a null placeholder for the rest."""
    return latest_statements(movements, keep=is_unsettled())


def _earliest_upcoming(*columns: str) -> Column:
    """Return an aggregate for the earliest upcoming instalment, breaking ties by ``row_no``."""
    return F.min(
        when(col("status") == "upcoming", struct("due_date", "row_no", *columns))
    )


def next_instalment(outstanding: DataFrame) -> DataFrame:
    """Return the earliest upcoming instalment for each property that has one."""
    other_columns = [
        name
        for name in outstanding.columns
        if name not in (*LOT_KEY, "due_date", "row_no")
    ]
    upcoming = outstanding.filter(col("status") == "upcoming")
    earliest = upcoming.groupBy(*LOT_KEY).agg(
        _earliest_upcoming(*other_columns).alias("next")
    )
    return earliest.select(*LOT_KEY, "next.*")


def overdue_and_next(outstanding: DataFrame) -> DataFrame:
    """Return all overdue rows, plus each property's next instalment with status ``next_due``."""
    upcoming = next_instalment(outstanding).withColumn("status", lit("next_due"))
    due = outstanding.filter(col("status") == "overdue").unionByName(upcoming)
    return due.select(
        *LOT_KEY, "row_no", "status", "due_date", "currency", "balance_text", "balance"
    )


def instalment_lists(outstanding: DataFrame) -> DataFrame:
    """Collect the arrays ``overdue`` (in page order) and ``next_due`` (at most one) per property.

    A property's rows come from a single saved page, which bounds the array sizes.
    """
    earliest = _earliest_upcoming("currency", "balance").dropFields("row_no")
    return outstanding.groupBy(*LOT_KEY).agg(
        collect_sorted_list(
            ["row_no"], INSTALMENT_COLUMNS, col("status") == "overdue"
        ).alias("overdue"),
        array_compact(array(earliest)).alias("next_due"),
    )


def _overdue_totals() -> list[Column]:
    is_overdue = col("status") == "overdue"
    overdue_pesos = when(
        is_overdue & (col("currency") == PESO_CURRENCY), col("balance")
    )
    return [
        count_if(is_overdue).alias("n_overdue"),
        total(overdue_pesos, MONEY_TOTAL).alias("overdue_clp"),
    ]


def overdue_by_capture(ledger: DataFrame, as_of: date) -> DataFrame:
    """Return overdue totals per property and capture, including captures with no debt."""
    return (
        parse_instalments(ledger, as_of)
        .groupBy(*LOT_KEY, "captured_at")
        .agg(*_overdue_totals())
    )


def summarise_arrears(ledger: DataFrame, as_of: date) -> DataFrame:
    """Return overdue totals and the next instalment per property, including those with no debt."""
    summary = (
        parse_instalments(ledger, as_of)
        .groupBy(*LOT_KEY)
        .agg(
            *_overdue_totals(),
            F.min(when(col("status") == "overdue", col("due_date"))).alias(
                "oldest_due_date"
            ),
            _earliest_upcoming("currency", "balance").alias("next"),
        )
    )
    next_columns = {f"next_{name}": col("next")[name] for name in INSTALMENT_COLUMNS}
    return summary.withColumns(next_columns).drop("next")


def commune_arrears(summary: DataFrame) -> DataFrame:
    """Aggregate property arrears by commune."""
    return summary.groupBy("commune_code").agg(
        count("*").alias("n_properties"),
        count_if(col("n_overdue") > 0).alias("n_in_arrears"),
        F.sum("n_overdue").alias("n_overdue"),
        F.sum("overdue_clp").alias("overdue_clp"),
    )


def summarise_debt_ageing(outstanding: DataFrame, as_of: date) -> DataFrame:
    """Aggregate outstanding instalments by commune, currency and age band."""
    age_days = datediff(lit(as_of), "due_date")
    band = first_matching_rule(
        {name: age_days <= max_days for name, max_days in AGE_BANDS.items()},
        OLDEST_BAND,
    )
    return outstanding.groupBy("commune_code", "currency", band.alias("age_band")).agg(
        count("*").alias("n_instalments"),
        count_distinct("block", "lot").alias("n_properties"),
        total("balance", MONEY_TOTAL).alias("balance"),
        count_if(isnull("balance")).alias("n_unreadable"),
    )


def largest_debtors(summary: DataFrame, n: int) -> DataFrame:
    """Return each commune's top ``n`` overdue peso balances, with their share of its overdue total."""
    debtors = checkpointed(
        summary.filter(col("overdue_clp") > 0).select(*LOT_KEY, "overdue_clp")
    )
    totals = debtors.groupBy("commune_code").agg(
        F.sum("overdue_clp").alias("commune_debt")
    )
    order = [desc("overdue_clp"), "block", "lot"]
    top_debtors = top_n_rows(
        debtors, n, order, by=["commune_code"], position="debt_rank"
    )
    return top_debtors.join(totals, "commune_code").select(
        "commune_code",
        "debt_rank",
        "block",
        "lot",
        "overdue_clp",
        safe_divide("overdue_clp", "commune_debt").alias("commune_share"),
    )


def payment_record(ledger: DataFrame) -> DataFrame:
    """Return one row per property and due date, with ``is_unpaid`` if any complete row is unsettled."""
    valid_rows = parse_due_dates(require_fields(ledger, CELL_COLUMNS)).filter(
        isnotnull("due_date")
    )
    return valid_rows.groupBy(*LOT_KEY, "due_date").agg(
        bool_or(is_unsettled()).alias("is_unpaid")
    )


def unpaid_streaks(ledger: DataFrame, as_of: date) -> DataFrame:
    """Return the longest and current streaks of consecutive unpaid due dates per delinquent property."""
    # Each property has at most one row per day here, which bounds the window partition size.
    due_date_window = Window.partitionBy(*LOT_KEY).orderBy("due_date")
    unpaid_date = when(col("is_unpaid"), col("due_date"))
    streaks = (
        payment_record(ledger)
        .filter(col("due_date") <= as_of)
        .withColumn("run", count_if(~col("is_unpaid")).over(due_date_window))
        .groupBy(*LOT_KEY, "run")
        .agg(
            count(unpaid_date).cast("int").alias("longest_streak"),
            F.min(unpaid_date).alias("streak_from"),
            F.max(unpaid_date).alias("streak_to"),
        )
    )
    streak_summary = streaks.groupBy(*LOT_KEY).agg(
        count("streak_from").cast("int").alias("n_streaks"),
        F.max(struct("longest_streak", "streak_from", "streak_to")).alias("longest"),
        max_by("longest_streak", "run").alias("current_streak"),
    )
    delinquent = streak_summary.filter(col("n_streaks") > 0)
    return delinquent.select(*LOT_KEY, "n_streaks", "longest.*", "current_streak")


def join_roll_as_of_due_date(
    outstanding: DataFrame, roll_history: DataFrame
) -> DataFrame:
    """As-of join each overdue peso instalment to the latest roll on or before its due date."""
    roll_columns = ["roll_year", "roll_semester", "quarterly_tax", "assessed_total"]
    rolls = roll_history.withColumn("period", period_number()).withColumnsRenamed(
        {"tax_year": "roll_year", "semester": "roll_semester"}
    )
    timelines = nest_rows(
        rolls, LOT_KEY, ["period"], ["period", *roll_columns], "timeline"
    )
    overdue = outstanding.filter(
        (col("status") == "overdue") & (col("currency") == PESO_CURRENCY)
    )
    instalment_columns = [*LOT_KEY, "row_no", "due_date", "balance"]

    eligible_rolls = F.filter(
        "timeline", lambda roll: roll["period"] <= period_number_from_date("due_date")
    )
    matched = (
        lookup_skewed(overdue.select(*instalment_columns), timelines)
        .withColumn("roll", try_element_at(eligible_rolls, lit(-1)))
        .select(*instalment_columns, *[f"roll.{name}" for name in roll_columns])
    )
    ratio = when(col("quarterly_tax") > 0, safe_divide("balance", "quarterly_tax"))
    return matched.withColumn("balance_to_tax", ratio)
