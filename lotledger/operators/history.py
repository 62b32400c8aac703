"""Total assessment history per property and semester, built from parsed certificates."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_repeat,
    col,
    collect_set,
    count,
    explode,
    flatten,
    from_json,
    isnotnull,
    isnull,
    lag,
    lit,
    sequence,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
)

from lotledger.domain import HISTORY_YEARS_BACK, LOT_KEY, PERIOD_KEY, Period
from lotledger.functions.dates import period_columns, period_label, period_number
from lotledger.functions.logic import first_matching_rule
from lotledger.functions.numbers import as_integer
from lotledger.operators.certificates import (
    with_file_metadata,
    has_missing_key,
    has_assessment,
)
from lotledger.operators.joins import lookup_skewed
from lotledger.operators.quality import fill_defaults
from lotledger.operators.rows import latest, nest_rows, collect_sorted_list

POINT_COLUMNS = [*PERIOD_KEY, "amount"]
# Name of the tax portal dropdown listing the semesters of a year that have certificates available.
SEMESTER_DROPDOWN = "semestreCertifAnt"
_SERIES_SCHEMA = "labels array<string>, values array<bigint>"


def in_history_window(as_of: date, year: Column | None = None) -> Column:
    """Check whether ``year`` (default ``tax_year``) is in the lookback window ending at ``as_of``."""
    year = col("tax_year") if year is None else year
    return year.between(as_of.year - HISTORY_YEARS_BACK, as_of.year)


def period_grid(
    df: DataFrame, as_of: date, years_back: int = HISTORY_YEARS_BACK
) -> DataFrame:
    """Explode each row into one row per semester of every year in the history window."""
    first = Period(as_of.year - years_back, 1)
    last = Period(as_of.year, 2)
    grid = df.withColumn("_n", explode(sequence(lit(first.number), lit(last.number))))
    return grid.select(*df.columns, *period_columns(col("_n")))


def with_period_label(df: DataFrame) -> DataFrame:
    """Add ``period_label``, such as ``2024 - 1``."""
    return df.withColumn("period_label", period_label(*PERIOD_KEY))


def offered_periods(options: DataFrame) -> DataFrame:
    """Return the distinct periods for which any saved search form offers a certificate."""
    is_semester_option = (col("form_field") == SEMESTER_DROPDOWN) & col(
        "value_attribute"
    ).isin("1", "2")
    periods = options.filter(is_semester_option).select(
        as_integer("chosen", "int").alias("tax_year"),
        col("value_attribute").try_cast("int").alias("semester"),
    )
    return periods.dropna().distinct()


def flag_offered_periods(grid: DataFrame, offered: DataFrame) -> DataFrame:
    """Add ``is_offered``: true for periods that can be fetched, false for those to skip."""
    flagged = lookup_skewed(
        grid, offered.withColumn("is_offered", lit(True)), PERIOD_KEY
    )
    return flagged.fillna({"is_offered": False})


def plan_certificate_fetches(
    properties: DataFrame, pdfs: DataFrame, offered: DataFrame, as_of: date
) -> DataFrame:
    """Label each property and period in the window as ``held``, ``to_fetch`` or ``not_offered``."""
    usable_pdfs = with_file_metadata(pdfs).filter(
        ~col("is_damaged") & in_history_window(as_of)
    )
    downloaded = usable_pdfs.groupBy(*LOT_KEY).agg(
        collect_set(period_number()).alias("held")
    )
    # Join before exploding into periods to shuffle one row per property instead of twelve.
    grid = period_grid(
        properties.select(*LOT_KEY).join(downloaded, LOT_KEY, "left"), as_of
    )
    status_rules = {
        "held": array_contains("held", period_number()),
        "to_fetch": col("is_offered"),
    }
    return flag_offered_periods(grid, offered).select(
        *LOT_KEY,
        *PERIOD_KEY,
        first_matching_rule(status_rules, "not_offered").alias("status"),
    )


def assessment_lists(
    certificates: DataFrame, condition: Column | None = None
) -> DataFrame:
    """Return ``n_files`` and an ``assessments`` array for each property.

    Assessments are sorted by period and amount, with duplicates preserved. ``condition`` filters
    the assessments; a property with no matches gets an empty array.
    """
    is_included = (
        has_assessment() if condition is None else has_assessment() & condition
    )
    point = when(is_included, struct(*POINT_COLUMNS)).alias("point")
    # Pre-aggregate duplicate downloads so that only distinct assessments are collected.
    point_counts = certificates.groupBy(*LOT_KEY, point).agg(
        count("*").cast("int").alias("n")
    )
    runs = collect_sorted_list(["point"], ["point", "n"], isnotnull("point"))
    points = flatten(transform(runs, lambda run: array_repeat(run["point"], run["n"])))
    return point_counts.groupBy(*LOT_KEY).agg(
        F.sum("n").alias("n_files"), points.alias("assessments")
    )


def series_columns(assessments: Column) -> dict[str, Column]:
    """Split an array of assessments into parallel ``labels`` and ``amounts`` arrays."""
    labels = transform(
        assessments, lambda point: period_label(*(point[field] for field in PERIOD_KEY))
    )
    return {"labels": labels, "amounts": assessments["amount"]}


def history_series(
    certificates: DataFrame, condition: Column | None = None
) -> DataFrame:
    """Return ``n_files``, ``labels`` and ``amounts`` per property, based on ``assessment_lists``."""
    assessments = assessment_lists(certificates, condition)
    return assessments.withColumns(series_columns(col("assessments"))).drop(
        "assessments"
    )


def recent_history(certificate_files: DataFrame, as_of: date) -> DataFrame:
    """Return the series within the history window for each property with a certificate file."""
    return history_series(
        certificate_files.filter(~has_missing_key()), in_history_window(as_of)
    )


def series_json(series: DataFrame) -> DataFrame:
    """Serialise each property's series to chart-ready JSON with ``labels`` and ``values`` fields."""
    chart_json = to_json(struct("labels", col("amounts").alias("values")))
    return series.select(*LOT_KEY, chart_json.alias("series_json"))


def parse_series_json(df: DataFrame) -> DataFrame:
    """Parse ``series_json`` into ``labels`` and ``amounts``. Invalid JSON yields empty arrays."""
    chart = from_json("series_json", f"{_SERIES_SCHEMA}, _corrupt_record string")
    valid_chart = when(isnull("chart._corrupt_record"), col("chart"))
    series = df.withColumn("chart", chart).select(
        *LOT_KEY,
        valid_chart["labels"].alias("labels"),
        valid_chart["values"].alias("amounts"),
    )
    return fill_defaults(series, {"labels": [], "amounts": []})


def certified_totals(certificates: DataFrame) -> DataFrame:
    """Return the maximum positive amount per property and period stated on the certificate.

    Keeping one row per semester bounds the size of downstream windows partitioned by property.
    """
    positive = certificates.filter(col("amount") > 0)
    return positive.groupBy(*LOT_KEY, *PERIOD_KEY).agg(F.max("amount").alias("amount"))


def with_growth(totals: DataFrame) -> DataFrame:
    """Add the amount change and per-semester growth factor since the property's previous known period."""
    window = Window.partitionBy(*LOT_KEY).orderBy(*PERIOD_KEY)
    lagged = totals.withColumns(
        {
            "previous_amount": lag("amount").over(window),
            "gap_semesters": (period_number() - lag(period_number()).over(window)).cast(
                "int"
            ),
        }
    )
    amount = col("amount")
    previous = col("previous_amount")
    return lagged.withColumns(
        {
            "amount_change": amount - previous,
            "semester_factor": F.pow(amount / previous, 1 / col("gap_semesters")),
        }
    )


def build_panel(totals: DataFrame, as_of: date) -> DataFrame:
    """Return one row per property and period in the history window, forward-filling amounts."""
    with_period = totals.withColumn("period", period_number())
    history = nest_rows(with_period, LOT_KEY, ["period"], ["period", "amount"], "known")
    points_to_date = F.filter("known", lambda point: point["period"] <= period_number())
    grid = period_grid(history, as_of).withColumn(
        "last", try_element_at(points_to_date, lit(-1))
    )
    age = (period_number() - col("last.period")).cast("int").alias("age_semesters")
    return with_period_label(grid).select(
        *LOT_KEY, *PERIOD_KEY, "period_label", "last.amount", age
    )


def latest_certificates(certificate_files: DataFrame) -> DataFrame:
    """Return the most recently modified file per property and period, with ``n_files`` summed."""
    return latest(
        certificate_files,
        LOT_KEY + PERIOD_KEY,
        ["modified_at", "file_path"],
        summed=["n_files"],
    )


def reconcile_with_roll(totals: DataFrame, effective_roll: DataFrame) -> DataFrame:
    """Compare certified totals with roll totals for the periods the roll covers."""
    covered = lookup_skewed(
        totals, effective_roll.select(*PERIOD_KEY).distinct(), PERIOD_KEY, "semi"
    )
    roll = effective_roll.select(
        *LOT_KEY, *PERIOD_KEY, "assessed_total", lit(True).alias("on_roll")
    )
    certified_total = col("amount")
    roll_total = col("assessed_total")
    status_rules = {
        "not_in_roll": isnull("on_roll"),
        "no_roll_total": roll_total.isNull(),
        "equal": certified_total == roll_total,
        "certificate_higher": certified_total > roll_total,
    }
    return covered.join(roll, LOT_KEY + PERIOD_KEY, "left").select(
        *LOT_KEY,
        *PERIOD_KEY,
        certified_total.alias("certified_total"),
        roll_total.alias("roll_total"),
        first_matching_rule(status_rules, "certificate_lower").alias("status"),
    )
