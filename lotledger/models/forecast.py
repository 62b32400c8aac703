"""Forecast a property's assessment from its latest value and its commune's median growth."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    lit,
    log,
    percentile_approx,
    try_divide,
)

from lotledger.domain import LOT_KEY, PERIOD_KEY, Period
from lotledger.functions.dates import in_period, period_number
from lotledger.models.accuracy import compute_log_errors
from lotledger.operators.history import with_growth
from lotledger.operators.joins import lookup_skewed
from lotledger.operators.rows import latest

# Pseudo-count that shrinks each commune's growth rate towards the national rate.
PRIOR_STEPS = 2.0
# Each additional semester in the forecast horizon adds this fraction of the previous one's growth.
DAMPING = 0.9


def forecast_totals(
    totals: DataFrame,
    target_period: Period,
    prior_weight: float = PRIOR_STEPS,
    damping: float = DAMPING,
) -> DataFrame:
    """Forecast ``target_period`` for each property seen before it, using only earlier periods.

    The trend is the median log growth per semester, which is robust to general revaluations and
    misread amounts. It is extrapolated as a damped trend; ``damping`` must be below 1.
    """
    history = with_growth(totals.filter(period_number() < target_period.number))
    log_growth = log("semester_factor")
    median_growth = coalesce(percentile_approx(log_growth, 0.5), lit(0.0))
    commune_stats = history.groupBy("commune_code").agg(
        median_growth.alias("commune_step"),
        try_divide(count(log_growth), count(log_growth) + prior_weight).alias("trust"),
    )
    weight = coalesce("trust", lit(0.0))
    trend = (
        weight * col("commune_step")
        + (1 - weight) * history.agg(median_growth).scalar()
    )
    total_log_growth = (
        trend
        * (1 - F.pow(damping, target_period.number - period_number()))
        / (1 - damping)
    )

    latest_df = latest(
        history.select(*LOT_KEY, *PERIOD_KEY, "amount"), LOT_KEY, PERIOD_KEY
    )
    actual_df = totals.filter(in_period(target_period)).select(
        *LOT_KEY, col("amount").alias("actual_amount")
    )
    return lookup_skewed(
        latest_df.join(actual_df, LOT_KEY, "left"), commune_stats, ["commune_code"]
    ).select(
        *LOT_KEY,
        col("amount").alias("last_amount"),
        "actual_amount",
        (col("amount") * exp(total_log_growth)).alias("forecast_amount"),
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Compute log errors for the forecast and a naive baseline that carries the last amount forward."""
    return compute_log_errors(
        forecasts, "actual_amount", col("forecast_amount"), col("last_amount")
    )
