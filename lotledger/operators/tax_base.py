"""Tax base totals, semester-over-semester changes and distribution statistics."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from lotledger.domain import LOT_KEY, PERIOD_KEY
from lotledger.functions.dates import period_columns, period_number
from lotledger.functions.logic import first_matching_rule
from lotledger.functions.numbers import PESO_TOTAL, safe_divide, total
from lotledger.functions.text import address_form, is_blank
from lotledger.operators.groups import GroupAggregator, apply_per_group
from lotledger.operators.places import with_region
from lotledger.operators.roll import filter_valid_rows
from lotledger.operators.roll_audit import (
    NATIONAL_SCOPE,
    roll_up_by_commune,
    sum_counts,
)

_TOTAL_COLUMNS = {
    "total_assessed": "assessed_total",
    "total_exempt": "assessed_exempt",
    "total_quarterly_tax": "quarterly_tax",
}
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# A quantile's rank error is at most the group's row count divided by this value.
_QUANTILE_ACCURACY = 2000
# 2^14 registers give a standard error of about 0.8%.
_SKETCH_BITS = 14


def roll_up_totals(roll_history: DataFrame, communes: DataFrame) -> DataFrame:
    """Aggregate each period's totals by use, commune, region and nation."""
    totals_by_use = roll_history.groupBy(*PERIOD_KEY, "commune_code", "use_code").agg(
        count("*").alias("n_properties"),
        *[total(source).alias(name) for name, source in _TOTAL_COLUMNS.items()],
    )
    # Map each grain to the first column omitted from its grouping set.
    omitted_by_grain = {
        "nation": "region_name",
        "region": "commune_code",
        "commune": "use_code",
    }
    levels = list(omitted_by_grain.values())
    grain = first_matching_rule(
        {name: grouping(c) == 1 for name, c in omitted_by_grain.items()}, "use"
    )
    measures = ["n_properties", *_TOTAL_COLUMNS]
    rollup = (
        with_region(totals_by_use, communes)
        .groupingSets(
            [PERIOD_KEY + levels[:depth] for depth in range(4)], *PERIOD_KEY, *levels
        )
        .agg(grain.alias("grain"), *[F.sum(name).alias(name) for name in measures])
    )
    return rollup.select(*PERIOD_KEY, "grain", *levels, *measures)


def build_assessment_bridge(roll_history: DataFrame) -> DataFrame:
    """Break down the change in each commune's assessed total between consecutive semesters."""
    # Each row counts towards its own period's closing total and the next period's opening total.
    amount = coalesce("assessed_total", lit(0))
    exploded = roll_history.withColumn("opens", explode(array(lit(0), lit(1))))
    lot_changes = exploded.groupBy(
        *LOT_KEY, (period_number() + col("opens")).alias("period")
    ).agg(
        F.max(when(col("opens") == 1, amount)).cast(PESO_TOTAL).alias("before"),
        F.max(when(col("opens") == 0, amount)).cast(PESO_TOTAL).alias("after"),
    )
    before, after = col("before"), col("after")
    measures = {
        "opening_total": before,
        "added_total": when(before.isNull(), after),
        "removed_total": when(after.isNull(), before),
        "raised_total": when(after > before, after - before),
        "lowered_total": when(after < before, before - after),
        "closing_total": after,
    }
    commune_totals = lot_changes.groupBy("period", "commune_code").agg(
        count(before).alias("n_before"),
        count(after).alias("n_after"),
        *[total(measure).alias(name) for name, measure in measures.items()],
    )
    period_window = Window.partitionBy("period")
    has_both_periods = (F.sum("n_before").over(period_window) > 0) & (
        F.sum("n_after").over(period_window) > 0
    )
    bridge = commune_totals.withColumn("has_both", has_both_periods).filter("has_both")
    return bridge.select(*period_columns(col("period")), "commune_code", *measures)


def expiring_exemptions(roll: DataFrame, from_year: int) -> DataFrame:
    """Return yearly and cumulative expiring exempt amounts per commune, from ``from_year`` on."""
    end_year = col("exemption_end_year")
    yearly_totals = (
        roll.filter(col("assessed_exempt") > 0)
        .groupBy("commune_code", end_year)
        .agg(
            count("*").alias("n_properties"),
            total("assessed_exempt").alias("expiring_exempt"),
        )
    )
    commune_window = Window.partitionBy("commune_code")
    upcoming = (
        yearly_totals.withColumn(
            "all_exempt", F.sum("expiring_exempt").over(commune_window)
        )
        .filter(end_year >= from_year)
        .withColumn(
            "cumulative_exempt",
            F.sum("expiring_exempt").over(commune_window.orderBy(end_year)),
        )
    )
    cumulative_share = safe_divide("cumulative_exempt", "all_exempt")
    return upcoming.withColumn("cumulative_share", cumulative_share).drop("all_exempt")


def key_sketches(snapshots: DataFrame) -> DataFrame:
    """Count rows and build mergeable HLL sketches of keys and addresses per commune and period."""

    def build_sketch(value: Column | str) -> Column:
        return hll_sketch_agg(value, _SKETCH_BITS)

    address_hash = when(
        ~is_blank("address"), xxhash64("commune_code", address_form("address"))
    )
    rows = filter_valid_rows(snapshots).withColumn("address_hash", address_hash)
    return rows.groupBy("commune_code", *PERIOD_KEY).agg(
        count("*").alias("n_rows"),
        build_sketch(xxhash64(*LOT_KEY)).alias("properties"),
        build_sketch("address_hash").alias("addresses"),
    )


def estimate_key_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct property and address counts across all periods by merging the sketches."""
    sketch_cols = ["properties", "addresses"]
    aggregations = [
        *sum_counts("n_rows"),
        *[hll_union_agg(name).alias(name) for name in sketch_cols],
    ]
    return roll_up_by_commune(sketches, aggregations).select(
        "scope",
        "n_rows",
        *[hll_sketch_estimate(name).alias(f"approx_{name}") for name in sketch_cols],
    )


def value_quantiles(roll_history: DataFrame) -> DataFrame:
    """Estimate quantiles of positive assessed totals per period, by commune and nationally."""
    estimates = percentile_approx(
        "assessed_total", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    groups = (
        roll_history.filter(col("assessed_total") > 0)
        .groupingSets(
            [[*PERIOD_KEY, "commune_code"], PERIOD_KEY], *PERIOD_KEY, "commune_code"
        )
        .agg(count("*").alias("n_properties"), estimates.alias("estimates"))
    )
    return groups.select(
        *PERIOD_KEY,
        coalesce(col("commune_code").cast("string"), lit(NATIONAL_SCOPE)).alias(
            "scope"
        ),
        "n_properties",
        *[col("estimates")[index].alias(name) for index, name in enumerate(QUANTILES)],
    )


def stratified_sample(roll: DataFrame, fraction: Fraction, seed: int) -> DataFrame:
    """Uniformly sample ``fraction`` of the lots per commune and use, rounding sample sizes up.

    Lots are ranked by a hash of key and seed, so the sample does not depend on row order.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"the share to sample must lie in (0, 1], not {fraction}")

    def rank_within_strata(rows: DataFrame, aggregator: GroupAggregator) -> DataFrame:
        rows = aggregator.aggregate(rows, stratum_size=count("*"))
        return aggregator.position(rows, ["ticket", "block", "lot"], "drawn")

    hashed_lots = roll.select(
        *LOT_KEY, "use_code", xxhash64(lit(seed), *LOT_KEY).alias("ticket")
    )
    numerator, denominator = fraction.as_integer_ratio()
    sample_size = expr(
        f"(stratum_size * {numerator} + {denominator - 1}) div {denominator}"
    )
    sample = apply_per_group(
        hashed_lots, ["commune_code", "use_code"], rank_within_strata
    ).filter(col("drawn") <= sample_size)
    return sample.select(
        *LOT_KEY,
        "use_code",
        "stratum_size",
        sample_size.alias("sample_size"),
        (col("stratum_size") / sample_size).alias("weight"),
    )
