"""Jobs that aggregate, summarise and sample the full assessment roll."""

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from lotledger.domain import AS_OF
from lotledger.operators import tax_base
from lotledger.plans import inputs
from lotledger.session import resolve_output_folder
from lotledger.sources.snapshots import write_snapshot
from lotledger.sources.tables import read_table


def tax_base_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Roll up assessments, exemptions and tax per semester by use, commune, region and nation."""
    fields = ["use_code", "assessed_total", "assessed_exempt", "quarterly_tax"]
    roll_df = inputs.read_stored_roll(spark, input_dir, fields)
    return tax_base.roll_up_totals(roll_df, read_table(spark, input_dir, "communes"))


def tax_base_bridge(spark: SparkSession, input_dir: str) -> DataFrame:
    """Break down each commune's assessment change into added, removed, raised and lowered."""
    return tax_base.build_assessment_bridge(
        inputs.read_stored_roll(spark, input_dir, ["assessed_total"])
    )


def exemption_expiry(
    spark: SparkSession, input_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Sum expiring exemptions by commune and end year, from the ``as_of`` year onwards."""
    roll_df = inputs.read_current_roll(
        spark, input_dir, ["assessed_exempt", "exemption_end_year"]
    )
    return tax_base.expiring_exemptions(roll_df, as_of.year)


def approx_key_counts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``sketches`` of all rolls and estimate distinct property and address counts."""
    sketches_df = tax_base.key_sketches(read_table(spark, input_dir, "roll_snapshots"))
    stored_df = write_snapshot(
        sketches_df, f"{resolve_output_folder(spark, output_dir)}/sketches"
    )
    return tax_base.estimate_key_counts(stored_df)


def approx_value_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute approximate assessment quantiles per semester, by commune and nationwide."""
    return tax_base.value_quantiles(
        inputs.read_stored_roll(spark, input_dir, ["assessed_total"])
    )


def portal_check_sample(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    share: float = 0.02,
    seed: int = 0,
) -> DataFrame:
    """Write a seeded ``sample``, stratified by commune and use, to check against slow portals."""
    roll_df = inputs.read_current_roll(spark, input_dir, ["use_code"])
    sample_df = tax_base.stratified_sample(
        roll_df, Fraction(share).limit_denominator(), seed
    )
    return write_snapshot(
        sample_df, f"{resolve_output_folder(spark, output_dir)}/sample"
    )
