"""Jobs that compare properties with their neighbours."""

from pyspark.sql import DataFrame, SparkSession

from lotledger.domain import BLOCK_KEY, STORED_PERIOD, Period
from lotledger.operators import comparables, lineage, sites, succession
from lotledger.operators.addresses import select_subjects
from lotledger.operators.joins import build_key_prefilter
from lotledger.operators.roll import with_property_key
from lotledger.operators.valuation import latest_land_values
from lotledger.plans import inputs
from lotledger.session import checkpointed, run_concurrently, resolve_output_folder
from lotledger.sources.snapshots import write_snapshots
from lotledger.sources.tables import read_table


def _read_lots_with_use_code(
    spark: SparkSession, input_dir: str, period: Period
) -> DataFrame:
    return inputs.read_stored_lots(spark, input_dir, period, ["use_code"]).dropna(
        subset="use_code"
    )


def block_roster(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the lots in each block and list their property keys."""
    return comparables.collect_block_property_keys(
        with_property_key(inputs.read_current_roll(spark, input_dir, ()))
    )


def block_comparables(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each requested property with every lot in its block, using only roll data."""
    roll, resolved_requests = inputs.load_roll_and_requests(
        spark, input_dir, ["assessed_total"]
    )
    subjects = select_subjects(resolved_requests)
    return comparables.block_comparables(
        subjects, build_key_prefilter(subjects.select(*BLOCK_KEY))(roll)
    )


def neighbour_assessments(spark: SparkSession, input_dir: str) -> DataFrame:
    """List every lot in each requested block with its address and total from the portal."""
    roll, resolved_requests = inputs.load_roll_and_requests(spark, input_dir)
    subjects = select_subjects(resolved_requests)
    block_filter = build_key_prefilter(subjects.select(*BLOCK_KEY))
    portal_totals = inputs.read_portal_totals(spark, input_dir, block_filter)
    lots = comparables.with_portal_values(block_filter(roll), portal_totals)
    return comparables.block_comparables(subjects, lots).drop("total_gap")


def nearest_value_comparables(
    spark: SparkSession,
    input_dir: str,
    *,
    n_peers: int = 5,
    period: Period = STORED_PERIOD,
) -> DataFrame:
    """Find each property's nearest peers by assessed value within its block and use code."""
    return comparables.nearest_in_value(
        _read_lots_with_use_code(spark, input_dir, period), n_peers
    )


def block_value_position(
    spark: SparkSession, input_dir: str, *, period: Period = STORED_PERIOD
) -> DataFrame:
    """Rank each property by assessed value within its block."""
    return comparables.rank_in_block(inputs.read_stored_lots(spark, input_dir, period))


def street_comparables(
    spark: SparkSession,
    input_dir: str,
    *,
    reach: int = 100,
    period: Period = STORED_PERIOD,
) -> DataFrame:
    """Compare each property with those within ``reach`` house numbers, across block boundaries."""
    lots = inputs.read_stored_lots(spark, input_dir, period, ["address"])
    return comparables.street_neighbour_stats(lots, reach)


def assessment_outliers(
    spark: SparkSession,
    input_dir: str,
    *,
    min_lots: int = 8,
    max_score: float = 5.0,
    period: Period = STORED_PERIOD,
) -> DataFrame:
    """Find assessment outliers within each block and use code, as candidates for an appeal."""
    return comparables.find_outliers(
        _read_lots_with_use_code(spark, input_dir, period), min_lots, max_score
    )


def address_linked_sites(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group lots that are ambiguous in address searches, linked by addresses from any period."""
    return sites.assign_sites(inputs.read_stored_roll(spark, input_dir, ["address"]))


def market_value_spread(
    spark: SparkSession, input_dir: str, *, period: Period = STORED_PERIOD
) -> DataFrame:
    """Impute a block's missing market land value from the nearest block in the street graph."""
    return sites.propagate_market_values(
        inputs.read_stored_roll(spark, input_dir, ["address"], period),
        latest_land_values(read_table(spark, input_dir, "property_details")),
    )


def _build_combined_roll(
    spark: SparkSession, input_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return each property's timeline (rows by period) and lifespan (first and last row)."""
    stored_rolls = [
        read_table(spark, input_dir, name)
        for name in ("roll_snapshots", "redrawn_rolls")
    ]
    timeline = checkpointed(
        lineage.roll_timeline(stored_rolls, inputs.roll_lines(spark, input_dir))
    )
    return timeline, checkpointed(lineage.lot_lifespans(timeline))


def lot_lineage(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Trace subdivided, merged and renumbered lots by matching on street and house number.

    Combines all rolls. Within a period, delivered lines take precedence, then ``redrawn_rolls``,
    then ``roll_snapshots``. Writes and returns ``lineage``, one row per property. Also writes
    ``history``, each property's total by semester, backfilled from its ancestors.
    """
    timeline, lifespans = _build_combined_roll(spark, input_dir)
    transitions = checkpointed(succession.find_site_transitions(lifespans))
    lineage_df, inherited_totals = run_concurrently(
        spark,
        lambda: succession.describe_succession(lifespans, transitions),
        lambda: lineage.inherited_totals(timeline, transitions),
    )
    history = lineage.backfill_history(timeline, inherited_totals)
    return write_snapshots(
        resolve_output_folder(spark, output_dir), lineage=lineage_df, history=history
    )[0]


def pooled_lot_lineage(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Trace lots through the combined rolls with a stricter matching rule than ``lot_lineage``.

    Lots are linked only if their addresses match, or if one side is the base address and the
    other its units. Writes the same two tables; ``lineage`` also includes each lot's periods.
    """
    timeline, lifespans = _build_combined_roll(spark, input_dir)
    transitions = checkpointed(lineage.find_transitions(lifespans))
    inherited_totals = lineage.inherited_totals(timeline, transitions)
    lineage_df, _ = write_snapshots(
        resolve_output_folder(spark, output_dir),
        lineage=lineage.describe_lineage(lifespans, transitions, inherited_totals),
        history=lineage.backfill_history(timeline, inherited_totals),
    )
    return lineage_df
