"""Roll history: change detection, property versioning and master table upserts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    isnotnull,
    lag,
    lit,
    struct,
    when,
    xxhash64,
)

from lotledger.domain import LOT_KEY, PERIOD_KEY
from lotledger.functions.dates import period_columns, period_number
from lotledger.functions.logic import first_matching_rule
from lotledger.functions.text import address_form
from lotledger.operators.roll import (
    ATTRIBUTES,
    ROLL_FIELDS,
    parse_roll,
    filter_valid_rows,
)
from lotledger.operators.rows import latest


def compare_rolls(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the properties added, removed or changed between two rolls with one row per property.

    Addresses are normalised before comparison, so formatting differences do not count as changes.
    """

    def pack_attributes(roll: DataFrame, name: str) -> DataFrame:
        normalised = roll.withColumn("address", address_form("address"))
        return normalised.select(*LOT_KEY, struct(*ATTRIBUTES).alias(name))

    before, after = col("old"), col("new")
    changed_fields = [
        when(~before[name].eqNullSafe(after[name]), name) for name in ATTRIBUTES
    ]
    change_type = first_matching_rule(
        {"added": before.isNull(), "removed": after.isNull()}, "changed"
    )
    joined = pack_attributes(old, "old").join(
        pack_attributes(new, "new"), LOT_KEY, "full"
    )
    return joined.filter(~before.eqNullSafe(after)).select(
        *LOT_KEY,
        change_type.alias("change_type"),
        when(change_type == "changed", concat_ws(",", *changed_fields)).alias(
            "changed_fields"
        ),
        before["assessed_total"].alias("old_total"),
        after["assessed_total"].alias("new_total"),
    )


def property_versions(deduplicated_roll: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each property.

    A version spans consecutive periods with the same address, use and location.
    """
    tracked_columns = ["address_form", "use_code", "location_code"]
    # A property has one deduplicated row per semester, which bounds the window partition size.
    window = Window.partitionBy(*LOT_KEY).orderBy("period")
    previous = lag(struct((col("period") + 1).alias("period"), *tracked_columns)).over(
        window
    )
    is_new_version = ~previous.eqNullSafe(struct("period", *tracked_columns))
    numbered = (
        deduplicated_roll.withColumns(
            {"address_form": address_form("address"), "period": period_number()}
        )
        .withColumn("starts", is_new_version)
        .withColumn("version_no", count_if("starts").over(window).cast("int"))
    )
    versions = numbered.groupBy(*LOT_KEY, "version_no", *tracked_columns).agg(
        F.min("period").alias("first"), F.max("period").alias("last")
    )
    return versions.select(
        *LOT_KEY,
        "version_no",
        *period_columns(col("first"), "from_year", "from_semester"),
        *period_columns(col("last"), "to_year", "to_semester"),
        *tracked_columns,
    )


def initial_master(snapshots: DataFrame) -> DataFrame:
    """Initialise the master table from each property's latest valid snapshot row.

    ``line_id`` stays null until an incoming line replaces the row.
    """
    latest_rows = latest(filter_valid_rows(snapshots), LOT_KEY, [*PERIOD_KEY, "row_id"])
    return latest_rows.select(
        *ROLL_FIELDS,
        lit(None).cast("string").alias("delivery"),
        lit(None).cast("bigint").alias("line_id"),
        lit(True).alias("was_stored"),
    )


def merge_into_master(master: DataFrame, lines: DataFrame) -> DataFrame:
    """Upsert roll lines into the master table, keeping the latest period for each property.

    Ties prefer delivered lines over snapshot rows, then the later line. The selected row retains
    ``delivery`` and ``line_id``, so the merge is idempotent and independent of file order.
    """
    updates = filter_valid_rows(parse_roll(lines)).withColumn("was_stored", lit(False))
    record = struct(*PERIOD_KEY, "delivery", "line_id", *ATTRIBUTES)
    merged = (
        master.unionByName(updates.select(*master.columns))
        .groupBy(*LOT_KEY)
        .agg(F.max(record).alias("record"), bool_or("was_stored").alias("was_stored"))
    )
    return merged.select(*LOT_KEY, "record.*", "was_stored").select(*master.columns)


def master_outcomes(master: DataFrame) -> DataFrame:
    """Return each master row's roll fields and merge ``outcome``: inserted, updated or kept."""
    rules = {"inserted": ~col("was_stored"), "updated": isnotnull("line_id")}
    return master.select(
        *ROLL_FIELDS, first_matching_rule(rules, "kept").alias("outcome")
    )


def file_fingerprints(lines: DataFrame) -> DataFrame:
    """Compute a line count and checksum per file name to detect redeliveries with new content."""
    return lines.groupBy("file_name").agg(
        count("*").alias("n_lines"),
        bit_xor(xxhash64("line_id", "line_text")).alias("checksum"),
    )
