"""Parse JSON roll index entries into typed roll rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from lotledger.domain import LOT_KEY, PERIOD_KEY
from lotledger.operators.roll import ATTRIBUTES, ROLL_FIELDS, split_property_key
from lotledger.operators.rows import latest
from lotledger.sources.tables import ROLL_SCHEMA


def record_type() -> StructType:
    """Return the schema of an index entry's value: the 14 roll fields."""
    return StructType.fromDDL(ROLL_SCHEMA)


def parse_index_entries(entries: DataFrame) -> DataFrame:
    """Parse index entries into roll rows, identifying the property by entry key, not value."""
    records = entries.select(
        "file_name",
        "entry_no",
        col("key").alias("property_key"),
        *[f"value.{name}" for name in (*PERIOD_KEY, *ATTRIBUTES)],
    )
    return split_property_key(records).select(
        "file_name", "entry_no", "property_key", *ROLL_FIELDS
    )


def union_index_entries(exported: DataFrame, archived: DataFrame) -> DataFrame:
    """Parse and union exported and archived entries, tagging each row with its ``origin``."""
    export_rows = parse_index_entries(exported).withColumn("origin", lit("export"))
    return export_rows.unionByName(
        parse_index_entries(archived).withColumn("origin", lit("archive"))
    )


def deduplicate_index_entries(entries: DataFrame) -> DataFrame:
    """Keep one entry per property and period: the exported one, or else the last archived one.

    ``n_entries`` is the number of entries before deduplication.
    """
    order = [col("origin") == "export", "file_name", "entry_no"]
    deduplicated = latest(
        entries.withColumn("n_entries", lit(1)),
        LOT_KEY + PERIOD_KEY,
        order,
        ["n_entries"],
    )
    return deduplicated.select(*ROLL_FIELDS, "origin", "n_entries")
