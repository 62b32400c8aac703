"""Pipeline steps that parse, key and store the assessment roll."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType

from lotledger.domain import LOT_KEY, PERIOD_KEY
from lotledger.functions.keys import build_composite_key
from lotledger.operators import quality, roll, rows
from lotledger.plans import inputs
from lotledger.plans.roll import PREVIEW_ROWS, SERVED_COMMUNES
from lotledger.session import checkpointed, resolve_output_folder
from lotledger.sources import fixed_width, keyed_json, snapshots
from lotledger.sources.tables import read_table


def _read_parsed_roll(
    spark: SparkSession, input_dir: str, attributes: Sequence[str] = ()
) -> DataFrame:
    return roll.parse_roll(inputs.roll_lines(spark, input_dir), attributes)


def read_fixed_width(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the fixed-width roll files into 14 string columns."""
    path = inputs.ensure_roll_text_folder(
        spark, input_dir, resolve_output_folder(spark, output_dir)
    )
    return fixed_width.read_fixed_width(spark, path, roll.ROLL_LAYOUT)


def coerce_integers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cast the nine numeric fields of each roll line to integers; invalid values become null."""
    fields_df = fixed_width.slice_fields(
        inputs.roll_lines(spark, input_dir), roll.ROLL_LAYOUT
    )
    typed_df = quality.coerce_integers(fields_df, roll.INTEGER_FIELDS)
    return typed_df.select("line_id", *roll.INTEGER_FIELDS)


def with_property_key(spark: SparkSession, input_dir: str) -> DataFrame:
    """Add the property key to each roll line."""
    return roll.with_property_key(
        _read_parsed_roll(spark, input_dir).select("line_id", *LOT_KEY)
    )


def split_property_key(spark: SparkSession, input_dir: str) -> DataFrame:
    """Split the key of each index entry into lot, block and commune."""
    entries_df, _ = inputs.read_index_entries(spark, input_dir, StringType())
    return roll.split_property_key(
        entries_df.drop("value").withColumnRenamed("key", "property_key")
    )


def filter_communes(
    spark: SparkSession,
    input_dir: str,
    *,
    commune_codes: Sequence[int] = SERVED_COMMUNES,
) -> DataFrame:
    """Filter the roll snapshots to the given communes."""
    return roll.filter_communes(
        read_table(spark, input_dir, "roll_snapshots"), commune_codes
    )


def split_rejects(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return snapshot rows with an invalid property key or period, with the rejection reason."""
    snapshots_df = read_table(spark, input_dir, "roll_snapshots")
    _, rejected_df = quality.split_rejects(snapshots_df, roll.roll_validation_rules())
    return rejected_df


def key_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the roll's lines and its distinct property keys."""
    return quality.key_audit(with_property_key(spark, input_dir), "property_key")


def duplicate_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return snapshot rows with a duplicate period and property key, numbered in key order."""
    snapshots_df = read_table(spark, input_dir, "roll_snapshots")
    keyed_df = snapshots_df.select(
        "row_id",
        build_composite_key(*PERIOD_KEY, *LOT_KEY).alias("row_key"),
        "assessed_total",
    )
    return quality.number_duplicate_rows(keyed_df, "row_key", "row_id")


def first_rows(
    spark: SparkSession, input_dir: str, *, n_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``n_rows`` parsed roll lines as a preview."""
    parsed_df = _read_parsed_roll(spark, input_dir, roll.ATTRIBUTES).select(
        "line_id", *roll.ROLL_FIELDS
    )
    return rows.top_n_rows(parsed_df, n_rows, ["line_id"])


def write_snapshot(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the deduplicated roll snapshots to ``standing_roll``, partitioned by period."""
    path = f"{resolve_output_folder(spark, output_dir)}/standing_roll"
    return snapshots.write_snapshot(
        inputs.read_stored_roll(spark, input_dir), path, PERIOD_KEY
    )


def load_or_build(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    refresh: bool = False,
) -> DataFrame:
    """Load the ``current_roll`` snapshot, building it if it is missing or ``refresh`` is set."""
    path = f"{resolve_output_folder(spark, output_dir)}/current_roll"
    return snapshots.load_or_build(
        spark, path, lambda: inputs.read_current_roll(spark, input_dir), refresh
    )


def write_keyed_json(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the current roll as a JSON ``index`` and return its lines as text."""
    keyed_df = checkpointed(
        roll.with_property_key(inputs.read_current_roll(spark, input_dir))
    )
    path = f"{resolve_output_folder(spark, output_dir)}/index"
    lines_df = spark.read.text(
        keyed_json.write_keyed_json(keyed_df, "property_key", path)
    )
    return lines_df.select(col("value").alias("json_line"))
