"""Data quality audits for roll deliveries: invalid lines, duplicate keys and load reconciliation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    length,
    lit,
    struct,
    when,
)

from lotledger.domain import LOT_KEY, PERIOD_KEY
from lotledger.functions.keys import key_part_text
from lotledger.functions.text import is_blank
from lotledger.operators.quality import broken_rules
from lotledger.operators.roll import (
    ATTRIBUTES,
    LINE_LENGTH,
    parse_roll,
    roll_validation_rules,
)

NATIONAL_SCOPE = "all"


def line_violations(lines: DataFrame) -> DataFrame:
    """Return one row for each rule that a line violates."""
    amount_columns = ["quarterly_tax", "assessed_total", "assessed_exempt"]
    rules = {
        "wrong_length": length("line_text") != LINE_LENGTH,
        **roll_validation_rules(),
        "bad_number": greatest(*map(isnull, [*amount_columns, "exemption_end_year"])),
        "negative_amount": least(*amount_columns) < 0,
        "exempt_over_total": col("assessed_exempt") > col("assessed_total"),
        "no_address": isnull("address"),
    }
    return parse_roll(lines).select(
        "line_id",
        explode(broken_rules(rules)).alias("rule_name"),
        "file_name",
        "line_text",
    )


def roll_up_by_commune(df: DataFrame, aggregates: Sequence[Column]) -> DataFrame:
    """Aggregate to one row per commune plus a national total, identified by ``scope``.

    The national row is present even for empty input. It is computed from the commune subtotals
    rather than the input rows, so ``aggregates`` must support re-aggregating their own output.
    """
    communes = df.groupBy(key_part_text("commune_code").alias("scope")).agg(*aggregates)
    return communes.unionByName(
        communes.agg(*aggregates).withColumn("scope", lit(NATIONAL_SCOPE))
    )


def sum_counts(*names: str) -> list[Column]:
    """Build aggregates that sum count columns, keeping their names and giving 0 for empty input."""
    return [coalesce(F.sum(name), lit(0)).alias(name) for name in names]


def commune_key_audit(roll: DataFrame) -> DataFrame:
    """Count rows and distinct, duplicate, conflicting and incomplete keys."""
    payload = struct(*PERIOD_KEY, *ATTRIBUTES)
    key_stats = roll.groupBy(*LOT_KEY).agg(
        count("*").alias("n_rows"),
        (F.min(payload) != F.max(payload)).alias("conflicting"),
    )
    is_duplicate = col("n_rows") > 1
    counts = {
        "n_keys": lit(1),
        "n_repeated_keys": when(is_duplicate, 1),
        "n_repeated_rows": when(is_duplicate, col("n_rows")),
        "n_conflicting_keys": when(col("conflicting"), 1),
        "n_incomplete_rows": when(roll_validation_rules()["bad_key"], col("n_rows")),
    }
    return roll_up_by_commune(
        key_stats.withColumns(counts), sum_counts("n_rows", *counts)
    )


def load_counts(
    lines: DataFrame, loaded: DataFrame, quarantined: DataFrame
) -> DataFrame:
    """Count the total, loaded, quarantined and blank lines in each delivered file."""
    tagged = (
        lines.select(
            "file_name", lit(1).alias("line"), is_blank("line_text").alias("blank")
        )
        .unionByName(loaded.select("file_name", lit(1).alias("loaded")), True)
        .unionByName(quarantined.select("file_name", lit(1).alias("quarantined")), True)
    )
    return tagged.groupBy("file_name").agg(
        count("line").alias("n_lines"),
        count("loaded").alias("n_loaded"),
        count("quarantined").alias("n_quarantined"),
        count_if("blank").alias("n_blank"),
    )
