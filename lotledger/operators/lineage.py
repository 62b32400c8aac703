"""Lineage of renumbered, subdivided or merged lots, and their history across key changes.

The roll does not record these changes, so they are inferred. A *transition* occurs when some lots
leave the roll and others enter it in the next semester at the same location, matched by:

* exact address, or as a fallback
* street and number, where one side is the base address and the other side is its units,
  as when ``PRAT 12`` becomes ``PRAT 12 DP 1`` and ``PRAT 12-B``.

Lots are linked to their transition rather than to each other, which avoids generating every
parent-child pair for buildings with many units.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    count_if,
    greatest,
    inline,
    isnull,
    least,
    lit,
    min_by,
    regexp_replace,
    struct,
    try_divide,
    when,
)

from lotledger.domain import LOT_KEY, PERIOD_KEY
from lotledger.functions.dates import period_columns, period_number
from lotledger.functions.logic import first_matching_rule
from lotledger.functions.text import address_form, strip_unit_suffix
from lotledger.operators.joins import lookup_skewed
from lotledger.operators.roll import parse_roll, filter_valid_rows
from lotledger.operators.rows import latest
from lotledger.operators.sites import is_specific_address
from lotledger.session import checkpointed

TRANSITION_KEY = ["commune_code", "place", "is_exact", "handover_period"]
_LETTER_AFTER_NUMBER = r"(?<=[0-9])-[A-Z]\z"


def roll_timeline(stored_tables: Sequence[DataFrame], lines: DataFrame) -> DataFrame:
    """Return the address and assessed total per property and ``period``.

    Incoming ``lines`` take precedence over stored rows, and later entries in ``stored_tables``
    over earlier ones. IDs break ties only within the same table.
    """
    fields = ["address", "assessed_total"]
    order = ["table_no", "row_id"]
    tables = [
        *stored_tables,
        parse_roll(lines, fields).withColumnRenamed("line_id", "row_id"),
    ]
    prioritised = (
        table.withColumn("table_no", lit(priority)).select(
            *LOT_KEY, *PERIOD_KEY, *fields, *order
        )
        for priority, table in enumerate(tables)
    )
    valid_rows = filter_valid_rows(reduce(DataFrame.unionByName, prioritised))
    with_period = valid_rows.withColumn("period", period_number()).drop(*PERIOD_KEY)
    return latest(with_period, [*LOT_KEY, "period"], order).drop(*order)


def lot_lifespans(timeline: DataFrame) -> DataFrame:
    """Return each property's ``first`` and ``last`` record on the roll."""
    state = struct("period", "address", "assessed_total")
    return timeline.groupBy(*LOT_KEY).agg(
        F.min(state).alias("first"), F.max(state).alias("last")
    )


def lot_lifecycle_events(lifespans: DataFrame) -> DataFrame:
    """Return events for lots entering or leaving their commune's roll between its first and last period."""
    commune_bounds = lifespans.groupBy("commune_code").agg(
        F.min("first.period").alias("opened"), F.max("last.period").alias("closed")
    )

    def build_event(state_col: str, is_parent: bool) -> Column:
        return struct(
            lit(is_parent).alias("is_parent"),
            (col(state_col)["period"] + int(is_parent)).alias("handover_period"),
            col(state_col)["address"].alias("address"),
            col(state_col)["assessed_total"].alias("assessed_total"),
        )

    events = lookup_skewed(lifespans, commune_bounds, ["commune_code"]).select(
        *LOT_KEY,
        "opened",
        "closed",
        inline(array(build_event("first", False), build_event("last", True))),
    )
    events_in_range = events.filter(
        col("handover_period").between(col("opened") + 1, col("closed"))
    )
    return events_in_range.withColumn("address", address_form("address")).drop(
        "opened", "closed"
    )


def max_weight_lot(condition: Column) -> Column:
    """Aggregate to the highest-``weight`` lot matching ``condition``, breaking ties by lowest key."""
    return F.min(when(condition, struct(-col("weight"), "block", "lot")))


def flatten_related_lots(*struct_cols: str) -> list[Column]:
    """Flatten the block and lot fields of each struct column into top-level columns."""
    return [
        col(name)[field].alias(f"{name}_{field}")
        for name in struct_cols
        for field in LOT_KEY[1:]
    ]


def _match_transitions(
    events: DataFrame, address_key: Column, is_exact: bool
) -> DataFrame:
    """Return the events that form a transition on ``address_key``, each with its transition summary."""
    keyed_events = events.withColumns({"place": address_key, "is_exact": lit(is_exact)})
    is_parent = col("is_parent")
    is_base_address = col("address") == col("place")
    summaries = keyed_events.groupBy(*TRANSITION_KEY).agg(
        count_if(is_parent).alias("n_parents"),
        count_if(~is_parent).alias("n_children"),
        F.sum(when(~is_parent, col("weight"))).alias("children_weight"),
        max_weight_lot(is_parent).alias("parent"),
        max_weight_lot(~is_parent).alias("successor"),
        (
            bool_and(is_base_address | is_parent)
            | bool_and(is_base_address | ~is_parent)
        ).alias("has_whole_side"),
    )
    valid_transitions = summaries.filter(
        (least("n_parents", "n_children") > 0) & col("has_whole_side")
    )
    return lookup_skewed(keyed_events, valid_transitions, TRANSITION_KEY, "inner")


def find_transitions(lifespans: DataFrame) -> DataFrame:
    """Return one row for each parent or child lot in a transition."""
    weight = greatest("assessed_total", lit(1)).cast("double")
    candidates = lot_lifecycle_events(lifespans).filter(
        is_specific_address(col("address"))
    )
    events = checkpointed(
        candidates.withColumn("weight", weight).drop("assessed_total")
    )
    exact_matches = _match_transitions(events, col("address"), is_exact=True)
    base_address = regexp_replace(
        strip_unit_suffix("address"), _LETTER_AFTER_NUMBER, ""
    )
    unmatched = events.join(exact_matches, [*LOT_KEY, "is_parent"], "anti")
    return exact_matches.unionByName(
        _match_transitions(unmatched, base_address, is_exact=False)
    )


def inherited_totals(timeline: DataFrame, transitions: DataFrame) -> DataFrame:
    """Allocate each lot its share of its ancestors' totals for the periods before it existed.

    ``ancestor`` is the contributing ancestor with the lowest key. Each iteration propagates totals
    one generation. Transitions only go forward in time, so the period count bounds the iterations.
    """
    parents = transitions.filter("is_parent").select(*LOT_KEY, *TRANSITION_KEY[1:])
    children = transitions.filter(~col("is_parent"))
    allocated_amount = try_divide(
        col("amount") * col("weight"), "children_weight"
    ).alias("amount")
    generation = timeline.select(
        *LOT_KEY,
        "period",
        col("assessed_total").cast("double").alias("amount"),
        struct("block", "lot").alias("ancestor"),
    )
    agg_exprs = [F.sum("amount").alias("amount"), F.min("ancestor").alias("ancestor")]
    generations = []
    while not generations or not generation.isEmpty():
        parent_totals = (
            generation.join(parents, LOT_KEY)
            .groupBy(*TRANSITION_KEY, "period")
            .agg(*agg_exprs)
        )
        matched_children = lookup_skewed(
            children, parent_totals, TRANSITION_KEY, "inner"
        )
        generation = checkpointed(
            matched_children.select(*LOT_KEY, "period", allocated_amount, "ancestor")
        )
        generations.append(generation)
    return (
        reduce(DataFrame.unionByName, generations)
        .groupBy(*LOT_KEY, "period")
        .agg(*agg_exprs)
    )


def backfill_history(timeline: DataFrame, inherited: DataFrame) -> DataFrame:
    """Return each property's total by period, backfilling earlier periods from its ancestors."""
    observed = timeline.withColumn("is_inherited", lit(False))
    backfilled = inherited.withColumns(
        {
            "assessed_total": F.round("amount").try_cast("bigint"),
            "is_inherited": lit(True),
        }
    )
    return observed.unionByName(backfilled, allowMissingColumns=True).select(
        *LOT_KEY, *period_columns(col("period")), "assessed_total", "is_inherited"
    )


def describe_lineage(
    lifespans: DataFrame, transitions: DataFrame, inherited: DataFrame
) -> DataFrame:
    """Return each property's change type, primary parent and successor, and earliest ancestor."""
    has_one_parent = col("n_parents") == 1
    has_one_child = col("n_children") == 1
    change_rules = {
        "original": isnull("n_parents"),
        "renumbered": has_one_parent & has_one_child,
        "subdivided": has_one_parent,
        "merged": has_one_child,
    }
    children = transitions.filter(~col("is_parent")).drop("successor")
    successors = transitions.filter("is_parent").select(*LOT_KEY, "successor")
    roots = inherited.groupBy(*LOT_KEY).agg(
        min_by("ancestor", "period").alias("ancestor")
    )
    joined = (
        lifespans.join(children, LOT_KEY, "left")
        .join(successors, LOT_KEY, "left")
        .join(roots, LOT_KEY, "left")
    )
    return joined.withColumn(
        "origin", coalesce("ancestor", struct("block", "lot"))
    ).select(
        *LOT_KEY,
        *period_columns(col("first.period"), "from_year", "from_semester"),
        *period_columns(col("last.period"), "to_year", "to_semester"),
        first_matching_rule(change_rules, "reparcelled").alias("change_type"),
        coalesce("n_parents", lit(0)).alias("n_parents"),
        (col("weight") / col("children_weight")).alias("inherited_share"),
        *flatten_related_lots("parent", "origin", "successor"),
    )
