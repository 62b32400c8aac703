"""Detect faults in conversations and repair their structure with minimum-cost edits.

A repaired conversation is either empty or an optional system turn followed by user/assistant pairs.
Spark orders the turns and detects faults; ``edit_runs`` selects the edits. No task holds more than
``part_turns`` turns of one conversation, and the result does not depend on where it is split.
"""

import hashlib
import io
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    expr,
    floor,
    left,
    lit,
    monotonically_increasing_id,
    posexplode,
    right,
    rtrim,
    sha2,
    shiftleft,
    sort_array,
    struct,
    transform,
    unhex,
    upper,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from lotledger.llm.batches import SLICE_BYTES, Batches, batch_by_size
from lotledger.llm.edit_runs import (
    OTHER_ROLE,
    UNUSABLE,
    EditCosts,
    RunRepairer,
    advance_state,
    expected_role,
    product,
)
from lotledger.llm.stretches import (
    MATRIX_TYPE,
    DynamicProgram,
    mark_whole_conversations,
    with_boundary_states,
)
from lotledger.llm.tables import sanitize_utf8
from lotledger.operators.groups import GroupAggregator, SkewedGroupAggregator
from lotledger.session import materialize

FAULTS = ("blank", "duplicate", "truncated")
AUDIT_COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")
# Allowed pairs of consecutive roles, by first letter.
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")

_REPAIR_CACHE_SIZE = 4096
_STEP_TYPE = pa.struct(
    {
        "edit": pa.string(),
        "turn": pa.int64(),
        **dict.fromkeys(("fault", "old_role", "role", "text"), pa.string()),
    }
)
_REPAIR_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("conv_id", "part", "cost"), pa.int64()),
        "steps": pa.list_(_STEP_TYPE),
    }
)
_AUDIT_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("conv_id", *AUDIT_COUNT_COLUMNS), pa.int64()),
        **dict.fromkeys(("audit", "repaired_sha256"), pa.string()),
    }
)


def _diagnose_parts(
    turns_df: DataFrame, aggregator_cls: type[GroupAggregator], part_turns: int
) -> DataFrame:
    """Return the fault-annotated ``turns`` and their ``symbols`` per ``conv_id`` and ``part``."""
    numbered_df = aggregator_cls(["conv_id"]).position(
        turns_df, ["turn", "role", "text", "arrival"], "position"
    )
    hashed_df = numbered_df.withColumn("digest", unhex(sha2("text", 256)))
    first_seen_df = aggregator_cls(["conv_id", "role", "digest"]).aggregate(
        hashed_df, first_said=F.min("position")
    )

    last_char = right(rtrim("text", lit(" \t\n\v\f\r")), lit(1))
    fault = (
        when(last_char == "", "blank")
        .when(col("position") > col("first_said"), "duplicate")
        .when(~last_char.isin(*".!?"), "truncated")
    )

    def to_symbol(turn: Column) -> Column:
        initial = left(turn["role"], lit(1))
        role = when(initial.isin(*"sua"), initial).otherwise(OTHER_ROLE)
        valid_symbol = when(turn["fault"].isNull(), role)
        return valid_symbol.when(turn["fault"] == "truncated", upper(role)).otherwise(
            UNUSABLE
        )

    turn_struct = struct("position", "turn", "role", "text", fault.alias("fault"))
    return (
        first_seen_df.groupBy(
            "conv_id", floor((col("position") - 1) / part_turns).alias("part")
        )
        .agg(sort_array(collect_list(turn_struct)).alias("turns"))
        .withColumn("symbols", array_join(transform("turns", to_symbol), ""))
    )


def _split_long_conversations(
    turns_df: DataFrame, max_turns: int, part_turns: int, costs: EditCosts
) -> DataFrame:
    repairer = RunRepairer(costs)

    @arrow_udf(MATRIX_TYPE)
    def compute_part_matrix(symbols: pa.Array) -> pa.Array:
        return pa.array(map(repairer.matrix, symbols.to_pylist()))

    parts_df = materialize(_diagnose_parts(turns_df, SkewedGroupAggregator, part_turns))
    matrices_df = parts_df.select(
        "conv_id", "part", compute_part_matrix("symbols").alias("matrix")
    )
    n_parts = -(-max_turns // part_turns)
    dynamic_program = DynamicProgram(product, repairer.states)
    return with_boundary_states(
        parts_df, matrices_df, n_parts, part_turns, dynamic_program
    )


def _steps(edits: str, turns: Iterator[dict], state: int) -> Iterator[tuple]:
    """Yield each edit with the turn it applies to and that turn's repaired role."""
    for edit in edits:
        turn = {"text": ""} if edit == "I" else next(turns)
        role = {"D": None, "K": turn.get("role")}.get(edit, expected_role(state))
        yield edit, turn.get("turn"), turn.get("fault"), turn.get("role"), role, turn[
            "text"
        ]
        state = advance_state(state, role[0]) if role else state


def _iter_rows(batches: Batches) -> Iterator[dict]:
    return (row.as_py() for batch in batches for row in batch.to_struct_array())


def repair_conversations(
    conversations_df: DataFrame, costs: EditCosts = EditCosts(), part_turns: int = 2048
) -> DataFrame:
    """Repair rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns one row per ``conv_id`` and ``part`` of up to ``part_turns`` turns (must be at least 2),
    with its ``cost``, ``steps`` and ``is_whole`` flag. Use ``extract_repaired_turns`` and
    ``audit_repairs`` to flatten the result.

    Each turn gets the first fault that applies: ``blank``; ``duplicate``, if an earlier turn has
    the same role and text; ``truncated``, if it does not end with ``.``, ``!`` or ``?``. Blank and
    duplicate turns are deleted. Roles are identified by their first letter.

    Turns are ordered by number (nulls first), then by role and text, so all but one of any
    identical rows are flagged as duplicates. A null role or text becomes a single space, invalid
    UTF-8 is replaced with U+FFFD, and texts of any length are kept intact. Rows with a null
    ``conv_id`` form one conversation. Other columns are ignored, and empty input produces no rows.
    """
    if part_turns < 2:
        raise ValueError("part_turns must be at least 2")

    def repair_batches(batches: Batches) -> Batches:
        get_edits = lru_cache(_REPAIR_CACHE_SIZE)(RunRepairer(costs).edits)

        def repair_part(part: dict) -> dict:
            edits = get_edits(part["symbols"], part["first"], part["last"])
            steps = list(_steps(edits, iter(part["turns"]), part["first"]))
            return part | {"cost": costs.of(edits, part["symbols"]), "steps": steps}

        def estimate_size(part: dict) -> int:
            return sum(64 + len(turn["text"]) for turn in part["turns"])

        for parts in batch_by_size(
            map(repair_part, _iter_rows(batches)), estimate_size, SLICE_BYTES
        ):
            yield pa.RecordBatch.from_pylist(parts, _REPAIR_SCHEMA)

    turns_df = conversations_df.select(
        *(col(name).cast("bigint") for name in ("conv_id", "turn")),
        *(
            coalesce(sanitize_utf8(name), lit(" ")).alias(name)
            for name in ("role", "text")
        ),
    )
    turn_counts_df = turns_df.groupBy(col("conv_id").alias("long_id")).count()
    long_conversations_df = materialize(
        turn_counts_df.filter(col("count") > part_turns)
    )

    def filter_turns(join_type: str) -> DataFrame:
        filtered_df = turns_df.join(
            long_conversations_df, expr("conv_id <=> long_id"), join_type
        )
        # Add a unique tiebreaker so even large runs of identical rows can be range-partitioned.
        return filtered_df.withColumn("arrival", monotonically_increasing_id())

    def compute_repairs(parts_df: DataFrame, is_whole: bool) -> DataFrame:
        edited_df = parts_df.mapInArrow(
            repair_batches, from_arrow_schema(_REPAIR_SCHEMA)
        )
        return edited_df.withColumn("is_whole", lit(is_whole))

    repairs_df = compute_repairs(
        mark_whole_conversations(
            _diagnose_parts(filter_turns("anti"), GroupAggregator, part_turns)
        ),
        True,
    )
    if max_turns := long_conversations_df.agg(F.max("count")).first()[0]:
        split_df = _split_long_conversations(
            filter_turns("semi"), max_turns, part_turns, costs
        )
        repairs_df = repairs_df.union(compute_repairs(split_df, False))
    return repairs_df


def extract_repaired_turns(repairs_df: DataFrame) -> DataFrame:
    """Return ``conv_id``, ``role`` and ``text`` per repaired turn, with ``turn`` as the sort key.

    New turn numbers are increasing but not consecutive. ``edit`` and ``old_turn`` record lineage.
    """
    steps_df = repairs_df.select(
        "conv_id", "part", posexplode("steps").alias("at", "step")
    )
    return steps_df.filter("step.edit != 'D'").select(
        "conv_id",
        (shiftleft("part", 32) + col("at")).alias("turn"),
        "step.role",
        "step.text",
        "step.edit",
        col("step.turn").alias("old_turn"),
    )


def _audit_conversation(conv_id: int | None, parts: Iterable[dict]) -> dict:
    counts = Counter(dict.fromkeys(AUDIT_COUNT_COLUMNS, 0))
    edits = io.StringIO()
    digest = hashlib.sha256()
    prev_initial = None
    prev_turn = None
    separator = ""
    for part in parts:
        counts["cost"] += part["cost"]
        for edit, turn, fault, old_role, role, text in map(dict.values, part["steps"]):
            edits.write(edit)
            if edit != "D":
                digest.update(f"{separator}{role}:{text}".encode())
                separator = "\n"
            if edit != "I":
                counts[fault] += 1
                if prev_initial is not None:
                    counts["illegal"] += (
                        prev_initial + old_role[:1] not in VALID_ROLE_TRANSITIONS
                    )
                if prev_turn is not None:
                    counts["gaps"] += max(turn - prev_turn - 1, 0)
                prev_initial, prev_turn = old_role[:1], turn
    audit_row = {
        "conv_id": conv_id,
        "audit": edits.getvalue(),
        "repaired_sha256": digest.hexdigest(),
    }
    return audit_row | {
        name: min(counts[name], 2**63 - 1) for name in AUDIT_COUNT_COLUMNS
    }


def _audit_batches(batches: Batches) -> Batches:
    audits = (
        _audit_conversation(*group)
        for group in groupby(_iter_rows(batches), itemgetter("conv_id"))
    )
    for rows in batch_by_size(audits, lambda row: 256 + len(row["audit"]), SLICE_BYTES):
        yield pa.RecordBatch.from_pylist(rows, _AUDIT_SCHEMA)


def audit_repairs(repairs_df: DataFrame) -> DataFrame:
    """Summarize the detected faults and applied edits in one row per ``conv_id``.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and ``truncated`` count faults;
    and ``illegal`` counts invalid role transitions. ``audit`` lists the one-letter edit codes, and
    ``repaired_sha256`` is the hash of the repaired turns formatted as ``role:text`` lines.

    Partial hashes cannot be merged, so all parts of a long conversation stream through one task,
    which retains one character per edit. Unsplit conversations are not shuffled again.
    """
    split_df = repairs_df.filter("NOT is_whole").repartition("conv_id")
    ordered_dfs = (
        repairs_df.filter("is_whole"),
        split_df.sortWithinPartitions("conv_id", "part"),
    )
    whole_audit_df, split_audit_df = (
        df.mapInArrow(_audit_batches, from_arrow_schema(_AUDIT_SCHEMA))
        for df in ordered_dfs
    )
    return whole_audit_df.union(split_audit_df)
