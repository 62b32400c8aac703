"""Render conversations as training text after a minimum-cost repair of their role sequence.

A task never holds more than ``part_turns`` turns of a conversation. Longer conversations are split
into parts, which does not affect the result.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    flatten,
    floor,
    length,
    lit,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_schema

from lotledger.llm.batches import SLICE_BYTES, Batches, batch_by_size
from lotledger.llm.roles import (
    RoleRepairCosts,
    ChatTemplate,
    find_min_cost_states,
    claimed_role,
    product,
    render_turns,
)
from lotledger.llm.stretches import (
    MATRIX_TYPE,
    DynamicProgram,
    mark_whole_conversations,
    left_join_by_part,
    with_boundary_states,
)
from lotledger.llm.tables import sanitize_utf8
from lotledger.operators.groups import SkewedGroupAggregator
from lotledger.session import materialize

REPAIR_COLUMNS = ("n_merged", "n_relabelled", "n_inserted", "repair_cost")
_RENDERED_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("conv_id", "position"), pa.int64()),
        **dict.fromkeys(("role", "text"), pa.string()),
        "assistant_spans": pa.list_(
            pa.struct({"start": pa.int64(), "end": pa.int64()})
        ),
        **dict.fromkeys(REPAIR_COLUMNS, pa.int64()),
    }
)
_TURN_ORDER = ("unnumbered", "turn", "role", "text")


def _split_long_conversations(
    turns_df: DataFrame, max_turns: int, part_turns: int, costs: RoleRepairCosts
) -> DataFrame:
    """Split into parts, each with its boundary states and the state ``following`` the next turn."""
    turn_matrices = costs.matrices()

    def get_cost_matrices(role_names: list[str | None]) -> np.ndarray:
        return turn_matrices[list(map(claimed_role, role_names))]

    @arrow_udf(MATRIX_TYPE)
    def compute_part_matrix(roles: pa.Array) -> pa.Array:
        return pa.array(
            [
                product(get_cost_matrices(role_names)).tolist()
                for role_names in roles.to_pylist()
            ]
        )

    @arrow_udf("int")
    def resolve_first_role(
        roles: pa.Array, start_states: pa.Array, end_states: pa.Array
    ) -> pa.Array:
        part_inputs = zip(
            map(get_cost_matrices, roles.to_pylist()),
            start_states.to_pylist(),
            end_states.to_pylist(),
        )
        return pa.array(
            [find_min_cost_states(*part, costs)[1] for part in part_inputs], pa.int32()
        )

    dynamic_program = DynamicProgram(
        lambda matrices: product(np.array(matrices)).tolist(),
        lambda matrices, start_state, end_state: find_min_cost_states(
            np.array(matrices), start_state, end_state, costs
        ),
    )
    numbered_df = SkewedGroupAggregator(["conv_id"]).position(
        turns_df.distinct(), _TURN_ORDER, "position"
    )
    part_index = floor((col("position") - 1) / part_turns).alias("part")
    sorted_turns = sort_array(collect_list(struct(*_TURN_ORDER)))
    parts_df = materialize(
        numbered_df.groupBy("conv_id", part_index).agg(sorted_turns.alias("turns"))
    )
    roles_df = parts_df.select("conv_id", "part", "turns.role")
    matrices_df = roles_df.withColumn("matrix", compute_part_matrix("role"))
    n_parts = -(-max_turns // part_turns)
    boundaries_df = materialize(
        with_boundary_states(
            roles_df, matrices_df, n_parts, part_turns, dynamic_program
        )
    )
    following_state = resolve_first_role("role", "first", "last").alias("following")
    lookahead_df = boundaries_df.select(
        "conv_id", (col("part") - 1).alias("part"), following_state
    )
    return left_join_by_part(
        parts_df, left_join_by_part(boundaries_df.drop("role"), lookahead_df)
    )


def format_chats(
    conversations_df: DataFrame,
    costs: RoleRepairCosts = RoleRepairCosts(),
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 512,
) -> DataFrame:
    """Repair and render rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns one row per turn regardless of conversation length, with its 0-based ``position``,
    repaired ``role``, ``REPAIR_COLUMNS`` metrics, and ``text`` including the template markers.
    Concatenating the texts in order gives the conversation; see ``build_chat_examples``. No turn's
    text is dropped.

    ``assistant_spans`` are the training targets, as code point offsets into the text. They cover
    the content of assistant turns that also had that role before the repair, including the end
    marker if the turn ends the message.

    Turns are ordered by number (nulls last), then by role and text. Identical rows are
    deduplicated. Null text is treated as empty, long texts are kept intact, and invalid UTF-8 is
    replaced with U+FFFD. A null or unknown role is assigned the lowest-cost role, and rows with a
    null ``conv_id`` form one conversation. Other columns are ignored, and empty input produces no
    rows.
    """
    if part_turns < 2:
        raise ValueError("part_turns must be at least 2")
    turn_matrices = costs.matrices()

    def repair_and_render(part: dict) -> Iterator[dict]:
        matrices = turn_matrices[[claimed_role(turn["role"]) for turn in part["turns"]]]
        states = [
            *find_min_cost_states(matrices, part["first"], part["last"], costs),
            part["following"],
        ]
        rendered_turns = render_turns(part["turns"], states, costs, template)
        for position, turn in enumerate(rendered_turns, part["part"] * part_turns):
            yield turn | {"conv_id": part["conv_id"], "position": position}

    def render_batches(batches: Batches) -> Batches:
        parts = (part.as_py() for batch in batches for part in batch.to_struct_array())
        rendered_turns = (turn for part in parts for turn in repair_and_render(part))
        for rows in batch_by_size(
            rendered_turns, lambda row: 64 + len(row["text"]), SLICE_BYTES
        ):
            yield pa.RecordBatch.from_pylist(rows, _RENDERED_SCHEMA)

    turns_df = conversations_df.select(
        col("conv_id").cast("bigint"),
        col("turn").isNull().alias("unnumbered"),
        "turn",
        sanitize_utf8("role"),
        sanitize_utf8(),
    )
    turn_counts_df = turns_df.groupBy(col("conv_id").alias("long_id")).count()
    long_conversations_df = materialize(
        turn_counts_df.filter(col("count") > part_turns)
    )
    join_condition = expr("conv_id <=> long_id")
    parts_df = mark_whole_conversations(
        turns_df.join(long_conversations_df, join_condition, "anti")
        .groupBy("conv_id")
        .agg(sort_array(collect_set(struct(*_TURN_ORDER))).alias("turns"))
        .withColumns(
            {"part": lit(0).cast("bigint"), "following": lit(None).cast("int")}
        )
    )
    if max_turns := long_conversations_df.agg(F.max("count")).first()[0]:
        long_turns_df = turns_df.join(long_conversations_df, join_condition, "semi")
        parts_df = parts_df.unionByName(
            _split_long_conversations(long_turns_df, max_turns, part_turns, costs)
        )
    return parts_df.mapInArrow(render_batches, from_arrow_schema(_RENDERED_SCHEMA))


def build_chat_examples(rendered_df: DataFrame, max_turns: int) -> DataFrame:
    """Concatenate ``format_chats`` output into one ``example`` per ``max_turns`` consecutive turns.

    Each example has ``n_turns``, ``text``, ``assistant_spans`` and the summed ``REPAIR_COLUMNS``.
    """

    def shift_span(span: Column) -> Column:
        return struct(
            *((span[field] + col("before")).alias(field) for field in ("start", "end"))
        )

    numbered_df = rendered_df.withColumn("example", floor(col("position") / max_turns))
    example_window = Window.partitionBy("conv_id", "example").orderBy("position")
    offsets_df = numbered_df.withColumn(
        "before", F.sum(length("text")).over(example_window) - length("text")
    )
    turn_struct = struct(
        "position", "text", transform("assistant_spans", shift_span).alias("spans")
    )
    sorted_turns = sort_array(collect_list(turn_struct))
    return offsets_df.groupBy("conv_id", "example").agg(
        count("*").alias("n_turns"),
        array_join(sorted_turns["text"], "").alias("text"),
        flatten(sorted_turns["spans"]).alias("assistant_spans"),
        *(F.sum(name).alias(name) for name in REPAIR_COLUMNS),
    )
