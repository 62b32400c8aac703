"""Distributed dynamic programming over conversations that are too long for a single task.

Each part of a conversation is reduced to a state-to-state cost matrix. The matrices are multiplied
in a tree reduction, and the boundary states are propagated back down the tree. The resulting path
is optimal for the whole conversation, while each task handles a bounded number of matrices.
"""

from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    expr,
    floor,
    lit,
    sort_array,
    struct,
)

from lotledger.llm.batches import Batches
from lotledger.session import materialize

Matrix = list[list[float]]

MATRIX_TYPE = "array<array<double>>"
_BOUNDARY_STATES_TYPE = pa.struct(
    dict(conv_id=pa.int64(), part=pa.int64(), first=pa.int32(), last=pa.int32())
)


class DynamicProgram(NamedTuple):
    """Callbacks that multiply cost matrices (``product``) and decode the best path (``states``).

    Given a first and last state, ``states`` returns the states before and after each matrix.
    State 0 starts a conversation, and a last state of ``None`` selects the minimum-cost ending.
    """

    product: Callable[[list[Matrix]], Matrix]
    states: Callable[[list[Matrix], int, int | None], list[int]]


def mark_whole_conversations(parts: DataFrame) -> DataFrame:
    """Set the boundary states for parts that span an entire conversation."""
    return parts.withColumns({"first": lit(0), "last": lit(None).cast("int")})


def left_join_by_part(parts: DataFrame, right_df: DataFrame) -> DataFrame:
    """Left join ``right_df`` on ``conv_id`` (null-safe) and ``part``."""
    right_df = right_df.withColumnsRenamed({"conv_id": "of_conv", "part": "of_part"})
    join_condition = expr("conv_id <=> of_conv AND part = of_part")
    return parts.join(right_df, join_condition, "left").drop("of_conv", "of_part")


def _compute_boundary_states(
    parts: DataFrame, n_parts: int, fan_in: int, program: DynamicProgram
) -> DataFrame:
    if n_parts <= 1:
        return mark_whole_conversations(parts).select(
            "conv_id", "part", "first", "last"
        )

    @arrow_udf(MATRIX_TYPE)
    def multiply_matrices(children: pa.Array) -> pa.Array:
        return pa.array(map(program.product, children.to_pylist()))

    def propagate_states(batches: Batches) -> Batches:
        for batch in batches:
            rows = []
            for parent in batch.to_pylist():
                states = program.states(
                    parent["children"], parent["first"], parent["last"]
                )
                states[-1] = parent["last"]
                rows += [
                    (parent["conv_id"], parent["part"] * fan_in + i, *states[i : i + 2])
                    for i in range(len(parent["children"]))
                ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(rows, _BOUNDARY_STATES_TYPE)
            )

    children = sort_array(collect_list(struct("part", "matrix")))["matrix"]
    parents = materialize(
        parts.groupBy("conv_id", floor(col("part") / fan_in).alias("parent"))
        .agg(children.alias("children"))
        .withColumnRenamed("parent", "part")
    )
    parent_matrices = parents.withColumn("matrix", multiply_matrices("children"))
    parent_states = _compute_boundary_states(
        parent_matrices, -(-n_parts // fan_in), fan_in, program
    )
    return left_join_by_part(parents, parent_states).mapInArrow(
        propagate_states, "conv_id bigint, part bigint, first int, last int"
    )


def with_boundary_states(
    parts: DataFrame,
    matrices: DataFrame,
    n_parts: int,
    fan_in: int,
    program: DynamicProgram,
) -> DataFrame:
    """Add the ``first`` and ``last`` state for each ``conv_id`` and ``part``.

    ``last`` is null for a conversation's final part. ``matrices`` holds each part's ``matrix``,
    and ``n_parts`` is the maximum number of parts per conversation.
    """
    return left_join_by_part(
        parts, materialize(_compute_boundary_states(matrices, n_parts, fan_in, program))
    )
