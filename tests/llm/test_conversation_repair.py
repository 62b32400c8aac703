"""Test that repairs are minimum-cost, with ties broken lexicographically, for any chunking.

All turns are synthetic test data.
"""

import random
from collections import Counter
from dataclasses import astuple
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotledger.llm.conversation_repair import (
    audit_repairs,
    repair_conversations,
    extract_repaired_turns,
)
from lotledger.llm.edit_runs import EditCosts, RunRepairer
from lotledger.llm.jobs import conversation_audits
from tests.llm.corpus import collect_row_counts, create_test_df, with_invalid_utf8
from tests.llm.turns import TURN_SCHEMA, compute_audit_rows, find_min_cost_repair
from tests.support import tuples

SYMBOLS = "suaoSUAO-"
ROLES = ("system", "user", "user", "assistant", "assistant", "agent", "User", "", None)


def brute_force_repair(symbols, costs):
    defects = (
        "blank" if s == "-" else "truncated" if s.isupper() else None for s in symbols
    )
    turns = [(symbol.lower(), "", defect) for symbol, defect in zip(symbols, defects)]
    return find_min_cost_repair(turns, astuple(costs))[:2]


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(5, 1, 3, 2), EditCosts(1, 1, 1, 0)]
)
def test_all_short_conversations_match_brute_force(costs):
    repairer = RunRepairer(costs)
    for symbols in (
        "".join(s) for size in range(5) for s in product("suaoUA-", repeat=size)
    ):
        edits = repairer.edits(symbols)
        assert (costs.of(edits, symbols), edits) == brute_force_repair(symbols, costs)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(SYMBOLS), st.integers(1, 40)), max_size=6))
def test_long_runs_match_brute_force(runs):
    symbols = "".join(symbol * length for symbol, length in runs)
    assert (
        RunRepairer(EditCosts()).edits(symbols)
        == brute_force_repair(symbols, EditCosts())[1]
    )


def test_repair_scales_to_million_turn_run():
    assert RunRepairer(EditCosts()).edits("u" * 1_000_000) == "KR" * 500_000


def test_job_matches_brute_force(spark, sample):
    turns = sample.query(f"FROM '{sample.folder}/conversations.parquet'")
    expected = compute_audit_rows(
        tuple(turn[name] for name in TURN_SCHEMA.names) for turn in turns
    )
    assert collect_row_counts(
        conversation_audits(spark, sample.folder), "*"
    ) == Counter(expected)


@pytest.mark.parametrize("part_turns", [6, 2048])
def test_edge_case_repairs_are_independent_of_chunk_size(spark, part_turns):
    rng = random.Random(1)

    def generate_turn_text(n):
        return rng.choice(
            [None, "", " \n", "again.", f"é{n}", f"{n}?\t", *[f"turn {n}."] * 6]
        )

    sizes = {None: 9, 1: 90, 2: 6, 3: 7, 4: 1, **{n: n % 5 for n in range(10, 40)}}
    rows = [
        (
            conv_id,
            rng.choice([None, n, n, n, 2 * n, 3]),
            rng.choice(ROLES),
            generate_turn_text(n),
        )
        for conv_id, size in sizes.items()
        for n in range(size)
    ]
    rows += [*[(5, 0, "user", "Same.")] * 40, (6, None, "user", "long " * 200_000)]
    repairs_df = repair_conversations(
        create_test_df(spark, rows, TURN_SCHEMA), part_turns=part_turns
    )
    assert repairs_df.filter(
        f"size(filter(steps, s -> s.edit != 'I')) > {part_turns}"
    ).isEmpty()
    assert collect_row_counts(audit_repairs(repairs_df), "*") == Counter(
        compute_audit_rows(rows)
    )


def test_extracts_repaired_turns_as_conversation_table(spark):
    rows = [
        (1, 0, "system", "Be brief"),
        (1, 1, "user", "Why?"),
        (1, 1, "user", "Why?"),
        (1, 4, "tool", "Because."),
        (1, 5, "user", "Thanks!"),
    ]
    repairs_df = repair_conversations(create_test_df(spark, rows, TURN_SCHEMA))
    assert [row[2:] for row in tuples(extract_repaired_turns(repairs_df))] == [
        ("system", "Be brief", "K", 0),
        ("user", "Why?", "K", 1),
        ("assistant", "Because.", "R", 4),
        ("user", "Thanks!", "K", 5),
        ("assistant", "", "I", None),
    ]
    assert audit_repairs(repairs_df).first()[:-1] == (1, 2, 0, 1, 1, 3, 8, "KKDRKI")


def test_invalid_utf8_bytes_are_replaced(spark):
    turns_df = with_invalid_utf8(
        create_test_df(spark, [(1, 0, "user", "Hi.")], TURN_SCHEMA)
    )
    assert collect_row_counts(
        extract_repaired_turns(repair_conversations(turns_df)), "text"
    ) == {("�Hi.",): 1, ("",): 1}


def test_empty_input_returns_no_rows(spark):
    assert (
        audit_repairs(
            repair_conversations(create_test_df(spark, [], TURN_SCHEMA))
        ).count()
        == 0
    )
