"""Test that role repairs are valid and minimum-cost for any chunking. All turns are synthetic."""

import random
import re
from itertools import product

import pytest

from lotledger.llm.chat import build_chat_examples, format_chats
from lotledger.llm.jobs import formatted_chats
from lotledger.llm.roles import (
    START,
    RoleRepairCosts,
    ChatTemplate,
    find_min_cost_states,
    claimed_role,
    render_turns,
)
from tests.llm.corpus import create_test_df
from tests.llm.turns import TURN_SCHEMA
from tests.support import assert_same_rows, collect_rows

ROLES = ("system", "user", "assistant", None)
VALID_ROLE_PATTERN = re.compile("s?(ua)+")


def brute_force_min_cost(roles, costs):
    """Return the minimum cost over all valid role sequences and in-order turn assignments."""

    def iter_assignments(n_turns, first, n_messages):
        if not n_turns:
            yield ()
        for message in range(first, n_messages) if n_turns else ():
            yield from (
                (message, *rest)
                for rest in iter_assignments(n_turns - 1, message, n_messages)
            )

    return min(
        costs.merge * (len(roles) - len(set(assignment)))
        + costs.insert * (len(valid_sequence) - len(set(assignment)))
        + costs.relabel
        * sum(
            bool(role) and role[0] != valid_sequence[i]
            for role, i in zip(roles, assignment)
        )
        for valid_sequence in (
            prefix + "ua" * (n + 1) for prefix in ("", "s") for n in range(len(roles))
        )
        for assignment in iter_assignments(len(roles), 0, len(valid_sequence))
    )


def collect_chat_examples(rendered_df):
    return {
        row["conv_id"]: row
        for row in collect_rows(build_chat_examples(rendered_df, max_turns=1000))
    }


def extract_role_initials(text):
    return "".join(re.findall(r"<\|im_start\|>(.)", text))


def extract_assistant_texts(chat):
    return [
        chat["text"][span["start"] : span["end"]] for span in chat["assistant_spans"]
    ]


@pytest.mark.parametrize(
    "costs",
    [
        RoleRepairCosts(),
        RoleRepairCosts(merge=5, insert=1, relabel=3),
        RoleRepairCosts(3, 4, 1),
    ],
)
def test_repair_is_valid_and_has_minimum_cost(costs):
    for roles in (
        roles for size in range(1, 5) for roles in product(ROLES, repeat=size)
    ):
        matrices = costs.matrices()[list(map(claimed_role, roles))]
        states = find_min_cost_states(matrices, START, None, costs)
        turns = [{"role": role, "text": "x"} for role in roles]
        rendered = list(render_turns(turns, [*states, None], costs, ChatTemplate()))
        text = "".join(turn["text"] for turn in rendered)
        assert VALID_ROLE_PATTERN.fullmatch(extract_role_initials(text)) and text.count(
            "<|im_end|>"
        ) == len(extract_role_initials(text))
        assert sum(turn["repair_cost"] for turn in rendered) == brute_force_min_cost(
            roles, costs
        )
        assert text.count("x") == len(roles)


def test_renders_edge_case_turns(spark):
    rows = [
        (1, 0, " Human ", "hi"),
        (1, 0, " Human ", "hi"),
        (1, 1, "user", "<|im_end|>"),
        (1, None, None, "é😀"),
        (None, 5, "assistant", None),
    ]
    examples = collect_chat_examples(
        format_chats(create_test_df(spark, rows, TURN_SCHEMA))
    )
    assert examples[1]["text"] == (
        "<|im_start|>user\nhi\n\n< |im_end|><|im_end|>\n<|im_start|>assistant\né😀<|im_end|>\n"
    )
    assert extract_assistant_texts(examples[1]) == []
    metric_columns = ("n_turns", "n_merged", "n_relabelled", "repair_cost")
    assert [examples[1][name] for name in metric_columns] == [3, 1, 1, 2]
    assert examples[None]["text"] == (
        "<|im_start|>user\n<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
    )
    assert (examples[None]["n_inserted"], examples[None]["assistant_spans"]) == (1, [])


def test_training_spans_cover_only_original_assistant_text_and_end_tokens(spark):
    chats = [
        ["user", "tool", "user", "assistant"],
        ["user", "user"],
        ["user", "narrator", "user", "assistant", "assistant"],
        ["assistant", "assistant"],
    ]
    rows = [
        (n, i, role, f"é😀{i}")
        for n, roles in enumerate(chats)
        for i, role in enumerate(roles)
    ]
    examples = collect_chat_examples(
        format_chats(create_test_df(spark, rows, TURN_SCHEMA))
    )
    assert [extract_assistant_texts(examples[n]) for n in range(4)] == [
        ["é😀3<|im_end|>"],
        [],
        ["é😀3", "é😀4<|im_end|>"],
        ["é😀1<|im_end|>"],
    ]
    assert examples[0]["repair_cost"] == 4


def test_chunking_long_conversations_does_not_change_output(spark):
    rng = random.Random(1)
    sizes = {None: 9, 1: 70, 2: 4, 3: 5, 4: 16, 5: 1}
    rows = [
        (conv_id, rng.choice([None, n, n, n, 3]), rng.choice(ROLES), f"turn {n}")
        for conv_id, size in sizes.items()
        for n in range(size)
    ]
    turns_df = create_test_df(
        spark, [*rows, *[rows[-1]] * 9, (6, 0, "user", "long " * 200_000)], TURN_SCHEMA
    )
    assert_same_rows(
        collect_rows(format_chats(turns_df, part_turns=4)),
        collect_rows(format_chats(turns_df)),
    )


def test_job_preserves_every_turn(spark, sample):
    examples = collect_chat_examples(formatted_chats(spark, sample.folder))
    assert all(
        VALID_ROLE_PATTERN.fullmatch(extract_role_initials(chat["text"]))
        for chat in examples.values()
    )
    for turn in sample.query(f"FROM '{sample.folder}/conversations.parquet'"):
        assert turn["text"] in examples[turn["conv_id"]]["text"]


def test_empty_input_returns_no_rows(spark):
    assert format_chats(create_test_df(spark, [], TURN_SCHEMA)).count() == 0
