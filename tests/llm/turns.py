"""Conversation test helpers and a search-based reference audit. All turns are synthetic."""

import hashlib
import heapq
import re
from collections import defaultdict
from itertools import pairwise

import pyarrow as pa

TURN_SCHEMA = pa.schema(
    dict(conv_id=pa.int64(), turn=pa.int64(), role=pa.string(), text=pa.string())
)
VALID_ROLE_PATTERN = re.compile("(s?(ua)+)?")
VALID_ROLE_PREFIX_PATTERN = re.compile("s?(ua)*u?")


def find_min_cost_repair(turns, edit_costs=(3, 2, 2, 1)):
    """Return (cost, edits, repaired turns) for (role, text, fault) rows using uniform-cost search."""
    delete_cost, insert_cost, relabel_cost, truncation_cost = edit_costs
    queue, visited = [(0, "", 0, ())], set()
    while True:
        cost, edits, position, repaired = heapq.heappop(queue)
        role_initials = "".join(role[:1] or "?" for role, _ in repaired)
        if (
            not VALID_ROLE_PREFIX_PATTERN.fullmatch(role_initials)
            or (position, role_initials[-1:]) in visited
        ):
            continue
        if position == len(turns) and VALID_ROLE_PATTERN.fullmatch(role_initials):
            return cost, edits, repaired
        visited.add((position, role_initials[-1:]))
        transitions = [
            (insert_cost, "I", 0, [(role, "")]) for role in ("user", "assistant")
        ]
        for original_role, text, fault in turns[position : position + 1]:
            transitions.append((delete_cost, "D", 1, []))
            if fault in (None, "truncated"):
                penalty = truncation_cost * bool(fault)
                transitions.append((penalty, "K", 1, [(original_role, text)]))
                transitions += [
                    (relabel_cost + penalty, "R", 1, [(r, text)])
                    for r in ("user", "assistant")
                ]
        for step_cost, edit, n_consumed, new_turns in transitions:
            heapq.heappush(
                queue,
                (
                    cost + step_cost,
                    edits + edit,
                    position + n_consumed,
                    (*repaired, *new_turns),
                ),
            )


def detect_fault(role, text, previous_turns):
    non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
    if not non_whitespace:
        return "blank"
    if (role, text) in previous_turns:
        return "duplicate"
    return None if non_whitespace[-1] in ".!?" else "truncated"


def compute_audit_rows(rows):
    """Yield one audit row per conversation from (conv_id, turn, role, text) rows."""
    conversations = defaultdict(list)
    for conv_id, turn, *fields in rows:
        filled_fields = (" " if field is None else field for field in fields)
        conversations[conv_id].append((turn is not None, turn or 0, *filled_fields))
    for conv_id, turns in conversations.items():
        messages = [turn[2:] for turn in sorted(turns)]
        faults = [detect_fault(*turn, messages[:i]) for i, turn in enumerate(messages)]
        turn_numbers = {turn[1] for turn in turns if turn[0]}
        cost, edits, repaired = find_min_cost_repair(
            [(*turn, fault) for turn, fault in zip(messages, faults)]
        )
        yield (
            conv_id,
            (
                max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
                if turn_numbers
                else 0
            ),
            *map(faults.count, ("blank", "duplicate", "truncated")),
            sum(
                a[0][:1] + b[0][:1] not in ("su", "ua", "au")
                for a, b in pairwise(messages)
            ),
            cost,
            edits,
            hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest(),
        )
