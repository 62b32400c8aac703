"""Role-transition state machine, minimum-cost role repair, and chat template rendering.

A state is the role of the current message. Each turn is assigned to a message by one transition,
whose costs form a state-to-state matrix. A segment of turns has a cost matrix too, the min-plus
product of its turns' matrices, so the same dynamic program handles single turns and segments.

Costs are integers. The fractional part of a matrix entry ranks paths that end in the same state,
so ties are broken consistently regardless of where a conversation is split.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np

ROLES = (None, "system", "user", "assistant")
START, SYSTEM, USER, ASSISTANT = STATES = range(len(ROLES))
# An optional system message, then alternating user and assistant messages, ending with assistant.
ROLE_TRANSITIONS = {
    START: (SYSTEM, USER),
    SYSTEM: (USER,),
    USER: (ASSISTANT,),
    ASSISTANT: (USER,),
}
FINAL_STATE = ASSISTANT
# Role names used by common chat formats. Tool output is model input, so it maps to the user role.
ROLE_ALIASES = {
    **dict.fromkeys(("system", "developer"), SYSTEM),
    **dict.fromkeys(("user", "human", "tool", "function"), USER),
    **dict.fromkeys(("assistant", "bot", "model"), ASSISTANT),
}


def find_required_insertions(state: int, target: int) -> tuple[int, ...] | None:
    """Return the fewest roles to insert before ``target``, or ``None`` if it is unreachable."""
    paths = [(state,)]
    for path in paths:
        if target in ROLE_TRANSITIONS[path[-1]]:
            return path[1:]
        paths += [
            (*path, role) for role in ROLE_TRANSITIONS[path[-1]] if role not in path
        ]
    return None


def _closing(state: int) -> tuple[int, ...]:
    return (
        ()
        if state == FINAL_STATE
        else (*find_required_insertions(state, FINAL_STATE), FINAL_STATE)
    )


def claimed_role(name: str | None) -> int:
    """Map a role name to its state, or to ``START`` if it is null or unknown."""
    return ROLE_ALIASES.get((name or "").strip().lower(), START)


@dataclass(frozen=True)
class RoleRepairCosts:
    """Costs of merging a turn into the current message, inserting an empty one, and relabelling.

    Assigning a role to a turn whose role is null or unknown costs nothing.
    """

    merge: int = 2
    insert: int = 3
    relabel: int = 4

    def merges(self, state: int, target: int) -> bool:
        """Return whether the ``state`` to ``target`` transition merges into the current message."""
        insertions = find_required_insertions(state, target)
        merge_is_cheapest = insertions is None or self.merge <= self.insert * len(
            insertions
        )
        return state == target != START and merge_is_cheapest

    def move(self, claimed: int, state: int, target: int) -> float:
        """Return the cost of assigning the role ``target`` to a turn in ``state``."""
        relabel_cost = self.relabel * (claimed not in (START, target))
        if self.merges(state, target):
            return relabel_cost + self.merge
        insertions = find_required_insertions(state, target)
        return (
            np.inf
            if insertions is None
            else relabel_cost + self.insert * len(insertions)
        )

    def matrices(self) -> np.ndarray:
        """Return a turn's transition cost matrix for each possible claimed role."""
        transition_costs = [
            [[self.move(c, s, t) for t in STATES] for s in STATES] for c in STATES
        ]
        return np.array(transition_costs) + np.array(STATES)[:, None] / len(STATES)

    def closing(self) -> np.ndarray:
        """Return the cost of ending a conversation in each state."""
        return np.array([self.insert * len(_closing(state)) for state in STATES], float)


def _min_plus_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    left_ranks, left_costs = np.modf(left)
    path_costs = (left_costs + left_ranks / len(STATES))[:, :, None] + right
    ranks, costs = np.modf(path_costs.min(axis=1))
    return costs + ranks.argsort(axis=0).argsort(axis=0) / len(STATES)


def product(matrices: np.ndarray) -> np.ndarray:
    """Return a segment's cost matrix as the min-plus product of its parts' matrices."""
    return reduce(_min_plus_product, matrices)


def find_min_cost_states(
    matrices: np.ndarray,
    start_state: int,
    end_state: int | None,
    costs: RoleRepairCosts,
) -> list[int]:
    """Return the states before and after each matrix on the minimum-cost path.

    An ``end_state`` of ``None`` ends the conversation. Ties go to the path with the earlier role
    in ``ROLES``, comparing from the end.
    """
    best_costs = np.where(np.arange(len(ROLES)) == start_state, 0, np.inf)
    backpointers = []
    for matrix in matrices:
        path_costs = best_costs[:, None] + matrix
        backpointers.append(path_costs.argmin(axis=0))
        best_costs = np.floor(path_costs.min(axis=0))
    states = [
        int((best_costs + costs.closing()).argmin()) if end_state is None else end_state
    ]
    for predecessors in reversed(backpointers):
        states.append(int(predecessors[states[-1]]))
    return states[::-1]


@dataclass(frozen=True)
class ChatTemplate:
    """Message delimiters and the separator between merged turns. Defaults to ChatML.

    ``escapes`` are applied to each turn's text so that it cannot forge a message boundary.
    """

    opening: str = "<|im_start|>{role}\n"
    end_mark: str = "<|im_end|>"
    after_end: str = "\n"
    joint: str = "\n\n"
    escapes: tuple[tuple[str, str], ...] = (("<|im_", "< |im_"),)

    def empty_messages(self, roles: Sequence[int]) -> str:
        """Render an empty message for each of the given roles."""
        headers = (self.opening.format(role=ROLES[role]) for role in roles)
        return "".join(header + self.end_mark + self.after_end for header in headers)


def render_turns(
    turns: Sequence[dict],
    states: Sequence[int | None],
    costs: RoleRepairCosts,
    template: ChatTemplate,
) -> Iterator[dict]:
    """Render each turn of a segment and report its repair counts and cost.

    ``states`` holds the state before the segment, the state of each turn, and the state of the
    next turn, which is ``None`` at the end of the conversation.
    """
    for turn, prev_role, role, next_role in zip(turns, states, states[1:], states[2:]):
        is_merged = costs.merges(prev_role, role)
        claimed = claimed_role(turn["role"])
        leading_roles = () if is_merged else find_required_insertions(prev_role, role)
        trailing_roles = _closing(role) if next_role is None else ()
        ends_message = next_role is None or not costs.merges(role, next_role)
        content = turn["text"] or ""
        for marker, replacement in template.escapes:
            content = content.replace(marker, replacement)
        opening = (
            template.joint if is_merged else template.opening.format(role=ROLES[role])
        )
        prefix = template.empty_messages(leading_roles) + opening
        text = prefix + content + template.end_mark * ends_message
        is_target = claimed == role == ASSISTANT and bool(content)
        yield {
            "role": ROLES[role],
            "text": text
            + template.after_end * ends_message
            + template.empty_messages(trailing_roles),
            "assistant_spans": [{"start": len(prefix), "end": len(text)}] * is_target,
            "n_merged": int(is_merged),
            "n_relabelled": int(claimed != role),
            "n_inserted": len(leading_roles) + len(trailing_roles),
            "repair_cost": costs.move(claimed, prev_role, role)
            + costs.insert * len(trailing_roles),
        }
