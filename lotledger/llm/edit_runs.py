"""Minimum-cost edits that make a sequence of turns valid, computed over run-length encoded input.

Each turn is encoded as a *symbol*: the initial of its role, in upper case if its text is truncated,
or ``-`` if it must be deleted. Each symbol has a min-plus state transition matrix. A run of n equal
symbols is processed by binary exponentiation with cached powers of that matrix, and only the
optimal path is expanded into edits: D(elete), I(nsert), K(eep) and R(erole), i.e. change the role.

Costs are integers. The fractional part of a matrix entry encodes the lexicographic rank of its edit
string among the paths from the same state. None of those strings is a prefix of another, so ties
resolve to the lexicographically smallest repair regardless of where a conversation is split.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise

from lotledger.llm.stretches import Matrix

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
# A valid conversation is empty, or has an optional system turn followed by user/assistant pairs.
FINAL_STATES = (START, AFTER_ASSISTANT)
UNUSABLE, OTHER_ROLE = "-", "o"
_RANK_STEP = 1 / len(STATES)


def expected_role(state: int) -> str:
    """Return the role required for an inserted or relabelled turn in this state."""
    return "assistant" if state == AFTER_USER else "user"


def advance_state(state: int, role_initial: str) -> int | None:
    """Return the state after a turn with this role initial, or None if the turn is not allowed."""
    if role_initial == "s":
        return AFTER_SYSTEM if state == START else None
    if role_initial == expected_role(state)[0]:
        return AFTER_ASSISTANT if state == AFTER_USER else AFTER_USER
    return None


def _iter_insertions(state: int) -> Iterator[tuple[str, int]]:
    """Yield (edits, next state) for inserting 0 to 2 empty turns. More would reach no new state."""
    for count in range(3):
        yield "I" * count, state
        state = advance_state(state, expected_role(state)[0])


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit and the penalty for retaining truncated text. A keep edit is free."""

    delete: int = 3
    insert: int = 2
    rerole: int = 2
    truncated: int = 1

    def of(self, edits: str, symbols: str) -> int:
        """Return the total cost of applying ``edits`` to the turns in ``symbols``."""
        cost_by_edit = {"D": self.delete, "I": self.insert, "K": 0, "R": self.rerole}
        turn_edits = zip(edits.replace("I", ""), symbols)
        n_truncated = sum(
            symbol.isupper() for edit, symbol in turn_edits if edit != "D"
        )
        return sum(map(cost_by_edit.get, edits)) + self.truncated * n_truncated


def _rank_paths(paths: Sequence[tuple | None]) -> list[float]:
    """Build a matrix row from the path to each state, given as (cost, *tie-break keys)."""
    sorted_keys = sorted(path[1:] for path in paths if path)
    return [
        path[0] + sorted_keys.index(path[1:]) * _RANK_STEP if path else math.inf
        for path in paths
    ]


def _find_best_path(left: Matrix, right: Matrix, start: int, end: int) -> tuple | None:
    """Return the best path through two segments as (cost, left rank, right rank, middle state)."""
    candidates = ((left[start][state], right[state][end], state) for state in STATES)
    paths = (
        (a // 1 + b // 1, a % 1, b % 1, state)
        for a, b, state in candidates
        if a + b < math.inf
    )
    return min(paths, default=None)


def _min_plus_product(left: Matrix, right: Matrix) -> Matrix:
    return [
        _rank_paths([_find_best_path(left, right, start, end) for end in STATES])
        for start in STATES
    ]


def product(matrices: Sequence[Matrix]) -> Matrix:
    """Return the min-plus product of the transition matrices of consecutive segments."""
    return reduce(_min_plus_product, matrices)


class RunRepairer:
    """Computes repairs with a per-task cache of matrix powers, which is small with nine symbols."""

    def __init__(self, costs: EditCosts):
        self.costs = costs
        self._powers: dict[tuple[str, int], Matrix] = {}
        self._unrolled: dict[tuple[str, int, int, int], str] = {}

    def _single(self, symbol: str, start: int, end: int) -> tuple[int, str] | None:
        """Return the best (cost, edits) for a single turn, including any insertions before it."""
        candidates = []
        for insertions, state in _iter_insertions(start):
            transitions = {"D": state}
            if symbol != UNUSABLE:
                transitions |= {
                    "K": advance_state(state, symbol.lower()),
                    "R": advance_state(state, expected_role(state)[0]),
                }
            candidates += [
                insertions + edit
                for edit, next_state in transitions.items()
                if next_state == end
            ]
        return min(
            ((self.costs.of(edits, symbol), edits) for edits in candidates),
            default=None,
        )

    def _power(self, symbol: str, exponent: int) -> Matrix:
        """Return the transition matrix for a run of ``2 ** exponent`` equal symbols."""
        if (symbol, exponent) not in self._powers:
            if exponent:
                matrix = product([self._power(symbol, exponent - 1)] * 2)
            else:
                matrix = [
                    _rank_paths([self._single(symbol, s, t) for t in STATES])
                    for s in STATES
                ]
            self._powers[symbol, exponent] = matrix
        return self._powers[symbol, exponent]

    def _unroll(self, symbol: str, exponent: int, start: int, end: int) -> str:
        if (key := (symbol, exponent, start, end)) not in self._unrolled:
            if exponent:
                half = self._power(symbol, exponent - 1)
                state_pairs = pairwise(
                    [start, _find_best_path(half, half, start, end)[-1], end]
                )
                edits = "".join(
                    self._unroll(symbol, exponent - 1, *pair) for pair in state_pairs
                )
            else:
                _, edits = self._single(symbol, start, end)
            self._unrolled[key] = edits
        return self._unrolled[key]

    @staticmethod
    def _factors(symbols: str) -> list[tuple[str, int]]:
        """Split each run of equal symbols into power-of-two lengths, as (symbol, exponent)."""
        runs = ((symbol, len(list(run))) for symbol, run in groupby(symbols))
        return [
            (symbol, bit)
            for symbol, n in runs
            for bit in range(n.bit_length())
            if n >> bit & 1
        ]

    @staticmethod
    def _closing(state: int) -> str:
        return next(
            insertions
            for insertions, next_state in _iter_insertions(state)
            if next_state in FINAL_STATES
        )

    def matrix(self, symbols: str) -> Matrix:
        """Return the transition matrix for a segment of turns."""
        return product([self._power(*factor) for factor in self._factors(symbols)])

    def states(
        self, matrices: Sequence[Matrix], start: int, end: int | None
    ) -> list[int]:
        """Return the optimal state at each matrix boundary. ``end=None`` ends the conversation."""
        if end is None:
            cost_to_go = [
                self.costs.insert * len(self._closing(state)) for state in STATES
            ]
        else:
            cost_to_go = [0 if state == end else math.inf for state in STATES]
        choices = []
        for matrix in reversed(matrices):
            best = [
                min((row[state] + cost_to_go[state], state) for state in STATES)
                for row in matrix
            ]
            cost_to_go = [cost // 1 if cost < math.inf else cost for cost, _ in best]
            choices.append(best)
        states = [start]
        for best in reversed(choices):
            states.append(best[states[-1]][1])
        return states

    def edits(self, symbols: str, start: int = START, end: int | None = None) -> str:
        """Return the minimum-cost edits for a segment, breaking ties lexicographically."""
        factors = self._factors(symbols)
        states = self.states([self._power(*factor) for factor in factors], start, end)
        factor_edits = (
            self._unroll(*factor, *pair)
            for factor, pair in zip(factors, pairwise(states))
        )
        return "".join(factor_edits) + (
            self._closing(states[-1]) if end is None else ""
        )
