"""Convert a regular expression to a Boolean trigram query that every matching text satisfies.

The query may produce false positives but never false negatives. Trigrams are lowercase ASCII,
so one index serves both case-insensitive and case-sensitive patterns.
"""

import re
from collections.abc import Iterable
from itertools import product
from re import _constants as op
from re import _parser
from typing import NamedTuple

# Maximum size of the exact string set tracked for a subpattern.
_MAX_EXACT_STRINGS = 16
# Syntax that Python parses differently from Java, which runs the pattern: \v and nested classes.
_JAVA_ONLY_SYNTAX = re.compile(r"\\v|&&|\[(?:\\.|[^\]\\])*\[")


class Clause(NamedTuple):
    """An AND (if ``needs_all``) or OR of ``terms``, each a trigram or a nested clause."""

    needs_all: bool
    terms: tuple


Query = str | Clause
MATCH_ALL = Clause(True, ())


def _combine_queries(needs_all: bool, queries: Iterable[Query]) -> Query:
    terms = []
    for query in queries:
        if query == MATCH_ALL and not needs_all:
            return MATCH_ALL
        same_operator = isinstance(query, Clause) and query.needs_all == needs_all
        terms += query.terms if same_operator else [query]
    unique_terms = tuple(dict.fromkeys(terms))
    return (
        unique_terms[0] if len(unique_terms) == 1 else Clause(needs_all, unique_terms)
    )


def _build_substring_query(substrings: set[str]) -> Query:
    trigram_groups = (
        (text[i : i + 3] for i in range(len(text) - 2)) for text in sorted(substrings)
    )
    return _combine_queries(
        False, [_combine_queries(True, trigrams) for trigrams in trigram_groups]
    )


def _expand_char_class(members: list) -> set[str] | None:
    code_points = []
    for opcode, value in members:
        if opcode not in (op.LITERAL, op.RANGE):
            return None
        low, high = (value, value) if opcode == op.LITERAL else value
        if high > 0x7F:
            return None
        code_points += range(low, high + 1)
    return {chr(code_point).lower() for code_point in code_points}


def _analyse_item(opcode, value) -> tuple[set[str] | None, Query]:
    """Return a parsed regex item's exact string set (``None`` if unknown) and its trigram query."""
    if opcode in (op.LITERAL, op.IN):
        return (
            _expand_char_class(value if opcode == op.IN else [(opcode, value)]),
            MATCH_ALL,
        )
    if opcode in (op.AT, op.ASSERT, op.ASSERT_NOT):
        return {""}, MATCH_ALL
    if opcode == op.SUBPATTERN:
        return _analyse_sequence(value[-1])
    if opcode == op.BRANCH:
        exact, queries = zip(*map(_analyse_sequence, value[1]))
        return None if None in exact else set().union(*exact), _combine_queries(
            False, queries
        )
    if opcode in (op.MAX_REPEAT, op.MIN_REPEAT, op.POSSESSIVE_REPEAT):
        min_repeats, max_repeats, body = value
        if min_repeats:
            exact, query = _analyse_sequence(list(body) * min(min_repeats, 3))
            return exact if min_repeats == max_repeats <= 3 else None, query
        exact, _ = _analyse_sequence(body)
        return exact | {""} if exact and max_repeats == 1 else None, MATCH_ALL
    return None, MATCH_ALL


def _analyse_sequence(items: Iterable) -> tuple[set[str] | None, Query]:
    """Return a sequence's exact string set (``None`` if unknown) and its trigram query.

    The sequence is split into runs with small exact string sets, and the query requires every run.
    """
    run_strings, required_queries, is_exact = {""}, [], True
    for item in items:
        exact, query = _analyse_item(*item)
        if exact and len(run_strings) * len(exact) <= _MAX_EXACT_STRINGS:
            run_strings = {left + right for left, right in product(run_strings, exact)}
            continue
        required_queries += [_build_substring_query(run_strings), query]
        run_strings = exact if exact and len(exact) <= _MAX_EXACT_STRINGS else {""}
        is_exact = False
    return run_strings if is_exact else None, _combine_queries(
        True, [*required_queries, _build_substring_query(run_strings)]
    )


def build_trigram_query(pattern: str) -> Query:
    """Build the trigram query for ``pattern``, or ``MATCH_ALL`` if no required trigram is known."""
    if _JAVA_ONLY_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _analyse_sequence(_parser.parse(pattern))[1]
    except re.error:
        return MATCH_ALL


def trigrams_of(query: Query) -> set[str]:
    """Return all trigrams referenced by the query."""
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_of, query.terms))
    )
