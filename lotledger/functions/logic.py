"""Helpers for combining conditions and avoiding repeated expression evaluation."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, explode, lit, when


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(operator.or_, conditions)


def first_matching_rule(
    rules: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the name of the first rule whose condition is true, or ``default``."""
    matches = [when(condition, name) for name, condition in rules.items()]
    return coalesce(*matches, lit(default).cast("string"))


def evaluate_once(expression: Column) -> Column:
    """Wrap an expression so downstream filters reuse its result instead of recomputing it.

    Catalyst inlines a projected expression into every filter that references it. Generators
    block this, so exploding a one-element array ensures an expensive expression runs only once.
    """
    return explode(array(expression))
