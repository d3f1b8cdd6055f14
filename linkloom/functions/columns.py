"""General helpers for building column expressions."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column) -> Column:
    """Evaluate ``value`` once per row, however often it is referenced downstream.

    Catalyst's predicate pushdown inlines a projected expression into every filter condition. A
    generator blocks that inlining, which helps with parsers and other expensive expressions. As
    with any generator, select the result as a top-level column.
    """
    return F.explode(F.array(value))


def bind_once(value: Column, expression: Callable[[Column], Column]) -> Column:
    """Return ``expression(value)``, evaluating ``value`` once even if used inside a lambda."""
    return F.transform(F.array(value), expression)[0]


def total(values: Iterable[Column]) -> Column:
    """Return the row-wise sum of the given columns."""
    return reduce(operator.add, values)


def unit_hash(value: Column | str, seed: int) -> Column:
    """Hash ``value`` to a pseudo-random number in [0, 1], deterministic across task retries."""
    return F.xxhash64(value, F.lit(seed)) / 2.0**64 + 0.5


def round_to_significant_digits(value: Column | str, digits: int = 9) -> Column:
    """Round to ``digits`` significant digits so floating-point summation order can't break ties."""
    return F.format_string(f"%.{digits - 1}e", value).cast("double")


def join_with_tabs(names: Column | str) -> Column:
    """Join an array of names with tabs. This is reversible, as link targets contain no tabs."""
    return F.array_join(names, "\t")
