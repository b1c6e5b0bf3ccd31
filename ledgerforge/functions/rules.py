"""Validation rules as data.

A rule is a name, a column expression that is true when the rule fails, and
the code or message reported for a failure.  Flags, ordered reason arrays and
joined messages are all generated from one list of rules, so the order of
codes is declared once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A named check: ``failed`` is a boolean column, true when the check fails."""

    name: str
    failed: Column
    message: str


def reasons_array(rules: Sequence[Rule]) -> Column:
    """The messages of all failed rules, in rule order; an empty array when none failed."""
    return F.array_compact(F.array(*[F.when(rule.failed, F.lit(rule.message)) for rule in rules]))


def joined_messages(rules: Sequence[Rule], separator: str = "; ") -> Column:
    """Failed messages joined in rule order; NULL when none failed."""
    joined = F.concat_ws(separator, *[F.when(rule.failed, F.lit(rule.message)) for rule in rules])
    return F.nullif(joined, F.lit(""))


def all_valid(flags: Sequence[Column]) -> Column:
    """AND of validity flags."""
    result = flags[0]
    for flag in flags[1:]:
        result = result & flag
    return result


def differs(a: Column, b: Column) -> Column:
    """True when two values differ, treating two NULLs as equal."""
    return ~a.eqNullSafe(b)


def differs_null_as_empty(a: Column, b: Column) -> Column:
    """True when two strings differ, treating NULL and '' as the same value."""
    return ~F.coalesce(a, F.lit("")).eqNullSafe(F.coalesce(b, F.lit("")))


def any_differs(left: str, right: str, columns: Sequence[str], null_as_empty: Sequence[str] = ()) -> Column:
    """OR over columns of ``left.c`` vs ``right.c`` differences (aliases of two joined frames)."""
    terms = []
    for column in columns:
        a, b = F.col(f"{left}.{column}"), F.col(f"{right}.{column}")
        terms.append(differs_null_as_empty(a, b) if column in null_as_empty else differs(a, b))
    result = terms[0]
    for term in terms[1:]:
        result = result | term
    return result


def lookup(mapping: dict[str, str], key: Column) -> Column:
    """Map a key through a small literal dictionary; unknown keys give NULL."""
    pairs = []
    for k, v in mapping.items():
        pairs.extend([F.lit(k), F.lit(v)])
    return F.try_element_at(F.create_map(*pairs), key)
