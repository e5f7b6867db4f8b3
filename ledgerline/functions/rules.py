"""Caller rules: payee corrections and category patterns, compiled to Columns.

Rules are configuration, kept in a small ``match_rules`` table with columns
``rule_id, rule_kind, rule_order, pattern, replacement``. Patterns are
case-insensitive SQL LIKE patterns over the whole value (``%`` any run, ``_`` one
character, every other character literal). They are read once on the driver and
compiled into ordinary Column expressions, so matching runs inside whole-stage
code generation on the executors with no Python in the data path.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAYEE_CORRECTION = "payee_correction"
RECURRING_FEE = "recurring_fee"
SUBSCRIPTION = "subscription"
UTILITY = "utility"
FREQUENCY = "frequency"


def like_literal(pattern: str) -> str:
    """Make backslashes literal: Spark's LIKE treats a backslash as an escape."""
    return pattern.replace("\\", "\\\\")


def ilike(value: Column, pattern: str) -> Column:
    """Case-insensitive LIKE over the whole value; NULL values match nothing."""
    return value.ilike(like_literal(pattern))


def contains_ci(value: Column, text: str) -> Column:
    """Case-insensitive substring test where % and _ in ``text`` are wildcards."""
    return ilike(value, f"%{text}%")


def matches_any(value: Column, patterns: list[str]) -> Column:
    """True when any pattern matches; false (not NULL) for NULL values or no patterns."""
    if not patterns:
        return F.lit(False)
    hit = reduce(lambda a, b: a | b, [ilike(value, p) for p in patterns])
    return F.coalesce(hit, F.lit(False))


def first_replacement(value: Column, rules: list[tuple[str, str]]) -> Column:
    """The replacement of the first matching (pattern, replacement), else the value.

    One flat ``CASE WHEN .. WHEN ..`` whose branches are tried in rule order.
    """
    if not rules:
        return value
    (pattern, replacement), rest = rules[0], rules[1:]
    out = F.when(ilike(value, pattern), F.lit(replacement))
    for pattern, replacement in rest:
        out = out.when(ilike(value, pattern), F.lit(replacement))
    return out.otherwise(value)


@dataclass(frozen=True)
class Rules:
    """Ordered payee corrections and the pattern lists of the category tags."""

    payee_corrections: list[tuple[str, str]] = field(default_factory=list)
    recurring_fee: list[str] = field(default_factory=list)
    subscription: list[str] = field(default_factory=list)
    utility: list[str] = field(default_factory=list)
    frequency: list[str] = field(default_factory=list)

    @classmethod
    def from_table(cls, rules: DataFrame) -> "Rules":
        """Read a match_rules table (configuration, not data) into ordered lists."""
        rows = rules.select("rule_kind", "rule_order", "rule_id", "pattern",
                            "replacement").collect()
        rows.sort(key=lambda r: (r["rule_kind"] or "", r["rule_order"], r["rule_id"]))
        kinds: dict[str, list] = {}
        for r in rows:
            if r["pattern"] is None:
                continue
            kinds.setdefault(r["rule_kind"], []).append(r)
        # A correction without a replacement cannot rewrite a name: it is skipped.
        return cls(
            payee_corrections=[(r["pattern"], r["replacement"])
                               for r in kinds.get(PAYEE_CORRECTION, [])
                               if r["replacement"] is not None],
            recurring_fee=[r["pattern"] for r in kinds.get(RECURRING_FEE, [])],
            subscription=[r["pattern"] for r in kinds.get(SUBSCRIPTION, [])],
            utility=[r["pattern"] for r in kinds.get(UTILITY, [])],
            frequency=[r["pattern"] for r in kinds.get(FREQUENCY, [])],
        )
