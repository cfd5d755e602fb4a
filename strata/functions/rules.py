"""Row rules of the transactions feed as Spark column expressions.

A rule is a (reason, predicate) pair.  Rules are checked in order and a row gets the reason of the first
predicate that is true; a predicate that evaluates to NULL (for example ``NULL < 0``) is not a failure.
All of it compiles to one ``CASE WHEN`` inside whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

NEGATIVE_AMOUNT = "Negative amount"
MISSING_TXN_ID = "Missing txn_id"
MALFORMED_RECORD = "Malformed record"


@dataclass(frozen=True)
class Rule:
    reason: str
    predicate: str  # Spark SQL boolean expression; true means the row fails

    def column(self) -> Column:
        return F.expr(self.predicate)


def negative(column: str, reason: str | None = None) -> Rule:
    """Fails rows whose value is below zero.  NaN, NULL, 0 and -0.0 are not below zero."""
    return Rule(reason or f"Negative {column}", f"`{column}` < 0")


def missing(column: str, reason: str | None = None) -> Rule:
    """Fails rows whose value is NULL."""
    return Rule(reason or f"Missing {column}", f"`{column}` IS NULL")


# The transactions feed's rules, in the order they are checked.
TRANSACTION_RULES = (negative("amount", NEGATIVE_AMOUNT), missing("txn_id", MISSING_TXN_ID))


def first_failure(rules=TRANSACTION_RULES) -> Column:
    """The reason of the first rule a row fails, else NULL."""
    expr = None
    for rule in rules:
        expr = F.when(rule.column(), F.lit(rule.reason)) if expr is None else expr.when(rule.column(), F.lit(rule.reason))
    return expr if expr is not None else F.lit(None).cast("string")


def is_bad(rules=TRANSACTION_RULES) -> Column:
    """True when any rule fails (NULL predicates count as passing)."""
    cond = F.lit(False)
    for rule in rules:
        cond = cond | F.coalesce(rule.column(), F.lit(False))
    return cond


def positive(column: str = "amount") -> Column:
    """Silver's publication filter: strictly above zero.  NaN counts as above zero, NULL does not."""
    return F.col(column) > 0


def status_of(good: Column, bad: Column) -> Column:
    """Step status from its counts: FAILED without accepted rows, PARTIAL with rejects, else SUCCESS."""
    return (F.when(good == 0, F.lit("FAILED"))
            .when(bad > 0, F.lit("PARTIAL"))
            .otherwise(F.lit("SUCCESS")))
