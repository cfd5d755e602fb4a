"""Row-level quality: classify rows by the first rule they fail, then split or recombine them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.rules import TRANSACTION_RULES, first_failure, is_bad

REASON_COLUMN = "error_reason"


def classify(df: DataFrame, rules=TRANSACTION_RULES, reason_column: str = REASON_COLUMN) -> DataFrame:
    """Add the reason of the first failed rule (NULL when the row passes every rule).

    The reason column must not already exist: overwriting an input column would silently lose data.
    """
    if reason_column in df.columns:
        raise ValueError(f"Input already has a column named {reason_column!r}; choose another reason column")
    return df.withColumn(reason_column, first_failure(rules))


def rule_hits(df: DataFrame, rule, reason_column: str = REASON_COLUMN) -> DataFrame:
    """Rows that fail one rule, tagged with that rule's reason."""
    return df.filter(rule.column()).withColumn(reason_column, F.lit(rule.reason))


def valid_rows(classified: DataFrame, reason_column: str = REASON_COLUMN) -> DataFrame:
    """Rows with no reason, without the reason column."""
    return classified.filter(F.col(reason_column).isNull()).drop(reason_column)


def invalid_rows(classified: DataFrame, reason_column: str = REASON_COLUMN) -> DataFrame:
    """Rows with a reason, keeping it."""
    return classified.filter(F.col(reason_column).isNotNull())


def good_rows(df: DataFrame, rules=TRANSACTION_RULES) -> DataFrame:
    """Rows passing every rule, computed without materialising a reason column."""
    return df.filter(~is_bad(rules))


def union_rejects(*sides: DataFrame) -> DataFrame:
    """Bag union of reject sets matched by column name; columns a side lacks are NULL."""
    out = sides[0]
    for other in sides[1:]:
        out = out.unionByName(other, allowMissingColumns=True)
    return out
