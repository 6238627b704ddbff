"""Rule flags to a sorted list of broken rules and a status.

A rule is ``(name, broken)`` where ``broken`` is a boolean Column; a NULL
``broken`` means the rule does not apply (a missing value is the business of
the ``required`` rule alone).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACCEPTED = "accepted"
REJECTED = "rejected"


def rule_list(rules: Sequence[tuple[str, Column]]) -> Column:
    """Sorted array of the names of the broken rules (empty when none)."""
    flagged = [F.when(cond, F.lit(name)) for name, cond in rules]
    return F.array_sort(F.array_compact(F.array(*flagged)))


def add_rules(rules_col: Column, more: Sequence[tuple[str, Column]]) -> Column:
    return F.array_sort(F.concat(rules_col, rule_list(more)))


def status_of(rules_col: Column) -> Column:
    return F.when(F.size(rules_col) == 0, F.lit(ACCEPTED)).otherwise(F.lit(REJECTED))


def with_status(df: DataFrame, rules_col: str = "rules") -> DataFrame:
    return df.withColumn("status", status_of(F.col(rules_col)))


def accepted(df: DataFrame) -> DataFrame:
    return df.where(F.col("status") == ACCEPTED)


def rejected(df: DataFrame) -> DataFrame:
    return df.where(F.col("status") == REJECTED)


def table_columns(validated: DataFrame, columns: Sequence[str]) -> list[Column]:
    """The columns of the raw table, enums in canonical form, to store accepted rows.

    Validation puts its own ``status`` over a raw column of that name.
    """
    return [F.col(f"{c}_canonical").alias(c) if f"{c}_canonical" in validated.columns
            else F.col(c) for c in columns]


def given_columns(validated: DataFrame, columns: Sequence[str]) -> list[Column]:
    """The columns of the raw table as they were delivered, to set rejected rows aside."""
    return [F.col(f"{c}_given").alias(c) if f"{c}_given" in validated.columns
            else F.col(c) for c in columns]


def any_null(*cols: str) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def outside(c: str, low: int, high: int) -> Column:
    return (F.col(c) < F.lit(low)) | (F.col(c) > F.lit(high))


def longer_than(limits: dict[str, int]) -> Column:
    cond = F.lit(False)
    for c, n in limits.items():
        cond = cond | F.coalesce(F.char_length(F.col(c)) > F.lit(n), F.lit(False))
    return cond
