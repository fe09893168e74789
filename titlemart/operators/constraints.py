"""Row-level validation rules and policies for handling violations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from enum import Enum
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    assert_true,
    coalesce,
    count,
    format_string,
    lit,
    spark_partition_id,
)

from titlemart.functions.base import labels_where

# Named conditions that a valid row satisfies. As in a SQL CHECK constraint, null passes.
Rules = Mapping[str, Column]


class Policy(str, Enum):
    """How to handle a row that violates a rule."""

    ERROR = "error"
    DROP = "drop"
    WARN = "warn"


def passes_rules(rules: Rules) -> Column:
    """Return whether a row satisfies all rules. The result is never null."""
    return reduce(
        and_,
        (coalesce(condition, lit(True)) for condition in rules.values()),
        lit(True),
    )


def violated_rules(rules: Rules) -> Column:
    """Return the names of the rules that a row violates."""
    return labels_where({name: ~condition for name, condition in rules.items()})


def enforce_rules(df: DataFrame, rules: Rules, policy: Policy | str) -> DataFrame:
    """Validate rows without an extra pass over the data.

    ``warn`` keeps all rows and adds a ``violations`` array. ``drop`` filters out invalid rows.
    ``error`` fails the running action on the first invalid row and reports the violated rules.
    """
    policy = Policy(policy)
    if policy is Policy.WARN:
        return df.withColumn("violations", violated_rules(rules))
    if policy is Policy.DROP or not rules:
        return df.where(passes_rules(rules))
    # Including the partition id also blocks predicate pushdown. The optimiser could otherwise push
    # the check below a join, where it would run on rows that the join removes.
    message = format_string(
        "A row of partition %d breaks: %s",
        spark_partition_id(),
        array_join(violated_rules(rules), ", "),
    )
    return df.where(assert_true(passes_rules(rules), message).isNull())


def find_invalid_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that the ``drop`` policy rejects, with their ``violations``."""
    return enforce_rules(df.where(~passes_rules(rules)), rules, Policy.WARN)


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their ``row_count``."""
    return df.groupBy(*key).agg(count("*").alias("row_count")).where("row_count > 1")
