"""Exact binomial tail probabilities and confidence bounds as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    sequence,
    struct,
    when,
)

from titlemart.functions.base import alias_columns

BISECTION_STEPS = 30


def binomial_cdf(failures: Column, trials: Column, rate: Column) -> Column:
    """Return the probability of at most ``failures`` in ``trials``, for ``0 < rate < 1``.

    Terms are summed in log space because each one may underflow a double.
    """

    def add_log_term(acc: Column, k: Column) -> Column:
        log_term = acc["term"] + log((trials - k + 1) / k * rate / (1 - rate))
        log_diff = F.abs(acc["total"] - log_term)
        log_total = greatest(acc["total"], log_term) + log1p(exp(-log_diff))
        return struct(*alias_columns(term=log_term, total=log_total))

    log_p0 = trials * log1p(-rate)
    counts = sequence(lit(1).cast("long"), failures.cast("long"))
    log_cdf = aggregate(
        counts, struct(*alias_columns(term=log_p0, total=log_p0)), add_log_term
    )["total"]
    return least(exp(when(failures > 0, log_cdf).otherwise(log_p0)), lit(1.0))


def clopper_pearson_upper_bound(
    failures: Column, trials: Column, alpha: Column
) -> Column:
    """Return the one-sided Clopper-Pearson upper bound on the rate at confidence ``1 - alpha``."""

    def bisect_step(bound: Column, step: Column) -> Column:
        midpoint = bound - F.pow(0.5, step)
        return when(
            binomial_cdf(failures, trials, midpoint) <= alpha, midpoint
        ).otherwise(bound)

    return aggregate(sequence(lit(1), lit(BISECTION_STEPS)), lit(1.0), bisect_step)
