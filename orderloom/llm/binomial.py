"""Exact binomial probabilities and confidence bounds, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_remove,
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

_BOUND_BITS = 40


def binomial_cdf(successes: Column, trials: Column, rate: Column) -> Column:
    """Return the probability of at most ``successes`` in ``trials``, for a ``rate`` in (0, 1).

    Terms are summed in log space (log-sum-exp) to avoid underflow with millions of trials.
    """

    def make_accumulator(log_term: Column, log_total: Column) -> Column:
        return struct(log_term.alias("term"), log_total.alias("total"))

    def add_term(acc: Column, k: Column) -> Column:
        log_term = acc["term"] + log((trials - k + 1) / k * rate / (1 - rate))
        larger = greatest(log_term, acc["total"])
        smaller = least(log_term, acc["total"])
        return make_accumulator(log_term, larger + log1p(exp(smaller - larger)))

    log_prob_zero = trials * log1p(-rate)
    k_values = array_remove(sequence(lit(0), successes), 0)
    return aggregate(
        k_values,
        make_accumulator(log_prob_zero, log_prob_zero),
        add_term,
        lambda acc: exp(acc["total"]),
    )


def clopper_pearson_upper_bound(
    successes: Column, trials: Column, alpha: float
) -> Column:
    """Return the one-sided Clopper-Pearson upper bound on a rate, at significance ``alpha``."""
    steps = lit([0.5**bit for bit in range(1, _BOUND_BITS + 1)])

    def tighten_bound(bound: Column, step: Column) -> Column:
        is_upper_bound = binomial_cdf(successes, trials, bound - step) <= alpha
        return when(is_upper_bound, bound - step).otherwise(bound)

    return aggregate(steps, lit(1.0), tighten_bound)
