"""The binomial distribution and log-odds, as expressions that stay inside the JVM."""

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    exp,
    factorial,
    floor,
    greatest,
    lit,
    log,
    log1p,
    sequence,
    sqrt,
    struct,
    when,
)

# Less than 1e-17 of the probability lies further from the mean than this many standard
# deviations plus this many counts.
_TAIL_DEVIATIONS = 9
_TAIL_COUNTS = 30
# Counts are visited in runs of this length, so memory does not grow with the number of trials.
_RUN_LENGTH = 65_536
# The relative probability of the least count. It is tiny so that the others cannot overflow.
_INITIAL_MASS = 1e-280
# A cumulative probability this close below a level is taken to have reached it.
_LEVEL_TOLERANCE = 1e-14


def inverse_logit(log_odds: Column) -> Column:
    """The probability with the given log-odds."""
    return 1 / (1 + exp(-log_odds))


def shift_odds(share: Column, odds_ratio: float) -> Column:
    """The share whose odds are `odds_ratio` times those of `share`; null outside 0 to 1."""
    return when(
        share.between(0, 1), share * odds_ratio / (1 - share + share * odds_ratio)
    )


def log_factorial(n: Column) -> Column:
    """ln(n!), from the exact factorial while it fits 64 bits and Stirling's series beyond."""
    x = n.cast("double")
    square = x * x
    series = (1 / 12 - (1 / 360 - (1 / 1260 - 1 / 1680 / square) / square) / square) / x
    stirling = (x + 0.5) * log(x) - x + math.log(2 * math.pi) / 2 + series
    return when(n <= 20, log(factorial(n.cast("int")))).otherwise(stirling)


def log_choose(trials: Column, successes: Column) -> Column:
    """The logarithm of the binomial coefficient."""
    failures = trials - successes
    mixed = log_factorial(trials) - log_factorial(successes) - log_factorial(failures)
    return when((successes > 0) & (failures > 0), mixed).otherwise(0.0)


def saturated_log_likelihood(trials: Column, successes: Column) -> Column:
    """The log-likelihood at the observed share itself, without the binomial coefficient."""
    failures = trials - successes
    mixed = successes * log(successes / trials) + failures * log1p(-successes / trials)
    return when((successes > 0) & (failures > 0), mixed).otherwise(0.0)


def binomial_quantiles(
    trials: Column, chance: Column, levels: Mapping[str, float]
) -> Column:
    """A struct with, for each named level, the least count whose cumulative probability reaches it.

    The quantiles are exact, not a normal approximation. Relative probabilities follow from the
    ratio of neighbouring terms; one sweep over the counts near the mean adds them up, and a second
    finds where each level is passed. The work grows with the square root of the mean.
    """
    mean = trials * chance
    reach = _TAIL_DEVIATIONS * sqrt(mean * (1 - chance)) + _TAIL_COUNTS
    least = greatest(floor(mean - reach), lit(0))
    most = F.least(ceil(mean + reach), trials)

    def sweep(whole: Column, marks: Mapping[str, float], finish: Callable) -> Column:
        def visit(state: Column, count: Column) -> Column:
            total = state["total"] + state["mass"]
            passed = {
                name: when(
                    total < state["whole"] * (level - _LEVEL_TOLERANCE), count + 1
                )
                for name, level in marks.items()
            }
            return _named_struct(
                odds=state["odds"],
                whole=state["whole"],
                mass=state["mass"] * state["odds"] * (trials - count) / (count + 1),
                total=total,
                **{
                    name: coalesce(bound, state[name]) for name, bound in passed.items()
                },
            )

        def visit_run(state: Column, start: Column) -> Column:
            counts = sequence(start, F.least(start + _RUN_LENGTH - 1, most))
            return aggregate(counts, state, visit)

        initial = _named_struct(
            odds=chance / (1 - chance),
            whole=whole,
            mass=lit(_INITIAL_MASS),
            total=lit(0.0),
            **dict.fromkeys(marks, least),
        )
        return aggregate(
            sequence(least, most, lit(_RUN_LENGTH)), initial, visit_run, finish
        )

    whole = sweep(lit(0.0), {}, lambda state: state["total"])
    swept = sweep(
        whole,
        levels,
        lambda state: _named_struct(**{name: state[name] for name in levels}),
    )
    certain = _named_struct(**dict.fromkeys(levels, mean.cast("bigint")))
    quantiles = when((chance > 0) & (chance < 1), swept).when(
        chance.isin(0, 1), certain
    )
    return when(trials >= 0, quantiles)


def _named_struct(**fields: Column) -> Column:
    return struct(*[value.alias(name) for name, value in fields.items()])
