"""Exact probabilities as built-in Spark expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def binomial_tail(successes: str, trials: str, probability: float) -> Column:
    """Compute the binomial upper tail: the probability of at least `successes` in `trials` trials.

    Requires `successes` above the mean and `probability` in (0, 1). Terms are computed by recurrence, and
    those beyond ten standard deviations are dropped because they are negligible in double precision.
    """
    first_term = (
        f"exp({_log_factorial(trials)} - {_log_factorial(successes)} - {_log_factorial(f'({trials} - {successes})')}"
        f" + {successes} * ln({probability}D) + ({trials} - {successes}) * ln(1 - {probability}D))"
    )
    success_counts = f"sequence(least({trials}, {successes} + bigint(5 * sqrt({trials})) + 40), {successes}, -1)"
    term_ratio = (
        f"({trials} - k) / (k + 1) * try_divide({probability}D, 1 - {probability}D)"
    )
    return expr(
        f"{first_term} * aggregate({success_counts}, 0D, (later, k) -> 1 + {term_ratio} * later)"
    )


def _log_factorial(n: str) -> str:
    stirling = f"({n} + 0.5D) * ln({n}) - {n} + ln(2 * pi()) / 2 + pow({n}, -1) / 12 - pow({n}, -3) / 360"
    return f"if({n} <= 20, ln(factorial(int({n}))), {stirling})"
