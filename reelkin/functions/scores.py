"""Helpers for weight smoothing and score comparison."""

from pyspark.sql import Column
from pyspark.sql.functions import col, floor, log

# Floating-point sums depend on summation order, which Spark does not guarantee. Rankings therefore
# compare values at this many decimal places and break ties by the smaller id.
DECIMALS = 6


def quantize_score(score_col: str, decimals: int = DECIMALS) -> Column:
    """Round a score to ranking precision and return it as an integer scaled by ``10**decimals``."""
    return floor(col(score_col) * 10.0**decimals + 0.5)


def threshold_lower_bound(threshold: float) -> float:
    """Return the smallest value that rounds to `threshold` at ranking precision."""
    return threshold - 0.5 * 10.0**-DECIMALS


def smoothed_idf(n_users: Column, doc_freq: Column) -> Column:
    """Return the smoothed inverse document frequency, which is exactly 0 for a bucket shared by all users."""
    return log((n_users + 1) / (doc_freq + 1))
