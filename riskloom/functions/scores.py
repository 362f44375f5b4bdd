"""Expressions that convert model margins to probabilities, alerts and losses."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, floor, get, greatest, least, lit, log1p, when

ALERT_THRESHOLD = 0.5
SCORE_BUCKETS = 10


def fraud_probability(margin: Column) -> Column:
    return 1.0 / (1.0 + exp(-2.0 * margin))


def is_alert(p_fraud: Column) -> Column:
    return p_fraud > ALERT_THRESHOLD


def prediction(p_fraud: Column) -> Column:
    """Return 1 if the score exceeds the alert threshold, 0 if it does not, and null if it is null."""
    return is_alert(p_fraud).cast("double")


def score_bucket(p_fraud: Column) -> Column:
    """Assign a score to one of ten equal-width buckets, numbered 0 to 9."""
    return least(floor(p_fraud * SCORE_BUCKETS), lit(SCORE_BUCKETS - 1)).cast("int")


def label_sign(label: Column) -> Column:
    """Return 1 for fraud and -1 for a normal payment."""
    return 2.0 * label - 1.0


def softplus(value: Column) -> Column:
    """Compute ``ln(1 + exp(value))`` in a numerically stable form that avoids overflow."""
    return greatest(value, lit(0.0)) + log1p(exp(-F.abs(value)))


def log_loss(margin: Column, label: Column) -> Column:
    return softplus(-2.0 * label_sign(label) * margin)


def extract_fraud_score(probability_col: str = "probability") -> Column:
    """Return the fraud probability from a stored ``[p_normal, p_fraud]`` array, or null if scoring failed."""
    p_fraud = get(probability_col, 1)
    return when(p_fraud.between(0.0, 1.0), p_fraud)
