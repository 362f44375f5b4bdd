"""Platt scaling: map a class-weighted model's scores to calibrated probabilities."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    first,
    greatest,
    least,
    lit,
    log,
    struct,
    try_divide,
    when,
)

from riskloom.functions.scores import score_bucket, softplus
from riskloom.operators.curves import score_points
from riskloom.operators.skew import clear_known_partitioning
from riskloom.runtime import broadcast_if_small, checkpoint_dataframe

_SCORE_LIMITS = (0.000001, 0.999999)
_NEGLIGIBLE_GAIN = 1e-14
_MAX_STEPS = 200
_BROADCAST_GROUPS = 100_000


def _log_odds(score: Column) -> Column:
    lower_bound, upper_bound = map(lit, _SCORE_LIMITS)
    clipped = least(greatest(score, lower_bound), upper_bound)
    return log(clipped / (1.0 - clipped))


def _initialize_estimates(points: DataFrame) -> DataFrame:
    """Start each group with a flat curve at its fraud rate, or nulls if the classes do not overlap (no MLE exists)."""
    fraud_x = when(col("point_frauds") > 0, col("x"))
    non_fraud_x = when(col("point_frauds") < col("point_cases"), col("x"))
    classes_overlap = (F.max(fraud_x) > F.min(non_fraud_x)) & (
        F.max(non_fraud_x) > F.min(fraud_x)
    )
    case_count = F.sum("point_cases")
    fraud_count = F.sum("point_frauds")
    return points.groupBy("group").agg(
        case_count.alias("cases"),
        fraud_count.alias("frauds"),
        (F.sum(col("x") * col("point_cases")) / case_count).alias("centre"),
        when(classes_overlap, 0.0).alias("slope"),
        when(
            classes_overlap, log(try_divide(fraud_count, case_count - fraud_count))
        ).alias("level"),
        lit(0.0).alias("slope_step"),
        lit(0.0).alias("level_step"),
        lit(float("inf")).alias("best_loss"),
        coalesce(classes_overlap, lit(False)).alias("moving"),
    )


def _newton_step(points: DataFrame, estimates: DataFrame) -> DataFrame:
    """Take a Newton step for all groups in one pass. If the previous step raised the loss, halve it instead.

    An estimate is the line ``slope * (x - centre) + level``; centring keeps the equations well
    conditioned. The sums ``r*`` are the gradient of the log-likelihood and ``c*`` its negative Hessian.
    """
    x = col("x") - col("centre")
    case_count = col("point_cases")
    fraud_count = col("point_frauds")
    z = col("slope") * x + col("level")
    p = 1.0 / (1.0 + exp(-z))
    residual = fraud_count - case_count * p
    curvature = case_count * p * (1.0 - p)
    sum_terms = {
        "loss": case_count * softplus(z) - fraud_count * z,
        "r": residual,
        "rx": residual * x,
        "c": curvature,
        "cx": curvature * x,
        "cxx": curvature * x * x,
    }
    state_columns = [
        first(name).alias(name) for name in estimates.columns if name != "group"
    ]
    group_stats = clear_known_partitioning(
        points.join(estimates, "group"), "group"
    ).groupBy("group")
    group_stats = group_stats.agg(
        *state_columns, *[F.sum(term).alias(name) for name, term in sum_terms.items()]
    )

    loss, r, rx, c, cx, cxx = map(col, sum_terms)
    determinant = c * cxx - cx * cx
    newton_steps = {
        "slope": try_divide(c * rx - cx * r, determinant),
        "level": try_divide(cxx * r - cx * rx, determinant),
    }
    accepted = (loss <= col("best_loss") * (1 + 1e-10)) & (determinant > 0)
    # Test convergence on the predicted loss reduction, which does not depend on the scale of the scores.
    converged = accepted & (
        rx * newton_steps["slope"] + r * newton_steps["level"] < _NEGLIGIBLE_GAIN
    )
    updates = {
        "best_loss": when(accepted, loss).otherwise(col("best_loss")),
        "moving": col("moving") & ~converged,
    }
    for name, step in newton_steps.items():
        half_step = col(f"{name}_step") / 2
        updates[name] = col(name) + when(accepted, step).otherwise(-half_step)
        updates[f"{name}_step"] = when(accepted, step).otherwise(half_step)
    return group_stats.withColumns(updates).select(estimates.columns)


def fit_calibration(scored: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Fit the maximum-likelihood ``slope`` and ``intercept`` of the label on the score's log-odds, per group.

    Both are null where no unique finite maximum exists. All groups are fitted together by Newton's
    method, with one aggregation over the distinct scores per iteration.
    """
    distinct_scores = score_points(scored, group_columns).select(
        struct(*group_columns), _log_odds(col("p_fraud")), "cases", "frauds"
    )
    points = checkpoint_dataframe(
        distinct_scores.toDF("group", "x", "point_cases", "point_frauds")
    )
    estimates = broadcast_if_small(_initialize_estimates(points), _BROADCAST_GROUPS)
    for _ in range(_MAX_STEPS):
        estimates = broadcast_if_small(
            _newton_step(points, estimates), _BROADCAST_GROUPS
        )
        if estimates.filter("moving").isEmpty():
            intercept = col("level") - col("slope") * col("centre")
            return estimates.select(
                "group.*", "cases", "frauds", "slope", intercept.alias("intercept")
            )
    raise ArithmeticError(f"The calibration did not settle within {_MAX_STEPS} steps.")


def compute_reliability_curve(
    scored: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Compare the observed ``fraud_rate`` with mean raw and calibrated scores, per group and 0.1-wide score bucket."""
    scored = checkpoint_dataframe(scored)
    coefficients = fit_calibration(scored, group_columns).select(
        struct(*group_columns).alias("group"), "slope", "intercept"
    )
    with_coefficients = scored.withColumn("group", struct(*group_columns)).join(
        broadcast_if_small(coefficients, _BROADCAST_GROUPS), "group"
    )
    score = col("p_fraud")
    calibrated = 1.0 / (
        1.0 + exp(-(col("slope") * _log_odds(score) + col("intercept")))
    )
    return with_coefficients.groupBy(
        *group_columns, score_bucket(score).alias("bucket")
    ).agg(
        count("*").alias("cases"),
        avg("label").alias("fraud_rate"),
        avg(score).alias("mean_score"),
        avg(calibrated).alias("mean_calibrated"),
    )
