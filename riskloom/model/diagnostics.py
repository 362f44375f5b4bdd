"""Model diagnostics: loss per boosting stage, metrics by segment and alert reason codes."""

from collections import defaultdict
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    count_if,
    create_map,
    explode_outer,
    expr,
    map_entries,
    map_filter,
    map_zip_with,
    posexplode,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from riskloom.functions.evaluation import evaluate_once
from riskloom.functions.missing import fill_string_sql
from riskloom.functions.scores import fraud_probability, is_alert, log_loss
from riskloom.functions.sql import collection_literal_sql, string_literal_sql
from riskloom.model.fraud_model import FraudModel
from riskloom.model.trees import Ensemble, Node, sum_tree_outputs, compute_margin
from riskloom.operators.curves import judge_scores
from riskloom.operators.labels import class_weight, is_fraud

_MIN_CONTRIBUTION = 0.000001


def loss_by_tree_count(
    model: FraudModel, df: DataFrame, fraud_weight: float = 1.0
) -> DataFrame:
    """Compute the weighted mean ``log_loss`` and alert counts on labelled rows for the first 1, 2, ... ``trees``."""
    outputs = model.tree_inputs(df, "label").select(
        "label", model.trees.outputs().alias("outputs")
    )
    cumulative_margin = sum_tree_outputs(F.slice("outputs", 1, col("stage") + 1)).alias(
        "margin"
    )
    staged = outputs.select("*", posexplode_outer("outputs").alias("stage", "output"))
    all_stages = df.sparkSession.range(len(model.trees.roots), numPartitions=1).toDF(
        "stage"
    )

    margin = col("margin")
    weight = when(margin.isNotNull(), class_weight(fraud_weight))
    return (
        staged.select("label", "stage", cumulative_margin)
        .unionByName(all_stages, allowMissingColumns=True)
        .groupBy((col("stage") + 1).cast("int").alias("trees"))
        .agg(
            count(margin).alias("row_count"),
            try_divide(
                F.sum(weight * log_loss(margin, col("label"))), F.sum(weight)
            ).alias("log_loss"),
            count_if(margin > 0).alias("flagged"),
            count_if((margin > 0) & is_fraud()).alias("true_positives"),
        )
    )


def metrics_by_segment(
    model: FraudModel, df: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Compute counts and PR AUC on labelled rows, overall and per value of each string column in ``dimensions``."""
    map_entries_sql = "".join(
        f", {string_literal_sql(name)}, {fill_string_sql(name)}" for name in dimensions
    )
    scored = model.score(df, "label", f"map('all', 'all'{map_entries_sql}) AS segments")
    segment_scores = scored.select(
        "label", "p_fraud", explode_outer("segments").alias("dimension", "segment")
    )
    return judge_scores(segment_scores, ["dimension", "segment"]).withColumnRenamed(
        "cases", "row_count"
    )


def _compute_feature_contributions(trees: Ensemble, leaf: Node) -> dict[str, float]:
    """Return each feature's contribution to the margin along the decision path to ``leaf``."""
    contributions: dict[str, float] = defaultdict(float)
    for parent, child in pairwise(trees.way_to(leaf)):
        contributions[parent.column_name] += parent.tree_weight * (
            child.node_value - parent.node_value
        )
    return contributions


def alert_reasons(
    model: FraudModel, df: DataFrame, passthrough: Sequence[str], max_reasons: int = 3
) -> DataFrame:
    """Return the features that raised each flagged row's margin most, as ``reason_no`` 1 to ``max_reasons``.

    A leaf determines its decision path, so contributions are looked up by leaf and summed within
    the row. No shuffle is needed.
    """
    trees = model.trees
    leaf_contributions = expr(
        collection_literal_sql(
            [_compute_feature_contributions(trees, leaf) for leaf in trees.leaves],
            "array<map<string, double>>",
        )
    )

    leaf_assignments = model.tree_inputs(df, *passthrough).select(
        *passthrough, trees.reached_leaves().alias("leaves")
    )
    leaf_assignments = leaf_assignments.withColumn(
        "leaves", evaluate_once(col("leaves"))
    )
    alerts = leaf_assignments.filter(
        is_alert(fraud_probability(compute_margin(col("leaves"), trees.leaves)))
    )

    contributions = aggregate(
        "leaves",
        create_map().cast("map<string, double>"),
        lambda acc, leaf_index: map_zip_with(
            acc,
            leaf_contributions[leaf_index],
            lambda _, total, contribution: zeroifnull(total) + zeroifnull(contribution),
        ),
    )
    positive_contributions = map_entries(
        map_filter(
            contributions, lambda _, contribution: contribution > _MIN_CONTRIBUTION
        )
    )
    sorted_reasons = sort_array(
        transform(
            positive_contributions,
            lambda entry: struct((-entry.value).alias("negated"), entry.key),
        )
    )
    return alerts.select(
        *passthrough,
        posexplode(F.slice(sorted_reasons, 1, max_reasons)).alias("place", "reason"),
    ).select(
        *passthrough,
        (col("place") + 1).alias("reason_no"),
        col("reason.key").alias("column_name"),
        (-col("reason.negated")).alias("contribution"),
    )
