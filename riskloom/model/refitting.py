"""Refit a model's leaf values on newer labels while keeping its splits fixed."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp

from riskloom.functions.scores import label_sign
from riskloom.model.fraud_model import FraudModel
from riskloom.model.trees import Ensemble, compute_margin
from riskloom.operators.labels import class_weight, count_classes
from riskloom.runtime import checkpoint_dataframe


def refit_leaves(model: FraudModel, df: DataFrame) -> tuple[FraudModel, dict[str, int]]:
    """Rerun boosting with fixed splits on labelled rows, and return the new model and each leaf's row count.

    The first tree fits the label's sign and each later tree fits the current pseudo-residuals. A leaf
    takes the class-weighted mean of that target, or keeps its value if no row reaches it. Rows are
    assigned to leaves once; each tree then costs one aggregation over the leaf indices.
    """
    trees = model.trees
    leaf_assignments = checkpoint_dataframe(
        model.tree_inputs(df, "label").select(
            "label", trees.reached_leaves().alias("leaves")
        )
    )
    class_counts = count_classes(leaf_assignments)
    weight = class_weight(
        class_counts.fraud_weight if class_counts.has_both_classes else 1.0
    )
    sign = label_sign(col("label"))

    leaves = list(trees.leaves)
    row_counts = {leaf.node_path: 0 for leaf in leaves}
    for tree_index in range(len(trees.roots)):
        margin = compute_margin(F.slice("leaves", 1, tree_index), leaves)
        target = 4.0 * sign / (1.0 + exp(2.0 * sign * margin)) if tree_index else sign
        leaf_stats = leaf_assignments.groupBy(col("leaves")[tree_index]).agg(
            count("*"), F.sum(weight * target) / F.sum(weight)
        )
        for leaf_index, row_count, value in leaf_stats.collect():
            leaves[leaf_index] = leaves[leaf_index]._replace(node_value=value)
            row_counts[leaves[leaf_index].node_path] = row_count

    splits = [node for node in trees.nodes if not node.is_leaf]
    return replace(model, trees=Ensemble(splits + leaves)), row_counts
