"""Queries that evaluate existing models against ground-truth labels."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.model.diagnostics import loss_by_tree_count, metrics_by_segment
from riskloom.operators.calibration import fit_calibration, compute_reliability_curve
from riskloom.operators.curves import estimate_pr_auc, judge_scores, sweep_thresholds
from riskloom.operators.history import join_scores_with_labels
from riskloom.operators.labels import labelled
from riskloom.plans.dataset import Dataset

_PER_MODEL = ("model_tag",)


def _load_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    return join_scores_with_labels(
        dataset.history(), dataset.table("train_transaction")
    )


def pr_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the precision-recall curve (PR AUC) for each previous model."""
    return judge_scores(_load_labelled_scores(spark, data_dir), _PER_MODEL).select(
        *_PER_MODEL, "cases", "frauds", "pr_auc"
    )


def pr_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each previous model's PR AUC from about a thousand score bins."""
    return estimate_pr_auc(_load_labelled_scores(spark, data_dir), _PER_MODEL)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix at each alert threshold for each previous model."""
    return sweep_thresholds(_load_labelled_scores(spark, data_dir), _PER_MODEL)


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a calibration curve that maps scores to fraud probabilities for each previous model."""
    return fit_calibration(_load_labelled_scores(spark, data_dir), _PER_MODEL)


def score_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each previous model's scores with the observed fraud rate, before and after calibration."""
    return compute_reliability_curve(_load_labelled_scores(spark, data_dir), _PER_MODEL)


def evaluate_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the production model overall, by product and by device type."""
    dataset = Dataset(spark, data_dir)
    return metrics_by_segment(
        dataset.model(), labelled(dataset.joined("train")), ["productcd", "devicetype"]
    )


def staged_model_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the production model's loss after each tree, to check whether later trees still reduce it."""
    dataset = Dataset(spark, data_dir)
    return loss_by_tree_count(dataset.model(), labelled(dataset.joined("train")))
