"""Model training jobs and champion/challenger promotion."""

import logging
from dataclasses import dataclass, replace
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from riskloom.model.boosting import Boosting, read_mllib_trees
from riskloom.model.encoder import Encoder
from riskloom.model.experiments import pr_auc_of, scored_cases
from riskloom.model.fraud_model import FraudModel
from riskloom.model.registry import ModelRegistry
from riskloom.model.training import (
    HELD_OUT,
    Inputs,
    Source,
    fit_model,
    is_held_out,
    joined_inputs,
    key_spelling,
    modelling_rows,
    pruned_inputs,
)
from riskloom.operators.curves import judge_scores
from riskloom.operators.joins import attach_identity
from riskloom.operators.labels import (
    ClassCounts,
    MissingClassError,
    compute_class_balance,
    count_classes,
    labelled,
)
from riskloom.operators.sampling import in_training
from riskloom.operators.vectors import feature_sum
from riskloom.runtime import run_concurrently
from riskloom.schema import KEY
from riskloom.sources.files import Folder
from riskloom.sources.manifests import write_manifests

log = logging.getLogger(__name__)

_SPLIT_SQL = f"if({HELD_OUT}, 'test', 'train') AS split"


@dataclass(frozen=True)
class TrainingRun:
    """The model reloaded from storage, its held-out scores and the training report."""

    model: FraudModel
    held_out: DataFrame
    report: dict[str, Any]


class ModelComparison(NamedTuple):
    """Metrics for the challenger and the serving model on the same held-out set."""

    test_rows: int
    test_frauds: int
    saved_pr_auc: float | None
    new_pr_auc: float | None
    promoted: bool


def _write_manifests(df: DataFrame, version_path: str) -> None:
    write_manifests(
        df.sparkSession,
        dict(df.drop("label", HELD_OUT).dtypes),
        f"{version_path}/manifests",
    )


def fit_and_save(
    df: DataFrame, model_path: str, boosting: Boosting = Boosting()
) -> FraudModel:
    """Fit a model on the training split of the modelling data and save it with its schema manifests."""
    model = fit_model(df.filter(~is_held_out()), boosting).model
    with model.saving(df.sparkSession, model_path) as version_path:
        _write_manifests(df, version_path)
    return model


def train_on_rows(
    df: DataFrame, model_path: str, boosting: Boosting = Boosting()
) -> TrainingRun:
    """Fit a model on the training split, evaluate it on the held-out split and make it the active version.

    The held-out rows are scored with the reloaded model. The class balance and held-out PR AUC
    are saved alongside it in ``report.json``. If the run fails at any point, the previous version
    stays active, with its own manifests and report.
    """
    spark = df.sparkSession
    splits = sorted(compute_class_balance(df, expr(_SPLIT_SQL)).collect())
    class_counts = {
        split.split: ClassCounts(split.total_rows, split.frauds) for split in splits
    }
    fitted_model = fit_model(
        df.filter(~is_held_out()),
        boosting,
        class_counts.get("train", ClassCounts(0, 0)),
    ).model
    with fitted_model.saving(spark, model_path) as version_path:
        _write_manifests(df, version_path)
        model = FraudModel.load(spark, version_path)
        held_out_df = scored_cases(model, df.filter(is_held_out()))
        pr_auc = judge_scores(held_out_df, []).first().pr_auc
        report = {
            "class_balance": [split.asDict() for split in splits],
            "held_out_pr_auc": pr_auc,
        }
        Folder(spark, version_path).write_json("report.json", report)
    log.info("Saved the model to %s: %s", version_path, report)
    return TrainingRun(model, held_out_df, report)


def train_model(
    spark: SparkSession,
    transactions: Source,
    identities: Source,
    model_path: str,
    boosting: Boosting = Boosting(),
    inputs: Inputs = Inputs(),
) -> TrainingRun:
    """Run :func:`train_on_rows` on the two raw inputs, given as DataFrames or as Parquet or CSV paths.

    Malformed CSV records are written to ``rejects`` under ``model_path`` unless ``inputs.rejects`` is set.
    """
    inputs = replace(inputs, rejects=inputs.rejects or f"{model_path}/rejects")
    return train_on_rows(
        modelling_rows(spark, transactions, identities, inputs), model_path, boosting
    )


def train_and_score(
    df: DataFrame, model_path: str, boosting: Boosting = Boosting()
) -> DataFrame:
    """Run :func:`train_on_rows` and return each row's split, feature summary and score from the saved model.

    If the training split is missing a class, a warning is logged, no model is saved and the scores are null.
    """
    passthrough_cols = KEY, _SPLIT_SQL, "label"
    try:
        model = train_on_rows(df, model_path, boosting).model
        encoder, scored_df = model.encoder, model.score_with_features(
            df, *passthrough_cols
        )
    except MissingClassError as error:
        log.warning("No model was saved. %s", error)
        encoder = Encoder.fit(df.filter(~is_held_out()), boosting.max_categories)
        null_score = lit(None).cast("double")
        scored_df = encoder.encode(df, *passthrough_cols).withColumns(
            {"prediction": null_score, "p_fraud": null_score}
        )
    feature_stats = lit(len(encoder.features)).alias("feature_count"), feature_sum(
        encoder.layout
    )
    return scored_df.select(
        KEY, "split", "label", *feature_stats, "prediction", "p_fraud"
    )


def import_mllib_model(
    spark: SparkSession,
    mllib_path: str,
    transactions: Source,
    identities: Source,
    model_path: str,
    inputs: Inputs = Inputs(),
) -> FraudModel:
    """Build a ``FraudModel`` from an MLlib ``GBTClassificationModel`` saved without its preprocessing.

    The trees must have been trained on these inputs, pruned, joined, imputed and indexed over the
    full dataset, with numeric features before string features. The same imputation values,
    category indices and feature order are then recomputed.
    """
    df = attach_identity(*pruned_inputs(spark, transactions, identities, inputs))
    encoder = Encoder.fit(df)
    model = FraudModel(
        encoder,
        read_mllib_trees(spark, mllib_path, list(encoder.layout)),
        key=key_spelling(df),
    )
    model.save(spark, model_path)
    return model


def train_and_promote_if_better(
    spark: SparkSession,
    transactions: Source,
    identities: Source,
    registry: ModelRegistry,
    model_path: str,
    boosting: Boosting = Boosting(),
    inputs: Inputs = Inputs(),
) -> ModelComparison:
    """Train a challenger, save it to ``model_path`` and promote it only if it strictly improves held-out PR AUC."""
    serving_path = registry.in_service()
    if Folder(spark, serving_path).uri() == Folder(spark, model_path).uri():
        raise ValueError(
            f"{model_path} holds the model in service; the new one needs a folder of its own."
        )
    serving_model = FraudModel.load(spark, serving_path)

    def score_with_serving() -> DataFrame:
        # Use the unpruned join, since the serving model may need columns that pruning now drops.
        serving_inputs = replace(
            inputs, types=serving_model.encoder.layout, rejects=None
        )
        joined_df = joined_inputs(spark, transactions, identities, serving_inputs)
        return scored_cases(serving_model, labelled(joined_df).filter(~in_training()))

    def score_with_challenger() -> DataFrame:
        df = modelling_rows(spark, transactions, identities, inputs)
        return scored_cases(
            fit_and_save(df, model_path, boosting), df.filter(is_held_out())
        )

    serving_scores, challenger_scores = run_concurrently(
        spark, [score_with_serving, score_with_challenger]
    )
    pr_aucs = pr_auc_of({"saved": serving_scores, "new": challenger_scores})
    class_counts = count_classes(challenger_scores)
    promoted = class_counts.frauds > 0 and pr_aucs["new"] > pr_aucs["saved"]
    if promoted:
        registry.put_in_service(
            model_path,
            f"held-out area {pr_aucs['new']:.4f} against {pr_aucs['saved']:.4f}",
        )
    return ModelComparison(*class_counts, pr_aucs["saved"], pr_aucs["new"], promoted)
