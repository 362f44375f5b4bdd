"""Queries for monitoring alerts and drift."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.model.encoder import FEATURES_TABLE
from riskloom.model.serving_skew import compare_with_sources
from riskloom.operators.columnwise import union_all
from riskloom.operators.drift import (
    compare_categorical_features,
    compare_numeric_features,
    compare_score_distributions,
    find_unseen_categories,
)
from riskloom.operators.events import extract_events
from riskloom.operators.history import (
    aggregate_daily_alerts,
    aggregate_card_risk,
    get_top_daily_alerts,
)
from riskloom.operators.velocity import compute_card_velocity
from riskloom.plans.dataset import PERIODS, Dataset
from riskloom.runtime import spread
from riskloom.schema import KEY, categorical_features


def daily_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volume, failure count and alert rate of stored predictions per day and model."""
    return aggregate_daily_alerts(Dataset(spark, data_dir).history())


def review_queue(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Return each day's top ``count`` alerts, ranked by fraud score for analyst review."""
    return get_top_daily_alerts(Dataset(spark, data_dir).history(), count)


def card_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stored predictions by card to show where alerts and flagged amounts are concentrated."""
    dataset = Dataset(spark, data_dir)
    payment_dfs = (
        dataset.table(f"{period}_transaction").select(KEY, "card1", "transactionamt")
        for period in PERIODS
    )
    return aggregate_card_risk(dataset.history(), union_all(payment_dfs))


def card_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute velocity features from the card activity before each payment to detect bursts and unusual amounts."""
    dataset = Dataset(spark, data_dir)
    cols = (KEY, "card1", "transactiondt", "transactionamt")
    return compute_card_velocity(
        union_all(
            dataset.table(f"{period}_transaction").select(*cols) for period in PERIODS
        )
    )


def audit_serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feature differences between each message and its source row, and whether they change the prediction."""
    dataset = Dataset(spark, data_dir)
    model = dataset.model()
    events_df = extract_events(
        spread(dataset.messages()), model.input_layout, model.spellings
    )
    return compare_with_sources(model, events_df, dataset.joined("test"))


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the saved model's score distribution between the training period and new payments."""
    dataset = Dataset(spark, data_dir)
    model = dataset.model()
    return compare_score_distributions(
        union_all(
            model.score(dataset.joined(period), f"'{period}' AS period")
            for period in PERIODS
        )
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare numeric features between the training period and new payments to detect stale imputation values."""
    dataset = Dataset(spark, data_dir)
    return compare_numeric_features(dataset.joined("train"), dataset.joined("test"))


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare categorical features between the training period and new payments to detect distribution shifts."""
    dataset = Dataset(spark, data_dir)
    return compare_categorical_features(dataset.joined("train"), dataset.joined("test"))


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories in new payments that are missing from the deployed model's vocabulary."""
    dataset = Dataset(spark, data_dir)
    vocab_df = dataset.table(FEATURES_TABLE).selectExpr(
        "column_name", "explode(categories) AS category"
    )
    return find_unseen_categories(
        dataset.joined("test").select(*categorical_features(dataset.encoder().layout)),
        vocab_df,
    )
