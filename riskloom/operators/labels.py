"""Label filtering, class balance statistics and class weights."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit, struct, try_divide, when

from riskloom.schema import LABEL


class MissingClassError(ValueError):
    """Raised when both classes are required but the data has no frauds or no normal payments."""


def has_valid_label() -> Column:
    return col(LABEL).isin(0, 1)


def is_fraud() -> Column:
    return col("label") == 1.0


def labelled(df: DataFrame) -> DataFrame:
    """Filter to labelled payments and add a double ``label``. Unresolved cases are never treated as normal."""
    return df.filter(has_valid_label()).withColumn("label", col(LABEL).cast("double"))


def compute_class_balance(df: DataFrame, *group_cols: str | Column) -> DataFrame:
    """Compute class counts and percentages for each group of labelled rows."""
    total_count = count("*")
    fraud_count = count_if(is_fraud())
    return df.groupBy(*group_cols).agg(
        total_count.alias("total_rows"),
        fraud_count.alias("frauds"),
        (total_count - fraud_count).alias("normals"),
        (try_divide(fraud_count, total_count) * 100).alias("fraud_percent"),
        (try_divide(total_count - fraud_count, total_count) * 100).alias(
            "normal_percent"
        ),
        try_divide(total_count - fraud_count, fraud_count).alias("imbalance"),
    )


class ClassCounts(NamedTuple):
    """Total row count and fraud count of a labelled dataset."""

    rows: int
    frauds: int

    @property
    def has_both_classes(self) -> bool:
        return 0 < self.frauds < self.rows

    def require_both_classes(self) -> None:
        if not self.has_both_classes:
            raise MissingClassError(
                f"Training needs frauds and normal payments, but {self.frauds} of the {self.rows} rows are frauds."
            )

    @property
    def fraud_weight(self) -> float:
        """The weight per fraud row that gives both classes the same total weight."""
        if not self.frauds:
            raise MissingClassError(
                f"Cannot weight the classes: none of the {self.rows} training rows is a fraud."
            )
        return (self.rows - self.frauds) / self.frauds


def count_classes_by_subset(df: DataFrame, *conditions: Column) -> list[ClassCounts]:
    """Return class counts for the labelled rows matching each condition, in a single pass."""
    count_exprs = [
        struct(count_if(condition), count_if(condition & is_fraud()))
        for condition in conditions
    ]
    return (
        [ClassCounts(*counts) for counts in df.agg(*count_exprs).first()]
        if conditions
        else []
    )


def count_classes(df: DataFrame) -> ClassCounts:
    return count_classes_by_subset(df, lit(True))[0]


def class_weight(fraud_weight: float | None) -> Column:
    return when(is_fraud(), fraud_weight).otherwise(1.0).alias("class_weight")
