"""Deterministic sampling and train/test splits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import when

from riskloom.functions.hashing import key_to_uniform
from riskloom.schema import KEY

TRAIN_FRACTION = 0.8
SPLIT_SALT = "42"
SAMPLE_SALT = "sample"


def in_sample(
    fraction: float, salt: str = SAMPLE_SALT, key: str | None = KEY
) -> Column:
    """Return whether a row is sampled. Rows with the same key stay together, and larger samples include smaller ones."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError(
            f"A share of the rows must lie between 0 and 1, not {fraction}."
        )
    return key_to_uniform(salt, key) < fraction


def in_training(
    train_fraction: float = TRAIN_FRACTION,
    salt: str = SPLIT_SALT,
    key: str | None = KEY,
) -> Column:
    """Return whether a row is in the training set. Duplicates of a payment cannot leak into the test set."""
    return in_sample(train_fraction, salt, key)


def sample(
    df: DataFrame, fraction: float, salt: str = SAMPLE_SALT, key: str | None = KEY
) -> DataFrame:
    """Return a sample without replacement."""
    return df.filter(in_sample(fraction, salt, key))


def with_split(
    df: DataFrame,
    train_fraction: float = TRAIN_FRACTION,
    salt: str = SPLIT_SALT,
    key: str | None = KEY,
) -> DataFrame:
    """Add a ``split`` column that assigns each row to ``train`` or ``test``, without stratification."""
    return df.withColumn(
        "split", when(in_training(train_fraction, salt, key), "train").otherwise("test")
    )
