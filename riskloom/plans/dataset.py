"""Access to the tables in a data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riskloom.model.encoder import Encoder
from riskloom.model.fraud_model import FraudModel
from riskloom.operators.joins import attach_identity
from riskloom.runtime import map_concurrently, make_unique_path, spread
from riskloom.schema import FEED_SCHEMAS
from riskloom.sources.csv_files import unpack_feed
from riskloom.sources.tables import read_table, table_path
from riskloom.sources.topics import FolderTopic

PERIODS = ("train", "test")
TRAINING_INPUTS = ("train_transaction", "train_identity")
RAW_INPUTS = (*TRAINING_INPUTS, "test_transaction", "test_identity")


@dataclass(frozen=True)
class Dataset:
    """A directory of Parquet tables. The ``train`` period has labels; ``test`` holds the new payments."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return table_path(self.folder, name)

    def training_paths(self) -> list[str]:
        """Return the paths of the training transaction and identity tables."""
        return [self.path(name) for name in TRAINING_INPUTS]

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def inputs(self, period: str) -> tuple[DataFrame, DataFrame]:
        """Read the transaction and identity tables for a period."""
        return self.table(f"{period}_transaction"), self.table(f"{period}_identity")

    def joined(self, period: str) -> DataFrame:
        """Join a period's transactions to their identity attributes, without pruning or imputation."""
        transactions, identities = self.inputs(period)
        return attach_identity(spread(transactions), identities)

    def csv_lines(self) -> DataFrame:
        """Read the archive of raw CSV files, one row per line."""
        return self.table("csv_lines")

    def csv_feeds(self) -> dict[str, str]:
        """Unpack the CSV archive into the shared directory and return the path of each feed's files."""
        archive = self.csv_lines()
        output_dir = make_unique_path(self.spark, "delivery")
        return map_concurrently(
            self.spark,
            lambda feed: unpack_feed(archive, feed, output_dir),
            FEED_SCHEMAS,
        )

    def messages(self) -> DataFrame:
        """Read the archived messages of the payment topic."""
        return self.table("payment_messages")

    def topic(self, min_batches: int = 1) -> FolderTopic:
        """Return a topic that replays the message archive from the start in at least ``min_batches`` micro-batches."""
        return FolderTopic.from_archive(
            self.spark, self.path("payment_messages"), min_batches
        )

    def history(self) -> DataFrame:
        """Read the predictions stored by previous models."""
        return self.table("score_history")

    def encoder(self) -> Encoder:
        """Load the production model's feature encoder."""
        return Encoder.load(self.spark, self.folder)

    def model(self) -> FraudModel:
        """Load the production model."""
        return FraudModel.load(self.spark, self.folder)
