"""An end-to-end model that scores raw rows and is saved to and loaded from a single folder."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col

from riskloom.functions.scores import fraud_probability, prediction
from riskloom.model.encoder import Encoder
from riskloom.model.trees import Ensemble
from riskloom.runtime import run_concurrently
from riskloom.schema import KEY, SchemaDict
from riskloom.sources.files import Folder, VersionLog
from riskloom.sources.manifests import build_event_schema

_METADATA_FILE = "model.json"


def get_active_version_path(spark: SparkSession, folder: str) -> str:
    """Return the subfolder with the latest version's tables, manifests and report, or ``folder`` if unversioned."""
    _, latest_version = VersionLog(spark, f"{folder}/versions").latest()
    return f"{folder}/{latest_version['tables']}" if latest_version else folder


@dataclass(frozen=True)
class FraudModel:
    """A feature encoder and tree ensemble, with their training ``settings``.

    ``key`` is the name of the key column in the training input, and therefore in messages.
    """

    encoder: Encoder
    trees: Ensemble
    settings: Mapping[str, Any] = field(default_factory=dict)
    key: str = KEY

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "FraudModel":
        """Load a folder's latest version, or its ``model_features`` and ``model_nodes`` tables if unversioned."""
        version = Folder(spark, get_active_version_path(spark, folder))
        encoder, trees = run_concurrently(
            spark,
            [
                partial(component.load, spark, version.path)
                for component in (Encoder, Ensemble)
            ],
        )
        metadata = (
            version.read_json(_METADATA_FILE) if version.has(_METADATA_FILE) else {}
        )
        return cls(
            encoder, trees, metadata.get("settings", {}), metadata.get("key", KEY)
        )

    @contextmanager
    def saving(self, spark: SparkSession, folder: str) -> Iterator[str]:
        """Stage the model in a new subfolder, yield its path for validation or extra files, then commit the version.

        A stream that starts before the commit, or after the save or the ``with`` block fails, loads
        the previous model intact.
        """
        version_name = f"tables-{uuid.uuid4().hex}"
        version = Folder(spark, f"{folder}/{version_name}")
        run_concurrently(
            spark,
            [
                partial(component.save, spark, version.path)
                for component in (self.encoder, self.trees)
            ],
        )
        metadata = {
            "key": self.key,
            "settings": self.settings,
            "input_schema": self.message_layout,
        }
        version.write_json(_METADATA_FILE, metadata)
        yield version.path
        VersionLog(spark, f"{folder}/versions").add({"tables": version_name})

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save trees, fill values, category codes, feature order, input schema and key name as the new active version."""
        with self.saving(spark, folder):
            pass

    @property
    def input_layout(self) -> SchemaDict:
        """The schema of the key and the raw features."""
        return build_event_schema(self.encoder.layout)

    @property
    def spellings(self) -> dict[str, str]:
        """The aliases that fields of :attr:`input_layout` may have in messages."""
        return {KEY: self.key}

    @property
    def message_layout(self) -> SchemaDict:
        return {self.key: "bigint"} | self.encoder.layout

    def trimmed(self) -> "FraudModel":
        """Return a copy without the features that no tree splits on. It gives the same scores from fewer columns."""
        return replace(self, encoder=self.encoder.only(self.trees.tested_features))

    def tree_inputs(self, df: DataFrame, *passthrough: str) -> DataFrame:
        """Select the ``passthrough`` SQL expressions and the encoded split features. No other column is read."""
        self.encoder.require_columns(df)
        return self.trimmed().encoder.encode(df, *passthrough)

    def _with_scores(self, encoded: DataFrame, *drop_columns: str) -> DataFrame:
        with_margin = encoded.withColumn("margin", self.trees.margin())
        p_fraud = fraud_probability(col("margin"))
        scores = {
            "p_fraud": p_fraud,
            "prediction": prediction(p_fraud),
            "probability": array(1.0 - p_fraud, p_fraud),
        }
        return with_margin.drop(*drop_columns).withColumns(scores)

    def score(self, df: DataFrame, *passthrough: str) -> DataFrame:
        """Select the ``passthrough`` SQL expressions, then ``margin``, ``p_fraud``, ``prediction`` and ``probability``.

        This is a projection, so it works on both batch and streaming DataFrames. To pass a raw
        feature through, give it an alias, as in ``"transactionamt AS amount"``.
        """
        return self._with_scores(
            self.tree_inputs(df, *passthrough), *self.trees.tested_features
        )

    def score_with_features(self, df: DataFrame, *passthrough: str) -> DataFrame:
        """Like :meth:`score`, but also return every encoded feature."""
        return self._with_scores(self.encoder.encode(df, *passthrough))
