"""A model's fitted preprocessing: fill values, category codes and feature order."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from riskloom.functions.evaluation import without_whole_stage_codegen_sql
from riskloom.functions.missing import fill_numeric_sql, fill_string_sql
from riskloom.functions.sql import array_sql, count_true_sql, quote
from riskloom.operators.categories import (
    MAX_CATEGORIES,
    category_code_sql,
    collect_vocabularies,
    count_categories,
)
from riskloom.operators.imputation import collect_fill_values, compute_mean_fill_values
from riskloom.operators.vectors import build_slot_metadata
from riskloom.runtime import run_concurrently
from riskloom.schema import (
    SchemaDict,
    get_feature_schema,
    normalize_column_case,
    categorical_features,
)
from riskloom.sources.manifests import MAX_COLUMNS
from riskloom.sources.tables import (
    collect_at_most,
    read_table,
    create_small_dataframe,
    write_table,
)

FEATURES_TABLE = "model_features"
_FEATURES_SCHEMA = "column_name string, slot int, data_type string, fill_value double, categories array<string>"


@dataclass(frozen=True)
class Feature:
    """An input column and the parameters used to encode it as a double."""

    name: str
    data_type: str
    fill_value: float = 0.0
    categories: tuple[str, ...] = ()

    @property
    def is_text(self) -> bool:
        return self.data_type == "string"

    def encoded_sql(self) -> str:
        """Build SQL to impute a number or map a string to its category code (``len(categories)`` if unseen)."""
        if self.is_text:
            return category_code_sql(fill_string_sql(self.name), self.categories)
        return fill_numeric_sql(self.name, self.fill_value)


@dataclass(frozen=True)
class Encoder:
    """Encodes features in slot order, independently of other rows and of the input column order."""

    features: tuple[Feature, ...]

    @classmethod
    def fit(cls, df: DataFrame, max_categories: int = MAX_CATEGORIES) -> "Encoder":
        """Fit fill values and category codes on ``df``. Raises, naming the feature, if one exceeds ``max_categories``."""
        schema = get_feature_schema(dict(df.dtypes))
        counts = count_categories(df, null_as_unknown=True)
        fill_values, vocabularies = run_concurrently(
            df.sparkSession,
            [
                lambda: collect_fill_values(compute_mean_fill_values(df)),
                lambda: collect_vocabularies(
                    counts, list(categorical_features(schema)), max_categories
                ),
            ],
        )
        return cls(
            tuple(
                Feature(
                    name,
                    data_type,
                    fill_values.get(name, 0.0),
                    tuple(vocabularies.get(name, ())),
                )
                for name, data_type in schema.items()
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Encoder":
        rows = collect_at_most(
            read_table(spark, folder, FEATURES_TABLE, _FEATURES_SCHEMA),
            MAX_COLUMNS,
            "features",
        )
        sorted_rows = sorted(rows, key=lambda row: row.slot)
        return cls(
            tuple(
                Feature(name, data_type, fill_value, tuple(categories))
                for name, _, data_type, fill_value, categories in sorted_rows
            )
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        rows = [
            (
                feature.name,
                slot,
                feature.data_type,
                feature.fill_value,
                feature.categories,
            )
            for slot, feature in enumerate(self.features)
        ]
        write_table(
            create_small_dataframe(spark, rows, _FEATURES_SCHEMA).coalesce(1),
            folder,
            FEATURES_TABLE,
        )

    @property
    def layout(self) -> SchemaDict:
        """The schema of the raw columns that the encoder reads."""
        return {feature.name: feature.data_type for feature in self.features}

    def only(self, names: Collection[str]) -> "Encoder":
        return Encoder(
            tuple(feature for feature in self.features if feature.name in names)
        )

    def require_columns(self, df: DataFrame) -> None:
        missing_columns = self.layout.keys() - set(
            normalize_column_case(df.columns, self.layout)
        )
        if missing_columns:
            raise ValueError(
                f"The input lacks the model's feature {', '.join(sorted(missing_columns))}."
            )

    def _values_sql(self) -> list[str]:
        return without_whole_stage_codegen_sql(
            feature.encoded_sql() for feature in self.features
        )

    def encode(self, df: DataFrame, *passthrough: str) -> DataFrame:
        """Select the ``passthrough`` SQL expressions, then each feature as a double under its original name."""
        self.require_columns(df)
        feature_exprs = [
            f"{value} AS {quote(name)}"
            for name, value in zip(self.layout, self._values_sql())
        ]
        return df.selectExpr(*passthrough, *feature_exprs)

    def vectorize(self, df: DataFrame, *passthrough: str | Column) -> DataFrame:
        """Select the ``passthrough`` columns, then ``features``: an array of the encoded values with slot metadata."""
        self.require_columns(df)
        vector = expr(array_sql(self._values_sql()))
        return df.select(
            *passthrough,
            vector.alias(
                "features",
                metadata=build_slot_metadata(list(self.layout), self.code_counts),
            ),
        )

    @property
    def code_counts(self) -> dict[str, int]:
        """The number of codes per categorical feature, including the code for unseen categories."""
        return {
            feature.name: len(feature.categories) + 1
            for feature in self.features
            if feature.is_text
        }

    def unseen_fields(self) -> Column:
        """Count the slots of ``features`` that hold the unseen-category code."""
        slots = enumerate(self.features)
        unseen_conditions = (
            f"features[{slot}] = {len(feature.categories)}"
            for slot, feature in slots
            if feature.is_text
        )
        return expr(count_true_sql(unseen_conditions)).alias("unseen_fields")
