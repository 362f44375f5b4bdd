"""Build a model-ready feature table for training with external tools."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.model.training import Source, is_held_out, modelling_rows
from riskloom.operators.categories import (
    count_categories,
    rank_categories,
    with_category_codes,
)
from riskloom.operators.imputation import (
    collect_fill_values,
    impute_numeric_columns,
    impute_string_columns,
    compute_mean_fill_values,
)
from riskloom.operators.labels import class_weight, count_classes
from riskloom.operators.sampling import with_split
from riskloom.operators.vectors import with_feature_vector
from riskloom.runtime import run_concurrently
from riskloom.schema import KEY, get_feature_schema, categorical_features
from riskloom.sources.tables import create_small_dataframe, write_table


def prepare_table(
    spark: SparkSession, transactions: Source, identities: Source, output_dir: str
) -> DataFrame:
    """Write and return the ``prepared`` table: key, split, label, class weight and feature vector.

    The ``fills``, ``vocabulary`` and ``slots`` tables written alongside it describe the feature encoding.
    All statistics are fitted on the training split only, and vocabulary size is unlimited.
    If the training split contains no fraud, held-out fraud rows get a null weight.
    """
    df = modelling_rows(spark, transactions, identities)
    train_df = df.filter(~is_held_out())
    feature_schema = get_feature_schema(dict(df.dtypes))
    slots = create_small_dataframe(
        spark, enumerate(feature_schema), "slot int, column_name string"
    ).coalesce(1)
    category_counts = count_categories(train_df, null_as_unknown=True)
    class_counts, fill_values, vocabulary, _ = run_concurrently(
        spark,
        [
            lambda: count_classes(train_df),
            lambda: write_table(
                compute_mean_fill_values(train_df), output_dir, "fills"
            ),
            lambda: write_table(
                rank_categories(category_counts), output_dir, "vocabulary"
            ),
            lambda: write_table(slots, output_dir, "slots"),
        ],
    )
    imputed = impute_string_columns(
        impute_numeric_columns(df, collect_fill_values(fill_values)).drop(
            "replaced_fields"
        )
    )
    assembled = with_feature_vector(
        with_category_codes(
            imputed, vocabulary, list(categorical_features(feature_schema))
        ),
        list(feature_schema),
    )
    weight = class_weight(class_counts.fraud_weight if class_counts.frauds else None)
    prepared = with_split(assembled).select(KEY, "split", "label", weight, "features")
    return write_table(prepared, output_dir, "prepared")
