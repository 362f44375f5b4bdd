"""Queries for each preprocessing step, from raw inputs to model-ready training data."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from riskloom.functions.missing import filled_fields
from riskloom.jobs.prepare import prepare_table
from riskloom.model.training import pruned_inputs
from riskloom.operators.categories import (
    MAX_CATEGORIES,
    count_categories,
    rank_categories,
    with_category_codes,
)
from riskloom.operators.columnwise import union_all
from riskloom.operators.imputation import (
    collect_fill_values,
    impute_numeric_columns,
    impute_string_columns,
    compute_mean_fill_values,
)
from riskloom.operators.joins import attach_identity
from riskloom.operators.labels import (
    compute_class_balance,
    class_weight,
    count_classes,
    is_fraud,
    labelled,
)
from riskloom.operators.pruning import MAX_NULL_FRACTION, find_sparse_columns
from riskloom.operators.sampling import (
    SAMPLE_SALT,
    SPLIT_SALT,
    TRAIN_FRACTION,
    in_training,
    sample,
    with_split,
)
from riskloom.operators.vectors import with_feature_vector
from riskloom.plans.dataset import TRAINING_INPUTS, Dataset
from riskloom.runtime import (
    checkpoint_dataframe,
    map_concurrently,
    make_unique_path,
    spread,
)
from riskloom.schema import KEY, LABEL, get_feature_schema, categorical_features
from riskloom.sources.files import Folder
from riskloom.sources.footers import stored_null_counts
from riskloom.sources.tables import (
    create_small_dataframe,
    write_table,
    write_wide_table,
)

log = logging.getLogger(__name__)

CORE_FEATURES = (
    *(
        "transactiondt",
        "transactionamt",
        "card1",
        "card2",
        "card3",
        "card5",
        "addr1",
        "addr2",
        "dist1",
    ),
    *(f"c{number}" for number in range(1, 15)),
)


def drop_sparse_columns(
    spark: SparkSession,
    data_dir: str,
    max_null_share: float = MAX_NULL_FRACTION,
    folder: str | None = None,
) -> DataFrame:
    """Write both training inputs without their sparse columns and list the retained columns."""
    dataset, folder = Dataset(spark, data_dir), folder or make_unique_path(
        spark, "pruned"
    )

    def prune_table(name: str) -> DataFrame:
        null_counts_df = stored_null_counts(spark, dataset.path(name))
        sparse_cols = find_sparse_columns(null_counts_df, max_null_share)
        log.info("Dropped from %s: %s", name, ", ".join(sparse_cols) or "nothing")
        Folder(spark, folder).write_json(f"{name}_dropped.json", sparse_cols)
        pruned_df = write_wide_table(
            spread(dataset.table(name).drop(*sparse_cols)), folder, name
        )
        positions_df = create_small_dataframe(
            spark, enumerate(pruned_df.columns), "column_no int, column_name string"
        )
        non_null_counts_df = null_counts_df.selectExpr(
            "column_name", "row_count - null_count AS non_null"
        )
        return positions_df.join(non_null_counts_df, "column_name").select(
            lit(name).alias("table_name"), "*"
        )

    return union_all(map_concurrently(spark, prune_table, TRAINING_INPUTS).values())


def join_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training payments joined with their device and session attributes, and return the main columns."""
    joined_df = Dataset(spark, data_dir).joined("train")
    folder = make_unique_path(spark, "joined")
    stored_df = write_wide_table(
        joined_df.select("*", filled_fields(joined_df.columns)), folder, "train_joined"
    )
    output_cols = (
        KEY,
        LABEL,
        "transactionamt",
        "productcd",
        "card1",
        "id_01",
        "devicetype",
        "deviceinfo",
    )
    return stored_df.select(*output_cols, "filled_fields")


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the features retained after pruning, with their source table, type and feature vector index."""
    transaction_df, identity_df = pruned_inputs(
        spark, *Dataset(spark, data_dir).training_paths()
    )
    source_tables = {
        name: table
        for table, df in zip(TRAINING_INPUTS, (transaction_df, identity_df))
        for name in df.columns
    }
    features = [
        (
            name,
            source_tables[name],
            "categorical" if data_type == "string" else "numeric",
            index,
        )
        for index, (name, data_type) in enumerate(
            get_feature_schema(dict(transaction_df.dtypes + identity_df.dtypes)).items()
        )
    ]
    return create_small_dataframe(
        spark,
        features,
        "column_name string, table_name string, feature_kind string, slot int",
    )


def column_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and resulting fill value for each numeric feature in the joined training data."""
    return compute_mean_fill_values(Dataset(spark, data_dir).joined("train"))


def impute_numeric(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the joined training data with numeric features mean-imputed, and save the fill values for scoring."""
    joined_df = checkpoint_dataframe(Dataset(spark, data_dir).joined("train"))
    folder = folder or make_unique_path(spark, "filled-numbers")
    fill_values = collect_fill_values(
        write_table(compute_mean_fill_values(joined_df), folder, "fills")
    )
    imputed_df = write_wide_table(
        impute_numeric_columns(joined_df, fill_values), folder, "filled"
    )
    output_cols = (
        KEY,
        LABEL,
        "transactiondt",
        "transactionamt",
        "card1",
        "dist1",
        "v1",
        "id_02",
    )
    return imputed_df.select(*output_cols, "replaced_fields")


def impute_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the joined training data with missing categorical values replaced by ``UNKNOWN``."""
    joined_df = Dataset(spark, data_dir).joined("train")
    imputed_df = write_wide_table(
        impute_string_columns(joined_df),
        make_unique_path(spark, "filled-texts"),
        "filled",
    )
    return imputed_df.select(
        KEY, "card4", "p_emaildomain", "m1", "id_15", "deviceinfo", "replaced_fields"
    )


def labelled_rows(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the labelled training payments with a numeric label, and write the fraud cases to a separate table."""
    df = labelled(Dataset(spark, data_dir).table("train_transaction")).select(
        KEY, "transactionamt", "label"
    )
    write_table(
        df.filter(is_fraud()),
        folder or make_unique_path(spark, "labelled"),
        "positives",
    )
    return df


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    share: float = TRAIN_FRACTION,
    salt: str = SPLIT_SALT,
) -> DataFrame:
    """Deterministically assign each training-period payment to the training or holdout split."""
    return with_split(
        Dataset(spark, data_dir).table("train_transaction").select(KEY, LABEL),
        share,
        salt,
    )


def sample_fraction(
    spark: SparkSession, data_dir: str, fraction: float = 0.2, salt: str = SAMPLE_SALT
) -> DataFrame:
    """Return a deterministic sample of the training payments, without replacement."""
    df = (
        Dataset(spark, data_dir)
        .table("train_transaction")
        .select(KEY, LABEL, "transactionamt", "productcd")
    )
    return sample(df, fraction, salt)


def _load_joined_labels(data: Dataset) -> DataFrame:
    transaction_df, identity_df = data.inputs("train")
    return labelled(
        attach_identity(transaction_df.select(KEY, LABEL), identity_df.select(KEY))
    ).drop(LABEL)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class balance of the training and holdout splits."""
    return compute_class_balance(
        with_split(_load_joined_labels(Dataset(spark, data_dir))), "split"
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add class weights to the training rows so that fraudulent and normal payments have equal total weight."""
    train_df = checkpoint_dataframe(
        _load_joined_labels(Dataset(spark, data_dir)).filter(in_training())
    )
    class_counts = count_classes(train_df)
    return train_df.select("*", class_weight(class_counts.fraud_weight))


def category_vocabulary(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Fit and write a frequency-ranked vocabulary for each categorical feature, and report high-cardinality columns."""
    folder = folder or make_unique_path(spark, "vocabulary")
    counts_df = count_categories(
        Dataset(spark, data_dir).joined("train"), null_as_unknown=True
    )
    vocab_df = write_table(rank_categories(counts_df), folder, "vocabulary")
    high_cardinality_cols = sorted(
        row.column_name
        for row in vocab_df.filter(col("code") == MAX_CATEGORIES).collect()
    )
    Folder(spark, folder).write_json("oversized_columns.json", high_cardinality_cols)
    if high_cardinality_cols:
        log.warning(
            "More than %d categories in: %s",
            MAX_CATEGORIES,
            ", ".join(high_cardinality_cols),
        )
    return vocab_df


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the categorical columns of the new identity rows using the training identity vocabulary."""
    dataset = Dataset(spark, data_dir)
    train_df = dataset.table("train_identity")
    cat_cols = list(categorical_features(dict(train_df.dtypes)))
    return with_category_codes(
        dataset.table("test_identity").select(KEY, *cat_cols),
        count_categories(train_df),
        cat_cols,
    )


def assemble_features(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = CORE_FEATURES
) -> DataFrame:
    """Assemble feature vectors in both ``handling`` modes for rows with missing values: ``keep`` and ``skip``."""
    df = Dataset(spark, data_dir).table("train_transaction").select(KEY, *columns)
    return union_all(
        with_feature_vector(df, columns, mode).select(
            lit(mode).alias("handling"), KEY, "features"
        )
        for mode in ("keep", "skip")
    )


def prepare_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table with each row's split, label, class weight and full feature vector."""
    return prepare_table(
        spark,
        *Dataset(spark, data_dir).training_paths(),
        make_unique_path(spark, "prepared"),
    )
