"""The results of :mod:`riskloom.plans.preparation` in DuckDB SQL."""

from riskloom.plans.dataset_sql import (
    COLUMNS,
    RETAINED_COLUMNS,
    LABELLED_PAYMENTS,
    SPLIT,
    TRAIN_PAYMENTS,
    pivot_value_sql,
    input_cells,
    key_hash_fraction_sql,
    query,
)
from riskloom.plans.preparation import CORE_FEATURES
from riskloom.schema import IDENTITY_SCHEMA, categorical_features

_IS_NUMERIC_FEATURE = (
    "data_type <> 'string' AND column_name NOT IN ('transactionid', 'isfraud')"
)


def _means_sql(cells_relation: str) -> str:
    return f"""means AS (
    SELECT column_name, count(number) AS value_count, avg(number) AS mean_value,
        coalesce(if(data_type = 'double', mean_value, trunc(mean_value)), -1) AS fill_value
    FROM types LEFT JOIN {cells_relation} USING (column_name, data_type)
    WHERE {_IS_NUMERIC_FEATURE} GROUP BY column_name, data_type
)"""


def _vocabulary_sql(cells_relation: str) -> str:
    return f"""vocabulary AS (
    SELECT column_name, coalesce(value, 'UNKNOWN') AS category, count(*) AS row_count,
        (row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, category) - 1)::INT AS code
    FROM {cells_relation} WHERE data_type = 'string' GROUP BY column_name, category
)"""


DROP_SPARSE_COLUMNS = query(
    COLUMNS,
    RETAINED_COLUMNS,
    select="""
SELECT table_name, column_name,
    (row_number() OVER (PARTITION BY table_name ORDER BY column_no) - 1)::INT AS column_no, non_null
FROM kept""",
)

JOIN_IDENTITY = query(
    TRAIN_PAYMENTS,
    select="""
SELECT transactionid, isfraud, transactionamt, productcd, card1, id_01, devicetype, deviceinfo, filled_fields
FROM payments JOIN (SELECT row_id, count(value)::INT AS filled_fields FROM cells GROUP BY row_id) USING (row_id)""",
)

SELECT_FEATURES = query(
    COLUMNS,
    RETAINED_COLUMNS,
    select="""
SELECT column_name, table_name, if(data_type = 'string', 'categorical', 'numeric') AS feature_kind, slot
FROM slots""",
)

COLUMN_MEANS = query(TRAIN_PAYMENTS, _means_sql("cells"), select="SELECT * FROM means")

IMPUTE_NUMERIC = query(
    TRAIN_PAYMENTS,
    _means_sql("cells"),
    f"""filled AS (
    SELECT row_id, {pivot_value_sql("transactiondt", "INT")}, {pivot_value_sql("transactionamt", "DOUBLE")}, {pivot_value_sql("card1", "BIGINT")},
        {pivot_value_sql("dist1", "DOUBLE")}, {pivot_value_sql("v1", "DOUBLE")}, {pivot_value_sql("id_02", "DOUBLE")},
        (count(*) - count(number))::INT AS replaced_fields
    FROM (SELECT row_id, column_name, number, coalesce(number, fill_value) AS value
        FROM cells JOIN means USING (column_name))
    GROUP BY row_id
)""",
    select="SELECT transactionid, isfraud, filled.* EXCLUDE (row_id) FROM payments JOIN filled USING (row_id)",
)

IMPUTE_CATEGORICAL = query(
    TRAIN_PAYMENTS,
    """replaced AS (
    SELECT row_id, (count(*) - count(value))::INT AS replaced_fields FROM cells WHERE data_type = 'string' GROUP BY ALL
)""",
    select="""
SELECT transactionid, coalesce(card4, 'UNKNOWN') AS card4, coalesce(p_emaildomain, 'UNKNOWN') AS p_emaildomain,
    coalesce(m1, 'UNKNOWN') AS m1, coalesce(id_15, 'UNKNOWN') AS id_15, coalesce(deviceinfo, 'UNKNOWN') AS deviceinfo,
    replaced_fields
FROM payments JOIN replaced USING (row_id)""",
)

LABELLED_ROWS = """
SELECT transactionid, transactionamt, isfraud::DOUBLE AS label FROM train_transaction WHERE isfraud IN (0, 1)"""

TRAIN_TEST_SPLIT = (
    f"SELECT transactionid, isfraud, {SPLIT} AS split FROM train_transaction"
)

SAMPLE_FRACTION = f"""
SELECT transactionid, isfraud, transactionamt, productcd FROM train_transaction WHERE {key_hash_fraction_sql("sample")} < 0.2"""

CLASS_BALANCE = query(
    LABELLED_PAYMENTS,
    select=f"""
SELECT {SPLIT} AS split, count(*) AS total_rows, count(*) FILTER (isfraud = 1) AS frauds,
    count(*) FILTER (isfraud = 0) AS normals, frauds / total_rows * 100 AS fraud_percent,
    normals / total_rows * 100 AS normal_percent, normals / nullif(frauds, 0) AS imbalance
FROM payments GROUP BY split""",
)

_CLASS_WEIGHT = f"""if(isfraud = 1,
    (SELECT count(*) FILTER (isfraud = 0) / count(*) FILTER (isfraud = 1) FROM payments WHERE {SPLIT} = 'train'),
    1) AS class_weight"""

CLASS_WEIGHTS = query(
    LABELLED_PAYMENTS,
    select=f"SELECT transactionid, isfraud::DOUBLE AS label, {_CLASS_WEIGHT} FROM payments WHERE {SPLIT} = 'train'",
)

CATEGORY_VOCABULARY = query(
    TRAIN_PAYMENTS, _vocabulary_sql("cells"), select="SELECT * FROM vocabulary"
)

INDEX_CATEGORIES = query(
    COLUMNS,
    input_cells("train_identity", "test_identity"),
    _vocabulary_sql(
        "(SELECT * FROM input_cells WHERE table_name = 'train_identity' AND value IS NOT NULL)"
    ),
    """coded AS (
    SELECT row_id, c.column_name, value,
        coalesce(code, (SELECT count(*) FROM vocabulary WHERE column_name = c.column_name)) AS code
    FROM input_cells c LEFT JOIN vocabulary v ON v.column_name = c.column_name AND category = value
    WHERE table_name = 'test_identity'
)""",
    select=f"""
SELECT {pivot_value_sql("transactionid", "BIGINT")},
    {", ".join(pivot_value_sql(name, "DOUBLE", "code") for name in categorical_features(IDENTITY_SCHEMA))}
FROM coded GROUP BY row_id""",
)

ASSEMBLE_FEATURES = query(
    f"""vectors AS (
    SELECT transactionid,
        list_transform([{", ".join(CORE_FEATURES)}]::DOUBLE[], lambda x: coalesce(x, 'nan'::DOUBLE)) AS features
    FROM train_transaction
)""",
    select="""
SELECT 'keep' AS handling, * FROM vectors
UNION ALL SELECT 'skip', * FROM vectors WHERE NOT list_contains(features, 'nan'::DOUBLE)""",
)

PREPARE_TRAINING_TABLE = query(
    LABELLED_PAYMENTS,
    RETAINED_COLUMNS,
    f"training_cells AS (SELECT * FROM cells WHERE row_id IN (SELECT row_id FROM payments WHERE {SPLIT} = 'train'))",
    _means_sql("training_cells"),
    _vocabulary_sql("training_cells"),
    """vectors AS (
    SELECT row_id, list(coalesce(number, fill_value, code, size) ORDER BY slot) AS features
    FROM (SELECT *, coalesce(value, 'UNKNOWN') AS category FROM cells) JOIN slots USING (column_name)
    LEFT JOIN means USING (column_name) LEFT JOIN vocabulary USING (column_name, category)
    LEFT JOIN (SELECT column_name, count(*) AS size FROM vocabulary GROUP BY ALL) USING (column_name)
    GROUP BY row_id
)""",
    select=f"""
SELECT transactionid, {SPLIT} AS split, isfraud::DOUBLE AS label, {_CLASS_WEIGHT}, features
FROM payments JOIN vectors USING (row_id)""",
)
