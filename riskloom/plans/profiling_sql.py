"""The exact results of :mod:`riskloom.plans.profiling` in DuckDB SQL."""

from riskloom.plans.dataset import PERIODS, RAW_INPUTS
from riskloom.plans.dataset_sql import COLUMNS, input_cells, query

_SHAPE_SOURCES = {name: name for name in RAW_INPUTS} | {
    f"{period}_joined": f"{period}_transaction JOIN {period}_identity USING (transactionid)"
    for period in PERIODS
}

TABLE_SHAPE = "\nUNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS row_count,
    (SELECT count(*) FROM (DESCRIBE SELECT * FROM {relation}))::INT AS column_count FROM {relation}"""
    for name, relation in _SHAPE_SOURCES.items()
)

COLUMN_PROFILE = query(
    COLUMNS,
    input_cells(*RAW_INPUTS),
    select="""
SELECT table_name, column_name, data_type, count(row_id) AS row_count, count(row_id) - count(value) AS null_count,
    null_count / nullif(row_count, 0) AS null_share,
    count(value) FILTER (data_type = 'double' AND number IS NULL) AS nan_count
FROM input_columns LEFT JOIN input_cells USING (table_name, column_name, data_type)
GROUP BY table_name, column_name, data_type""",
)

VALIDATE_TRAINING_INPUTS = query(
    """ids AS (
    SELECT 'train_transaction' AS table_name, transactionid, count(*) AS row_count, count(DISTINCT t) AS variants,
        if(count(*) FILTER (isfraud IN (0, 1)) < count(*), 'bad_label', NULL) AS other_problem
    FROM train_transaction t GROUP BY transactionid
    UNION ALL
    SELECT 'train_identity', transactionid, count(*), count(DISTINCT i),
        if(transactionid IN (SELECT transactionid FROM train_transaction), NULL, 'no_transaction')
    FROM train_identity i GROUP BY transactionid
), findings AS (
    SELECT table_name, transactionid,
        unnest([CASE WHEN variants > 1 THEN 'conflicting' WHEN row_count > 1 THEN 'repeated' END, other_problem])
            AS problem,
        row_count
    FROM ids
)""",
    select="SELECT * FROM findings WHERE problem IS NOT NULL",
)

IDENTITY_COVERAGE = """
SELECT coalesce(productcd, 'UNKNOWN') AS productcd,
    transactionid IN (SELECT transactionid FROM train_identity) AS has_identity,
    count(*) AS row_count, count(*) FILTER (isfraud = 1) AS frauds,
    avg(isfraud) FILTER (isfraud IN (0, 1)) AS fraud_rate,
    coalesce(sum(transactionamt) FILTER (NOT isnan(transactionamt)), 0) AS amount
FROM train_transaction GROUP BY 1, 2"""
