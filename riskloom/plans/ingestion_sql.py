"""The results of :mod:`riskloom.plans.ingestion` in DuckDB SQL."""

from riskloom.plans.dataset_sql import (
    COLUMNS,
    CSV_LINES,
    CSV_PAYMENTS,
    RETAINED_COLUMNS,
    pivot_value_sql,
    input_cells,
    query,
)
from riskloom.schema import IDENTITY_SCHEMA

INSPECT_RAW_FILES = query(
    CSV_LINES,
    select="""
SELECT feed, column_name, column_no::INT AS column_no,
    CASE WHEN count(raw) = 0 THEN 'string'
        WHEN count(TRY_CAST(raw AS INT)) FILTER (is_integer) = count(raw) THEN 'int'
        WHEN count(TRY_CAST(raw AS BIGINT)) FILTER (is_integer) = count(raw) THEN 'bigint'
        WHEN count(TRY_CAST(raw AS DOUBLE)) = count(raw) THEN 'double'
        ELSE 'string' END AS data_type,
    count(*) AS row_count, count(*) - count(raw) AS null_count, count(raw) * 10 < count(*) AS sparse
FROM line_fields GROUP BY feed, column_name, column_no""",
)

AUDIT_CSV_FILES = query(
    CSV_LINES,
    """verdicts AS (
    SELECT file_name,
        CASE WHEN trim(line_text) = '' THEN 'blank' WHEN NOT whole THEN 'width' WHEN transactionid IS NULL THEN 'key'
            WHEN line_id IN (SELECT line_id FROM line_fields WHERE raw IS NOT NULL AND value IS NULL) THEN 'value'
            ELSE 'good' END AS verdict
    FROM lines
)""",
    select="""
SELECT file_name, feed, count(verdict) AS data_lines, count(*) FILTER (verdict = 'blank') AS blank_lines,
    count(*) FILTER (verdict = 'width') AS wrong_width, count(*) FILTER (verdict = 'key') AS no_key,
    count(*) FILTER (verdict = 'value') AS bad_value, count(*) FILTER (verdict = 'good') AS good_lines
FROM (SELECT DISTINCT file_name, feed FROM csv_lines) LEFT JOIN verdicts USING (file_name) GROUP BY ALL""",
)

CSV_SCAN = query(
    CSV_LINES,
    select=f"""
SELECT file_name, transactionid, {pivot_value_sql("isfraud", "INT")}, {pivot_value_sql("transactiondt", "INT")},
    {pivot_value_sql("transactionamt", "DOUBLE")}, {pivot_value_sql("card1", "BIGINT")}, {pivot_value_sql("addr1", "DOUBLE")},
    {pivot_value_sql("p_emaildomain", "VARCHAR")}, count(value)::INT AS filled_fields
FROM lines JOIN line_fields USING (line_id, feed)
WHERE feed = 'transaction' AND transactionid IS NOT NULL GROUP BY line_id, file_name, transactionid""",
)

MERGE_CSV = query(
    CSV_PAYMENTS,
    select=f"""
SELECT {pivot_value_sql("transactionid", "BIGINT")}, {pivot_value_sql("isfraud", "INT")}, {pivot_value_sql("transactiondt", "INT")},
    {pivot_value_sql("transactionamt", "DOUBLE")}, {pivot_value_sql("p_emaildomain", "VARCHAR")}, {pivot_value_sql("id_02", "DOUBLE")},
    {pivot_value_sql("deviceinfo", "VARCHAR")}, count(raw)::INT AS filled_fields
FROM cells GROUP BY row_id""",
)

_READ_BACK = {
    "bigint": "{0}",
    "double": "if(isnan({0}), NULL, {0}) AS {0}",
    "string": "nullif({0}, '') AS {0}",
}

CSV_SINK = f"""
SELECT {", ".join(_READ_BACK[data_type].format(name) for name, data_type in IDENTITY_SCHEMA.items())}
FROM train_identity"""

CONFORM_SCHEMA = query(
    COLUMNS,
    input_cells("train_transaction"),
    """targets AS (
    SELECT column_name, column_no,
        CASE WHEN lower(data_type) = 'integer' THEN 'int' WHEN lower(data_type) = 'long' THEN 'bigint'
            WHEN lower(data_type) IN ('int', 'bigint', 'float', 'double', 'boolean', 'timestamp') THEN lower(data_type)
            ELSE 'string' END AS spark_type
    FROM schema_manifest
), converted AS (
    SELECT column_name, column_no, spark_type, value,
        CASE spark_type WHEN 'int' THEN TRY_CAST(trunc(TRY_CAST(value AS DOUBLE)) AS INT)
            WHEN 'bigint' THEN TRY_CAST(trunc(TRY_CAST(value AS DOUBLE)) AS BIGINT) END AS whole,
        CASE spark_type WHEN 'string' THEN value IS NOT NULL
            WHEN 'double' THEN TRY_CAST(value AS DOUBLE) IS NOT NULL
            WHEN 'float' THEN TRY_CAST(value AS FLOAT) IS NOT NULL
            WHEN 'timestamp' THEN TRY_CAST(value AS TIMESTAMP) IS NOT NULL
            WHEN 'boolean' THEN lower(trim(value)) IN ('t', 'f', 'true', 'false', 'yes', 'no', 'y', 'n', '1', '0')
            ELSE whole IS NOT NULL END AS converts
    FROM targets LEFT JOIN input_cells USING (column_name)
)""",
    select="""
SELECT column_name, column_no, spark_type, count(*) FILTER (converts) AS non_null,
    count(value) - count(*) FILTER (converts) AS lost, sum(whole)::DOUBLE AS int_sum
FROM converted GROUP BY ALL""",
)

EXPORT_SCHEMAS = query(
    COLUMNS,
    RETAINED_COLUMNS,
    select="""
SELECT *, (row_number() OVER (PARTITION BY stage ORDER BY column_name) - 1)::INT AS column_no
FROM (SELECT 'event_raw' AS stage, column_name, data_type FROM kept
    UNION SELECT 'final', column_name, 'double' FROM slots)""",
)
