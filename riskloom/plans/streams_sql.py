"""The final results of :mod:`riskloom.plans.streams` in DuckDB SQL, which knows no micro-batches."""

from riskloom.plans.dataset_sql import (
    CSV_PAYMENTS,
    ENCODED,
    EVENT_CELLS,
    EVENT_PAYMENTS,
    MESSAGES,
    SCORED,
    pivot_value_sql,
    query,
)
from riskloom.plans.messaging_sql import PUBLISHED
from riskloom.plans.streams import RESTART_TIME

STREAM_SOURCE = """
SELECT msg_partition, msg_offset, msg_time, hex(msg_key) AS key_hex, octet_length(msg_value)::INT AS value_bytes,
    md5(msg_value) AS value_md5
FROM payment_messages"""

QUARANTINE_MESSAGES = query(
    MESSAGES,
    select="""
SELECT msg_partition, msg_offset,
    CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty' WHEN body IS NULL THEN 'malformed'
        ELSE 'no_key' END AS reason,
    octet_length(msg_value)::INT AS value_bytes
FROM messages WHERE transactionid IS NULL""",
)

PREPROCESS_MICROBATCH = query(
    EVENT_PAYMENTS,
    ENCODED,
    select="""
SELECT msg_partition, msg_offset, transactionid, list(x ORDER BY slot) AS features,
    count(*) FILTER (unseen)::INT AS unseen_fields
FROM payments JOIN encoded USING (row_id) GROUP BY ALL""",
)

PREPROCESS_MICROBATCH_REFIT = query(
    EVENT_PAYMENTS,
    """texts AS (
    SELECT msg_partition, msg_offset, msg_time::DATE AS batch_date, transactionid, column_name, value
    FROM payments JOIN cells USING (row_id) JOIN model_features USING (column_name) WHERE data_type = 'string'
), codes AS (
    SELECT batch_date, column_name, value,
        row_number() OVER (PARTITION BY batch_date, column_name ORDER BY count(*) DESC, value) - 1 AS code
    FROM texts WHERE value IS NOT NULL GROUP BY batch_date, column_name, value
), coded AS (
    SELECT texts.*, coalesce(code, size, 0) AS code
    FROM texts LEFT JOIN codes USING (batch_date, column_name, value)
    LEFT JOIN (SELECT batch_date, column_name, count(*) AS size FROM codes GROUP BY ALL) USING (batch_date, column_name)
)""",
    select=f"""
SELECT msg_partition, msg_offset, batch_date, transactionid, {pivot_value_sql("productcd", "DOUBLE", "code")},
    {pivot_value_sql("id_31", "DOUBLE", "code")}, {pivot_value_sql("deviceinfo", "DOUBLE", "code")}, sum(code)::DOUBLE AS code_sum
FROM coded GROUP BY ALL""",
)

SCORE_STREAM = query(
    EVENT_PAYMENTS,
    SCORED,
    select=f"""
SELECT transactionid, prediction, p_fraud, {pivot_value_sql("transactionamt", "DOUBLE", "x")}, {pivot_value_sql("deviceinfo", "DOUBLE", "x")}
FROM scored JOIN encoded USING (row_id) GROUP BY row_id, transactionid, prediction, p_fraud""",
)

SCORE_STREAM_RESTART = query(
    EVENT_PAYMENTS,
    SCORED,
    select=f"""
SELECT msg_partition, msg_offset, transactionid, if(msg_time < TIMESTAMP '{RESTART_TIME}', 1, 2) AS run_no,
    prediction, p_fraud
FROM scored""",
)

SCORE_LIVE_TOPIC = query(
    EVENT_PAYMENTS,
    SCORED,
    select="SELECT msg_partition, msg_offset, transactionid, prediction, p_fraud FROM scored",
)

STREAM_UPSERT_PREDICTIONS = query(
    EVENT_PAYMENTS,
    SCORED,
    select="""
SELECT transactionid, msg_time, msg_partition, msg_offset, prediction, p_fraud FROM scored
QUALIFY row_number() OVER (PARTITION BY transactionid ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC) = 1
""",
)

STREAM_ALERT_WINDOWS = query(
    EVENT_PAYMENTS,
    SCORED,
    select="""
SELECT date_trunc('hour', msg_time) AS window_start, count(*) AS event_count, count(*) FILTER (p_fraud > 0.5) AS alerts,
    avg(p_fraud) AS mean_p_fraud, coalesce(sum(number) FILTER (p_fraud > 0.5), 0) AS alert_amount
FROM scored JOIN cells USING (row_id) WHERE column_name = 'transactionamt' GROUP BY window_start""",
)

STREAM_MERGE_PUBLISH = query(
    PUBLISHED,
    select="SELECT transactionid, transactiondt, transactionamt, deviceinfo, null_fields FROM published",
)

REPLAY_FILES_TO_PREDICTIONS = query(
    CSV_PAYMENTS, SCORED, select="SELECT transactionid, prediction, p_fraud FROM scored"
)

RECOVER_REJECTED_MESSAGES = query(
    MESSAGES,
    """rejected AS (SELECT * EXCLUDE (transactionid) FROM messages WHERE transactionid IS NULL
), candidates AS (
    SELECT row_id, member ->> '$' AS spelled, TRY_CAST(spelled AS DOUBLE) AS number,
        CASE WHEN json_type(member) = 'VARCHAR'
            THEN if(regexp_full_match(spelled, '[0-9]+'), TRY_CAST(spelled AS BIGINT), NULL)
            WHEN abs(number) < 2 ** 53 AND number = trunc(number) THEN number::BIGINT END AS id
    FROM (SELECT row_id, unnest(json_keys(body)) AS name, unnest(json_extract(body, '$.*')) AS member FROM rejected)
    WHERE lower(replace(name, '_', '')) = 'transactionid'
), repairs AS (
    SELECT row_id, min(id) AS transactionid FROM candidates GROUP BY row_id HAVING count(DISTINCT id) = 1
), payments AS (SELECT * FROM rejected JOIN repairs USING (row_id))""",
    EVENT_CELLS,
    SCORED,
    select="""
SELECT msg_partition, msg_offset,
    CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty' WHEN body IS NULL THEN 'malformed'
        ELSE 'no_key' END AS reason,
    transactionid IS NOT NULL AS recovered, transactionid, prediction, p_fraud
FROM rejected LEFT JOIN (SELECT row_id, transactionid, prediction, p_fraud FROM scored) USING (row_id)""",
)
