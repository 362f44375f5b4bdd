"""The results of :mod:`riskloom.plans.messaging` in DuckDB SQL."""

from riskloom.plans.dataset_sql import (
    CSV_LINES,
    EVENT_PAYMENTS,
    MESSAGES,
    TEST_PAYMENTS,
    pivot_value_sql,
    key_hash_sql,
    query,
)

_MESSAGE_KEY_SQL = f"({key_hash_sql('key')} % 11)::VARCHAR AS msg_key"

PUBLISHED = f"""{TEST_PAYMENTS},
published AS (
    SELECT {_MESSAGE_KEY_SQL}, transactionid, transactiondt,
        if(isfinite(transactionamt), transactionamt, NULL) AS transactionamt,
        card1, deviceinfo, field_count, null_fields
    FROM payments JOIN (
        SELECT row_id, count(*)::INT AS field_count,
            (count(*) - count(value) FILTER (data_type = 'string' OR isfinite(number)))::INT AS null_fields
        FROM cells GROUP BY row_id) USING (row_id)
)"""

MESSAGE_KEYS = f"""
SELECT {_MESSAGE_KEY_SQL}, count(*) AS row_count, count(DISTINCT transactionid) AS payments
FROM test_transaction GROUP BY msg_key"""

PUBLISH_EVENTS = query(
    PUBLISHED, select="SELECT * EXCLUDE (transactiondt) FROM published"
)

PARSE_EVENTS = query(
    EVENT_PAYMENTS,
    select=f"""
SELECT msg_partition, msg_offset, transactionid, {pivot_value_sql("transactiondt", "INT")}, {pivot_value_sql("transactionamt", "DOUBLE")},
    {pivot_value_sql("card1", "BIGINT")}, {pivot_value_sql("c1", "DOUBLE")}, {pivot_value_sql("productcd", "VARCHAR")}, {pivot_value_sql("deviceinfo", "VARCHAR")},
    count(value)::INT AS filled_fields
FROM payments JOIN cells USING (row_id) GROUP BY ALL""",
)

EVENT_FIELD_QUALITY = query(
    EVENT_PAYMENTS,
    select="""
SELECT column_name, count(value) AS valid_count, count(*) FILTER (is_empty) AS empty_count,
    count(*) FILTER (NOT is_empty AND value IS NULL) AS mistyped_count
FROM model_features LEFT JOIN cells USING (column_name) GROUP BY column_name""",
)

UNKNOWN_EVENT_FIELDS = query(
    EVENT_PAYMENTS,
    select="""
SELECT column_name AS field_name, count(DISTINCT row_id) AS event_count,
    min(msg_time) AS first_seen, max(msg_time) AS last_seen
FROM members JOIN payments USING (row_id)
WHERE column_name <> 'transactionid' AND column_name NOT IN (SELECT column_name FROM model_features)
GROUP BY column_name""",
)

RECONCILE_DELIVERY = query(
    MESSAGES,
    """expected AS (
    SELECT transactionid, count(*) AS n FROM test_transaction JOIN test_identity USING (transactionid) GROUP BY ALL
), received AS (SELECT transactionid, count(*) AS n FROM messages WHERE transactionid IS NOT NULL GROUP BY ALL)""",
    select="""
SELECT transactionid, coalesce(expected.n, 0) AS expected_rows, coalesce(received.n, 0) AS event_count,
    CASE WHEN event_count = 0 THEN 'lost' WHEN expected_rows = 0 THEN 'unknown'
        WHEN event_count < expected_rows THEN 'short' ELSE 'repeated' END AS status
FROM expected FULL JOIN received USING (transactionid) WHERE expected_rows <> event_count""",
)

PUBLISH_UNTYPED_CSV = query(
    CSV_LINES,
    """members AS (
    SELECT line_id, lines.feed, transactionid, raw,
        if(raw IN ('n/a', 'N/A', 'NA', 'NaN', 'nan', 'null', 'NULL', 'None'), NULL, trim(raw, ' ')) AS filled,
        max(CASE WHEN filled IS NULL THEN 0
            WHEN regexp_full_match(filled, '[+-]?[0-9]+') AND TRY_CAST(filled AS BIGINT) IS NOT NULL THEN 0
            WHEN regexp_full_match(filled, '[-+0-9.eE]+') AND isfinite(TRY_CAST(filled AS DOUBLE)) THEN 1
            ELSE 2 END) OVER (PARTITION BY lines.feed, column_name) AS kind
    FROM line_fields JOIN lines USING (line_id) WHERE transactionid IS NOT NULL
)""",
    select="""
SELECT feed, transactionid, (count(filled) FILTER (kind = 0))::INT AS integer_fields,
    (count(filled) FILTER (kind = 1))::INT AS double_fields, (count(raw) FILTER (kind = 2))::INT AS text_fields,
    (count(*) - integer_fields - double_fields - text_fields)::INT AS null_fields,
    coalesce(sum(TRY_CAST(filled AS DOUBLE)) FILTER (kind = 1), 0) AS double_sum,
    coalesce(sum(length(raw)) FILTER (kind = 2), 0)::INT AS text_chars
FROM members GROUP BY line_id, feed, transactionid""",
)
