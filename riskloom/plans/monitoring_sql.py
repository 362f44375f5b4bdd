"""The results of :mod:`riskloom.plans.monitoring` in DuckDB SQL."""

from riskloom.plans.dataset_sql import (
    ALL_PAYMENTS,
    ENCODED,
    EVENT_PAYMENTS,
    HISTORY,
    SCORED,
    TEST_PAYMENTS,
    query,
)

DAILY_ALERTS = query(
    HISTORY,
    """best AS (
    SELECT score_date, model_tag, transactionid, count(*) AS n, max(score) AS score FROM history GROUP BY ALL
)""",
    select="""
SELECT score_date, model_tag, sum(n)::BIGINT AS stored_rows, count(score) AS scored,
    count(*) FILTER (score IS NULL) AS failed, count(*) FILTER (score > 0.5) AS alerts,
    alerts / nullif(scored, 0) AS alert_rate, avg(score) AS mean_score
FROM best GROUP BY score_date, model_tag""",
)

REVIEW_QUEUE = query(
    HISTORY,
    "best AS (SELECT score_date, transactionid, max(score) AS p_fraud FROM history GROUP BY ALL)",
    select="""
SELECT score_date, row_number() OVER (PARTITION BY score_date ORDER BY p_fraud DESC, transactionid)::INT AS queue_no,
    transactionid, p_fraud
FROM best WHERE p_fraud > 0.5 QUALIFY queue_no <= 20""",
)

CARD_RISK_SUMMARY = query(
    HISTORY,
    """card_payments AS (
    SELECT card1, transactionid, coalesce(max(transactionamt) FILTER (NOT isnan(transactionamt)), 0) AS amount
    FROM (FROM train_transaction UNION ALL BY NAME FROM test_transaction) WHERE card1 IS NOT NULL GROUP BY ALL
), best AS (SELECT transactionid, max(score) AS score FROM history GROUP BY ALL)""",
    select="""
SELECT card1, count(*) AS payments, count(score) AS scored, count(*) FILTER (score > 0.5) AS alerts,
    coalesce(sum(amount) FILTER (score > 0.5), 0) AS alert_amount, max(score) AS max_score
FROM card_payments LEFT JOIN best USING (transactionid) GROUP BY card1""",
)

SCORE_DRIFT = query(
    ALL_PAYMENTS,
    SCORED,
    """buckets AS (
    SELECT bucket::INT AS bucket, count(*) FILTER (period = 'train') AS train_rows,
        count(*) FILTER (period = 'test') AS test_rows
    FROM range(10) b(bucket) LEFT JOIN scored ON bucket = least(floor(10 * p_fraud), 9) GROUP BY ALL
), shares AS (
    SELECT *, (train_rows + 1) / (sum(train_rows) OVER () + 10) AS train_share,
        (test_rows + 1) / (sum(test_rows) OVER () + 10) AS test_share
    FROM buckets
)""",
    select="SELECT *, sum((test_share - train_share) * ln(test_share / train_share)) OVER () AS psi FROM shares",
)

FEATURE_DRIFT = query(
    ALL_PAYMENTS,
    """periods AS (
    SELECT period, column_name, avg((number IS NULL)::INT) AS missing, avg(number) AS mean,
        if(min(number) < max(number), stddev_pop(number), NULL) AS deviation
    FROM cells JOIN payments USING (row_id)
    WHERE data_type <> 'string' AND column_name NOT IN ('transactionid', 'isfraud') GROUP BY ALL
)""",
    select="""
SELECT column_name, train.missing AS train_missing, test.missing AS test_missing, train.mean AS train_mean,
    test.mean AS test_mean, (test.mean - train.mean) / train.deviation AS mean_shift
FROM types LEFT JOIN (FROM periods WHERE period = 'train') train USING (column_name)
LEFT JOIN (FROM periods WHERE period = 'test') test USING (column_name)
WHERE data_type <> 'string' AND column_name NOT IN ('transactionid', 'isfraud')""",
)

CATEGORY_DRIFT = query(
    ALL_PAYMENTS,
    """shares AS (
    SELECT column_name, coalesce(value, 'UNKNOWN') AS category,
        count(*) FILTER (period = 'train') / (SELECT nullif(count(*), 0) FROM payments WHERE period = 'train') AS train,
        count(*) FILTER (period = 'test') / (SELECT nullif(count(*), 0) FROM payments WHERE period = 'test') AS test
    FROM cells JOIN payments USING (row_id) WHERE data_type = 'string' GROUP BY column_name, category
)""",
    select="""
SELECT column_name, count(*) FILTER (train > 0) AS train_categories, count(*) FILTER (test > 0) AS test_categories,
    sum(abs(test - train)) / 2 AS moved_share
FROM shares GROUP BY column_name""",
)

UNSEEN_CATEGORIES = query(
    TEST_PAYMENTS,
    ENCODED,
    select="""
SELECT column_name, coalesce(value, 'UNKNOWN') AS category, count(*) AS row_count,
    count(*) / (SELECT count(*) FROM payments) AS row_share
FROM cells JOIN encoded USING (row_id, column_name) WHERE unseen GROUP BY column_name, category""",
)

CARD_VELOCITY = """
WITH payments AS (
    SELECT transactionid, min(card1) AS card1, min(transactiondt) AS transactiondt,
        max(transactionamt) FILTER (isfinite(transactionamt)) AS amount
    FROM (FROM train_transaction UNION ALL BY NAME FROM test_transaction) GROUP BY transactionid
), gaps AS (
    SELECT p.transactionid, p.transactiondt::BIGINT - h.transactiondt AS gap, h.amount
    FROM payments p LEFT JOIN payments h ON h.card1 = p.card1 AND h.transactiondt < p.transactiondt
    WHERE p.card1 IS NOT NULL AND p.transactiondt IS NOT NULL
)
SELECT * FROM payments LEFT JOIN (
    SELECT transactionid, count(*) FILTER (gap <= 3600) AS count_1h, count(*) FILTER (gap <= 86400) AS count_24h,
        count(*) FILTER (gap <= 604800) AS count_7d, coalesce(sum(amount) FILTER (gap <= 86400), 0) AS amount_24h,
        min(gap) AS seconds_since_last, avg(amount) AS usual_amount
    FROM gaps GROUP BY transactionid) USING (transactionid)"""


def _scored_features_sql(payments_cte: str, *extra_cols: str) -> str:
    """Build a query that returns each scored payment with its encoded features, ordered by feature name."""
    output_cols = ", ".join(["transactionid", "p_fraud", *extra_cols])
    vector_sql = "list(column_name ORDER BY column_name) AS names, list(x ORDER BY column_name) AS vector"
    select = f"SELECT {output_cols}, {vector_sql} FROM scored JOIN encoded USING (row_id) GROUP BY row_id, {output_cols}"
    return query(payments_cte, SCORED, select=select)


AUDIT_SERVING_SKEW = f"""
SELECT msg_partition, msg_offset, transactionid, len(changed)::INT AS changed_count,
    coalesce(array_to_string(changed, ','), '') AS changed_features, p_event, p_source,
    (p_event > 0.5) <> (p_source > 0.5) AS flipped
FROM (
    SELECT msg_partition, msg_offset, transactionid, e.p_fraud AS p_event, s.p_fraud AS p_source,
        [slot[1] FOR slot IN list_zip(e.names, e.vector, s.vector) IF slot[2] <> slot[3]] AS changed
    FROM ({_scored_features_sql(EVENT_PAYMENTS, "msg_partition", "msg_offset")}) e
    JOIN ({_scored_features_sql(TEST_PAYMENTS)}) s USING (transactionid))
QUALIFY row_number() OVER (
    PARTITION BY msg_partition, msg_offset ORDER BY changed_count, changed_features, p_source) = 1"""
