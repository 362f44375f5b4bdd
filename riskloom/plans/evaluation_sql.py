"""The exact results of :mod:`riskloom.plans.evaluation` in DuckDB SQL."""

from riskloom.plans.dataset_sql import HISTORY, LABELLED_PAYMENTS, SCORED, query

LABELLED_SCORES = f"""{HISTORY},
cases AS (
    SELECT DISTINCT transactionid, model_tag, score, isfraud FROM history JOIN train_transaction USING (transactionid)
    WHERE score IS NOT NULL AND isfraud IN (0, 1)
)"""


def _auc_sql(group_cols: str) -> str:
    return f"""points AS (
    SELECT {group_cols}, score,
        sum(sum(isfraud)) OVER so_far / sum(count(*)) OVER so_far AS hit_rate,
        sum(sum(isfraud)) OVER so_far / nullif(sum(sum(isfraud)) OVER (PARTITION BY {group_cols}), 0) AS recall
    FROM cases GROUP BY {group_cols}, score WINDOW so_far AS (PARTITION BY {group_cols} ORDER BY score DESC)
), strips AS (
    SELECT {group_cols},
        (recall - lag(recall, 1, 0) OVER curve) * (hit_rate + lag(hit_rate, 1, hit_rate) OVER curve) AS strip
    FROM points WINDOW curve AS (PARTITION BY {group_cols} ORDER BY score DESC)
), areas AS (SELECT {group_cols}, sum(strip) / 2 AS pr_auc FROM strips GROUP BY ALL)"""


PR_AUC = query(
    LABELLED_SCORES,
    _auc_sql("model_tag"),
    select="""
SELECT model_tag, count(*) AS cases, count(*) FILTER (isfraud = 1) AS frauds, pr_auc
FROM cases JOIN areas USING (model_tag) GROUP BY ALL""",
)

THRESHOLD_SWEEP = query(
    LABELLED_SCORES,
    """decisions AS (
    SELECT *, score > "percent" / 100 AS flagged FROM (SELECT *, unnest(range(1, 100))::INT AS "percent" FROM cases)
)""",
    select="""
SELECT model_tag, "percent",
    count(*) FILTER (flagged AND isfraud = 1) AS true_positives,
    count(*) FILTER (flagged AND isfraud = 0) AS false_positives,
    count(*) FILTER (NOT flagged AND isfraud = 1) AS false_negatives,
    count(*) FILTER (NOT flagged AND isfraud = 0) AS true_negatives,
    avg(isfraud) FILTER (flagged) AS alert_precision, avg(flagged::INT) FILTER (isfraud = 1) AS fraud_recall
FROM decisions GROUP BY ALL""",
)

EVALUATE_SAVED_MODEL = query(
    LABELLED_PAYMENTS,
    SCORED,
    """cases AS (
    SELECT p_fraud AS score, isfraud, unnest(['all', 'productcd', 'devicetype']) AS dimension,
        unnest(['all', coalesce(productcd, 'UNKNOWN'), coalesce(devicetype, 'UNKNOWN')]) AS segment
    FROM scored
)""",
    _auc_sql("dimension, segment"),
    select="""
SELECT dimension, segment, count(*) AS row_count, count(*) FILTER (isfraud = 1) AS frauds,
    count(*) FILTER (score > 0.5 AND isfraud = 1) AS true_positives,
    count(*) FILTER (score > 0.5 AND isfraud = 0) AS false_positives, pr_auc
FROM cases JOIN areas USING (dimension, segment) GROUP BY ALL""",
)

STAGED_MODEL_LOSS = query(
    LABELLED_PAYMENTS,
    SCORED,
    """staged AS (
    SELECT tree_no + 1 AS trees, isfraud, sum(output) OVER (PARTITION BY row_id ORDER BY tree_no) AS margin
    FROM reached JOIN payments USING (row_id)
)""",
    select="""
SELECT trees, count(margin) AS row_count, avg(ln(1 + exp(-2 * (2 * isfraud - 1) * margin))) AS log_loss,
    count(*) FILTER (margin > 0) AS flagged, count(*) FILTER (margin > 0 AND isfraud = 1) AS true_positives
FROM (SELECT DISTINCT tree_no + 1 AS trees FROM model_nodes) LEFT JOIN staged USING (trees) GROUP BY trees""",
)
