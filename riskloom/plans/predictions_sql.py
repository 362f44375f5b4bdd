"""The results of :mod:`riskloom.plans.predictions` in DuckDB SQL."""

from riskloom.plans.dataset_sql import (
    EVENT_PAYMENTS,
    HISTORY,
    SCORED,
    TEST_PAYMENTS,
    query,
)

_LATEST_PREDICTIONS = f"""{HISTORY},
current_rows AS (
    SELECT transactionid, model_tag, scored_at, (score > 0.5)::DOUBLE AS prediction, score AS p_fraud,
        count(*) OVER (PARTITION BY transactionid) AS stored_rows
    FROM history
    QUALIFY row_number() OVER (
        PARTITION BY transactionid ORDER BY score IS NULL, scored_at DESC, score DESC, model_tag DESC) = 1
)"""

SCORE_BATCH = query(
    TEST_PAYMENTS,
    SCORED,
    select="SELECT transactionid, margin, 1 - p_fraud AS p_normal, p_fraud, prediction FROM scored",
)

EXPLAIN_ALERTS = query(
    EVENT_PAYMENTS,
    SCORED,
    """contributions AS (
    SELECT row_id, parent.column_name, sum(parent.tree_weight * (child.node_value - parent.node_value)) AS contribution
    FROM walk JOIN model_nodes child USING (node_path) JOIN model_nodes parent ON parent.node_path = walk.node_path[:-2]
    GROUP BY ALL HAVING contribution > 0.000001
)""",
    select="""
SELECT msg_partition, msg_offset,
    row_number() OVER (PARTITION BY row_id ORDER BY contribution DESC, column_name)::INT AS reason_no,
    transactionid, column_name, contribution
FROM scored JOIN contributions USING (row_id) WHERE p_fraud > 0.5 QUALIFY reason_no <= 3""",
)

TABLE_SCAN = """
SELECT transactionid, prediction, probability[1] AS p_normal, probability[2] AS p_fraud, model_tag, scored_at
FROM score_history"""

PREVIEW_ROWS = """
SELECT row_number() OVER (ORDER BY transactionid, probability[2] NULLS LAST, prediction NULLS LAST)::INT AS row_no,
    transactionid, prediction, probability[2] AS p_fraud
FROM score_history QUALIFY row_no <= 20"""

COMPACT_PREDICTIONS = query(_LATEST_PREDICTIONS, select="SELECT * FROM current_rows")

BACKFILL_PREDICTIONS = query(
    TEST_PAYMENTS,
    SCORED,
    _LATEST_PREDICTIONS,
    "rescored AS (SELECT transactionid, max(p_fraud) AS new_score FROM scored GROUP BY ALL)",
    select="""
SELECT transactionid, coalesce(c.p_fraud, new_score) AS p_fraud,
    CASE WHEN stored_rows IS NULL THEN 'inserted' WHEN c.p_fraud IS NULL AND new_score IS NOT NULL THEN 'repaired'
        ELSE 'kept' END AS outcome
FROM current_rows c FULL JOIN rescored USING (transactionid)""",
)
