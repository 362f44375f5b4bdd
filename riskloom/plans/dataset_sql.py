"""Shared DuckDB common table expressions (CTEs) for building the reference queries.

They favour clarity over performance: wide rows are unpivoted to one string per cell, and trees
are traversed node by node.
"""


def query(*ctes: str, select: str) -> str:
    return "WITH RECURSIVE " + ",\n".join(ctes) + "\n" + select


def key_hash_sql(salt: str) -> str:
    return f"('0x' || substr(md5('{salt}:' || transactionid), 1, 8))::BIGINT"


def key_hash_fraction_sql(salt: str) -> str:
    return f"{key_hash_sql(salt)} / 4294967296"


SPLIT = f"if({key_hash_fraction_sql('42')} < 0.8, 'train', 'test')"

COLUMNS = """input_columns AS (
    SELECT table_name, column_name, (ordinal_position - 1)::INT AS column_no,
        CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' ELSE lower(data_type) END AS data_type
    FROM information_schema.columns
    WHERE table_name IN ('train_transaction', 'train_identity', 'test_transaction', 'test_identity')
), types AS (SELECT DISTINCT column_name, data_type FROM input_columns)"""


def _unpivot_sql(numbered_rows: str) -> str:
    """Build SQL that unpivots each cell to a string ``value`` and a ``number`` (null for string columns and NaN)."""
    return f"""
    SELECT row_id, column_name, data_type, value,
        if(data_type = 'string', NULL, nullif(TRY_CAST(value AS DOUBLE), 'nan'::DOUBLE)) AS number
    FROM (SELECT row_id, COLUMNS(* EXCLUDE (row_id))::VARCHAR FROM {numbered_rows})
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
    JOIN types USING (column_name)"""


def input_cells(*tables: str) -> str:
    row_number_template = "(SELECT row_number() OVER () AS row_id, * FROM {})"
    subqueries = [
        f"SELECT '{table}' AS table_name, * FROM ({_unpivot_sql(row_number_template.format(table))})"
        for table in tables
    ]
    return f"input_cells AS ({' UNION ALL '.join(subqueries)})"


RETAINED_COLUMNS = f"""{input_cells("train_transaction", "train_identity")},
kept AS (
    SELECT table_name, column_name, column_no, c.data_type, count(value) AS non_null
    FROM input_columns c LEFT JOIN input_cells USING (table_name, column_name)
    WHERE table_name LIKE 'train%'
    GROUP BY ALL
    HAVING count(value) * 10 >= count(row_id) OR column_name IN ('transactionid', 'isfraud')
), slots AS (
    SELECT *, (row_number() OVER (ORDER BY data_type = 'string', table_name DESC, column_no) - 1)::INT AS slot
    FROM kept WHERE column_name NOT IN ('transactionid', 'isfraud')
)"""


def _join_sql(period: str) -> str:
    return f"SELECT * FROM {period}_transaction JOIN {period}_identity USING (transactionid)"


def _payments_sql(source_sql: str) -> str:
    return f"""{COLUMNS},
payments AS MATERIALIZED (SELECT row_number() OVER () AS row_id, * FROM ({source_sql})),
cells AS ({_unpivot_sql("payments")})"""


TRAIN_PAYMENTS = _payments_sql(_join_sql("train"))
TEST_PAYMENTS = _payments_sql(_join_sql("test"))
LABELLED_PAYMENTS = _payments_sql(_join_sql("train") + " WHERE isfraud IN (0, 1)")
ALL_PAYMENTS = _payments_sql(
    f"SELECT 'train' AS period, * FROM ({_join_sql('train')}) "
    f"UNION ALL BY NAME SELECT 'test' AS period, * FROM ({_join_sql('test')})"
)

CSV_LINES = f"""{COLUMNS},
split_lines AS MATERIALIZED (
    SELECT row_number() OVER () AS line_id, *, list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda field: nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')) AS fields
    FROM csv_lines
), lines AS (
    SELECT l.*, h.fields AS header, len(l.fields) = len(h.fields) AS whole,
        if(regexp_full_match(l.fields[1], '-?[0-9]+'), TRY_CAST(l.fields[1] AS BIGINT), NULL) AS transactionid
    FROM split_lines l JOIN split_lines h ON h.file_name = l.file_name AND h.line_no = 0
    WHERE l.line_no > 0
), line_fields AS (
    SELECT *, regexp_full_match(raw, '-?[0-9]+') AS is_integer,
        CASE WHEN data_type = 'string'
            OR data_type = 'double' AND TRY_CAST(raw AS DOUBLE) IS NOT NULL
            OR data_type = 'bigint' AND is_integer AND TRY_CAST(raw AS BIGINT) IS NOT NULL
            OR data_type = 'int' AND is_integer AND TRY_CAST(raw AS INT) IS NOT NULL THEN raw END AS value
    FROM (SELECT line_id, feed, unnest(header) AS column_name, unnest(fields) AS raw,
            unnest(range(len(header))) AS column_no FROM lines WHERE whole)
    JOIN types USING (column_name)
)"""

CSV_PAYMENTS = f"""{CSV_LINES},
payments AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, transactionid, [t.line_id, i.line_id] AS line_ids
    FROM lines t JOIN lines i USING (transactionid)
    WHERE t.feed = 'transaction' AND i.feed = 'identity' AND t.whole AND i.whole
), cells AS (
    SELECT row_id, column_name, raw, value, nullif(TRY_CAST(value AS DOUBLE), 'nan'::DOUBLE) AS number
    FROM (SELECT row_id, unnest(line_ids) AS line_id FROM payments) JOIN line_fields USING (line_id)
    WHERE (feed, column_name) <> ('identity', 'transactionid')
)"""

MESSAGES = """messages AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, *,
        if(json_valid(decoded) AND regexp_matches(decoded, '^[[:space:]]*[{]'), decoded, NULL) AS body,
        if(json_type(body, '$.transactionid') IN ('BIGINT', 'UBIGINT'),
            TRY_CAST(body ->> 'transactionid' AS BIGINT), NULL) AS transactionid
    FROM (SELECT *, TRY(decode(msg_value)) AS decoded FROM payment_messages)
)"""

EVENT_CELLS = """members AS (
    SELECT row_id, unnest(json_keys(body)) AS column_name, unnest(json_extract(body, '$.*')) AS member FROM payments
), cells AS (
    SELECT row_id, column_name, coalesce(member::VARCHAR IN ('null', 'NaN'), true) AS is_empty,
        CASE WHEN is_empty THEN NULL
            WHEN data_type = 'string' THEN member ->> '$'
            WHEN data_type = 'double' AND json_type(member) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN member::VARCHAR
            WHEN json_type(member) NOT IN ('BIGINT', 'UBIGINT') THEN NULL
            WHEN data_type = 'int' THEN TRY_CAST(member::VARCHAR AS INT)::VARCHAR
            ELSE TRY_CAST(member::VARCHAR AS BIGINT)::VARCHAR END AS value,
        TRY_CAST(value AS DOUBLE) AS number
    FROM (SELECT row_id, unnest((SELECT list(column_name) FROM model_features)) AS column_name FROM payments)
    JOIN model_features USING (column_name) LEFT JOIN members USING (row_id, column_name)
)"""

EVENT_PAYMENTS = f"""{MESSAGES},
payments AS (SELECT * FROM messages WHERE transactionid IS NOT NULL),
{EVENT_CELLS}"""

ENCODED = """encoded AS MATERIALIZED (
    SELECT row_id, column_name, slot, f.data_type = 'string' AND known.code IS NULL AS unseen,
        if(f.data_type = 'string', coalesce(known.code, f.size), coalesce(number, fill_value))::DOUBLE AS x
    FROM (SELECT row_id, column_name, number, coalesce(value, 'UNKNOWN') AS category FROM cells)
    JOIN (SELECT * EXCLUDE (categories), len(categories) AS size FROM model_features) f USING (column_name)
    LEFT JOIN (SELECT column_name, unnest(categories) AS category, unnest(range(len(categories))) AS code
        FROM model_features) known USING (column_name, category)
)"""

SCORED = f"""{ENCODED},
walk(row_id, node_path) AS (
    SELECT row_id, unnest((SELECT list(node_path) FROM model_nodes WHERE node_path LIKE '%:')) FROM payments
    UNION ALL
    SELECT row_id, node_path || if(if(node_kind = 'numeric', x <= threshold, list_contains(left_codes, x)), 'L', 'R')
    FROM walk JOIN model_nodes USING (node_path) JOIN encoded USING (row_id, column_name)
    WHERE node_kind <> 'leaf'
), reached AS MATERIALIZED (
    SELECT row_id, tree_no, node_path, tree_weight * node_value AS output
    FROM walk JOIN model_nodes USING (node_path) WHERE node_kind = 'leaf'
), margins AS (
    SELECT row_id, list_reduce(list(output ORDER BY tree_no), lambda total, next: total + next) AS margin
    FROM reached GROUP BY row_id
), scored AS (
    SELECT *, 1 / (1 + exp(-2 * margin)) AS p_fraud, (p_fraud > 0.5)::DOUBLE AS prediction
    FROM payments JOIN margins USING (row_id)
)"""

HISTORY = """history AS (
    SELECT *, scored_at::DATE AS score_date, if(probability[2] BETWEEN 0 AND 1, probability[2], NULL) AS score
    FROM score_history
)"""


def pivot_value_sql(name: str, data_type: str, source_col: str = "value") -> str:
    """Build a SQL aggregate that pivots a row's named cell back into a typed column."""
    return f"max({source_col}) FILTER (column_name = '{name}')::{data_type} AS {name}"
