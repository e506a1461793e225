"""DuckDB reference queries that the tests compare with the output of the data quality jobs."""

from tallymart.plans.sql import (
    CUSTOMER_DIMENSION_SQL,
    ORDER_STATES_SQL,
    PAYMENT_METHODS_SQL,
    REPORT_ROWS_SQL,
    STAGED_CUSTOMERS_SQL,
    STAGED_ORDERS_SQL,
    STAGED_PAYMENTS_SQL,
)

_CHECKED_CELLS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{relation}' AS relation, column_name, value
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM ({query}))
    UNPIVOT INCLUDE NULLS (value FOR column_name IN ({columns}))
    """
    for relation, query, columns in [
        ("raw_customers", "FROM raw_customers", "id"),
        ("raw_orders", "FROM raw_orders", "id"),
        ("stg_customers", STAGED_CUSTOMERS_SQL, "*"),
        ("stg_orders", STAGED_ORDERS_SQL, "*"),
        ("stg_payments", STAGED_PAYMENTS_SQL, "*"),
        (
            "dim_customers",
            CUSTOMER_DIMENSION_SQL,
            "customer_id, first_name, last_name, number_of_orders",
        ),
    ]
)

_KEY_COUNTS_SQL = f"""
SELECT relation, column_name, value, count(value) AS n_records FROM ({_CHECKED_CELLS_SQL})
WHERE relation || '.' || column_name IN (
    'raw_customers.id', 'raw_orders.id', 'stg_customers.customer_id', 'stg_customers.surr_col',
    'stg_orders.order_id', 'stg_payments.payment_id', 'dim_customers.customer_id')
GROUP BY ALL
"""

DUPLICATE_VALUES_SQL = f"SELECT * FROM ({_KEY_COUNTS_SQL}) WHERE n_records > 1"

PAYMENT_NULLS_SQL = " UNION ALL ".join(
    f"SELECT '{column}' AS column_name, * FROM ({STAGED_PAYMENTS_SQL}) WHERE {column} IS NULL"
    for column in (
        "payment_id order_id payment_method state created_at amount discount_percent".split()
    )
)

UNLISTED_VALUES_SQL = f"""
WITH report AS ({REPORT_ROWS_SQL})
SELECT 'state' AS column_name, state AS value, count(*) AS n_records
FROM report WHERE state NOT IN {ORDER_STATES_SQL} GROUP BY state
UNION ALL
SELECT 'payment_method', payment_method, count(*)
FROM report WHERE payment_method NOT IN {PAYMENT_METHODS_SQL} GROUP BY payment_method
"""

NEGATIVE_TOTALS_SQL = f"""
SELECT order_id, CAST(sum(amount) AS DECIMAL(26, 2)) AS total_amount
FROM ({REPORT_ROWS_SQL}) GROUP BY order_id HAVING sum(amount) < 0
"""

CHECK_RESULTS_SQL = f"""
SELECT *, if(failures = 0, 'pass', 'fail') AS status FROM (
    SELECT relation, 'unique' AS check_name, column_name,
           count(*) FILTER (n_records > 1) AS failures
    FROM ({_KEY_COUNTS_SQL}) GROUP BY relation, column_name
    UNION ALL
    SELECT relation, 'not_null', column_name, count(*) - count(value)
    FROM ({_CHECKED_CELLS_SQL}) GROUP BY relation, column_name
    UNION ALL
    SELECT 'order_analytics', 'accepted_values', column_name, count(value)
    FROM (VALUES ('state'), ('payment_method')) AS checked(column_name)
    LEFT JOIN ({UNLISTED_VALUES_SQL}) USING (column_name) GROUP BY column_name
    UNION ALL
    SELECT 'order_analytics', 'positive_amount', 'amount', count(*) FROM ({NEGATIVE_TOTALS_SQL})
)
"""

ORPHAN_IDS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{child}' AS relation, '{foreign_key}' AS column_name, {foreign_key} AS missing_id,
           count(*) AS n_records
    FROM {child} c
    WHERE {foreign_key} IS NOT NULL AND NOT EXISTS (FROM {parent} p WHERE p.{parent_key} = c.{foreign_key})
    GROUP BY {foreign_key}
    """
    for child, foreign_key, parent, parent_key in [
        ("raw_orders", "user_id", "raw_customers", "id"),
        ("raw_payment", "order_id", "raw_orders", "id"),
        ("claims", "patient_id", "patients", "patient_id"),
        ("claims", "provider_id", "providers", "provider_id"),
    ]
)

SOURCE_FRESHNESS_SQL = """
SELECT source_name, max_loaded_at,
       (epoch_us(TIMESTAMP '2024-01-31 12:00:00') - epoch_us(max_loaded_at)) // 1000000
           AS age_seconds,
       CAST(age_limit AS BIGINT) AS warn_after_seconds,
       if(age_seconds <= age_limit, 'pass', 'warn') AS status
FROM (
    SELECT 'raw_orders', max(_etl_loaded_at), 10000 * 86400 FROM raw_orders
    UNION ALL SELECT 'raw_payment', max(_batched_at), 10000 * 86400 FROM raw_payment
    UNION ALL SELECT 'revenue', max(load_timestamp), 6 * 3600 FROM revenue
    UNION ALL SELECT 'trigger_new_orders', max(order_date), 6 * 3600 FROM trigger_new_orders
) AS sources(source_name, max_loaded_at, age_limit)
"""

_LOADS_SQL = """
SELECT source_name, CAST(loaded AS DATE) AS load_date, business_date FROM (
    SELECT 'raw_orders', _etl_loaded_at, order_date FROM raw_orders
    UNION ALL SELECT 'raw_payment', _batched_at, created FROM raw_payment
    UNION ALL SELECT 'revenue', load_timestamp, revenue_date FROM revenue
) AS loads(source_name, loaded, business_date)
WHERE loaded IS NOT NULL
"""

LOAD_VOLUMES_SQL = f"""
WITH loads AS ({_LOADS_SQL}), days AS (
    SELECT source_name,
           CAST(unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY)) AS DATE)
               AS load_date
    FROM loads GROUP BY source_name
), counted AS (
    SELECT source_name, load_date, count(loads.load_date) AS row_count
    FROM days LEFT JOIN loads USING (source_name, load_date) GROUP BY ALL
), compared AS (
    SELECT *, (SELECT if(count(*) = 4, avg(e.row_count), NULL) FROM counted e
               WHERE e.source_name = c.source_name
                 AND c.load_date - e.load_date IN (7, 14, 21, 28)) AS baseline
    FROM counted c
)
SELECT *, CASE WHEN baseline IS NULL THEN NULL WHEN row_count > 2 * baseline THEN 'high'
               WHEN 2 * row_count < baseline THEN 'low' ELSE 'normal' END AS status
FROM compared
"""

LOAD_LAGS_SQL = f"""
WITH lags AS (
    SELECT source_name, CAST(date_trunc('month', load_date) AS DATE) AS load_month,
           CAST(load_date - business_date AS INTEGER) AS days
    FROM ({_LOADS_SQL}) WHERE business_date IS NOT NULL
), ranked AS (
    SELECT *, 100 * row_number() OVER (PARTITION BY source_name, load_month ORDER BY days) AS place,
           count(*) OVER (PARTITION BY source_name, load_month) AS n
    FROM lags
)
SELECT source_name, load_month, count(*) AS row_count,
       min(days) FILTER (place >= 50 * n) AS median_days,
       min(days) FILTER (place >= 95 * n) AS p95_days,
       min(days) FILTER (place >= 99 * n) AS p99_days, max(days) AS max_days
FROM ranked GROUP BY source_name, load_month
"""

_TIMESTAMP_TO_TEXT_SQL = "strftime({}, '%Y-%m-%d %H:%M:%S.%f')"
_CAST_TO_TEXT_SQL = "CAST({} AS VARCHAR)"

COLUMN_PROFILES_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS relation, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
           (SELECT coalesce(max(n), 0)
            FROM (SELECT count({column}) AS n FROM {table} GROUP BY {column})) AS top_count,
           {cast_template.format(f"min({column})")} AS min_value,
           {cast_template.format(f"max({column})")} AS max_value
    FROM {table}
    """
    for table, columns in {
        "raw_customers": "id first_name last_name",
        "raw_orders": "id user_id order_date state _etl_loaded_at",
        "raw_payment": "id order_id payment_method state amount created _batched_at",
        "claims": "claim_id patient_id provider_id claim_amount loaded_at",
    }.items()
    for column in columns.split()
    for cast_template in [
        _TIMESTAMP_TO_TEXT_SQL if column.endswith("_at") else _CAST_TO_TEXT_SQL
    ]
)

NOTICE_GAPS_SQL = """
SELECT n.id AS order_id,
       CASE WHEN count(o.id) = 0 THEN 'missing'
            WHEN NOT bool_or(CAST(n.order_date AS DATE) = o.order_date) THEN 'other_date'
            ELSE 'loaded' END AS status,
       min(n.order_date) AS noticed_at, min(_etl_loaded_at) AS loaded_at,
       (epoch_us(loaded_at) - epoch_us(noticed_at)) // 1000000 AS lag_seconds
FROM trigger_new_orders n LEFT JOIN raw_orders o ON o.id = n.id
WHERE n.id IS NOT NULL GROUP BY n.id
"""

STATE_TRANSITIONS_SQL = """
WITH entries AS (
    SELECT id, _etl_loaded_at AS loaded, min(state) AS to_state FROM raw_orders
    WHERE id IS NOT NULL AND _etl_loaded_at IS NOT NULL GROUP BY id, _etl_loaded_at
    WINDOW loads AS (PARTITION BY id ORDER BY loaded)
    QUALIFY row_number() OVER loads = 1 OR to_state IS DISTINCT FROM lag(to_state) OVER loads
), moves AS (
    SELECT lag(to_state) OVER loads AS from_state, to_state,
           (epoch_us(loaded) - epoch_us(lag(loaded) OVER loads)) // 1000000 AS seconds,
           ['placed', 'shipped', 'completed', 'return_pending', 'returned'] AS course
    FROM entries WINDOW loads AS (PARTITION BY id ORDER BY loaded) QUALIFY seconds IS NOT NULL
)
SELECT from_state, to_state, count(*) AS moves, avg(seconds) AS mean_seconds,
       max(seconds) AS max_seconds,
       CASE sign(list_position(course, to_state) - list_position(course, from_state))
            WHEN 1 THEN 'forward' WHEN -1 THEN 'backward' ELSE 'unlisted' END AS direction
FROM moves GROUP BY from_state, to_state, course
"""

VALUE_DRIFT_SQL = """
WITH cells(source_name, column_name, loaded, value) AS (
    SELECT 'raw_orders', 'state', _etl_loaded_at, state FROM raw_orders
    UNION ALL SELECT 'raw_payment', 'payment_method', _batched_at, payment_method FROM raw_payment
    UNION ALL SELECT 'raw_payment', 'state', _batched_at, state FROM raw_payment
    UNION ALL SELECT 'revenue', 'channel', load_timestamp, channel FROM revenue
), shares AS (
    SELECT source_name, column_name, CAST(loaded AS DATE) AS load_date, value, count(*) AS n,
           n / sum(n) OVER (PARTITION BY source_name, column_name, load_date)
           - sum(n) OVER (PARTITION BY source_name, column_name, value)
             / sum(n) OVER (PARTITION BY source_name, column_name) AS excess
    FROM cells WHERE loaded IS NOT NULL GROUP BY source_name, column_name, load_date, value
)
SELECT source_name, column_name, load_date, CAST(sum(n) AS BIGINT) AS row_count,
       sum(greatest(excess, 0)) AS drift,
       first(value ORDER BY excess DESC, value NULLS FIRST) AS top_value,
       if(drift > 0.1 + 1 / sqrt(row_count), 'drifted', 'normal') AS status
FROM shares GROUP BY source_name, column_name, load_date
"""
