"""DuckDB reference queries that the tests compare with the output of the models and jobs."""

CALENDAR_SQL = """
SELECT DATE '2000-01-01' + CAST(n AS INTEGER) AS date_day
FROM range(DATE '2027-01-01' - DATE '2000-01-01') AS days(n)
"""

ORDER_STATES_SQL = "('placed', 'shipped', 'completed', 'returned', 'return_pending')"
PAYMENT_METHODS_SQL = "('credit_card', 'coupon', 'bank_transfer', 'gift_card')"

STAGED_CUSTOMERS_SQL = """
SELECT id AS customer_id, first_name, last_name,
       md5(coalesce(first_name, '<null>') || '-' || coalesce(last_name, '<null>')) AS surr_col
FROM raw_customers
"""

STAGED_ORDERS_SQL = """
SELECT id AS order_id, user_id AS customer_id, order_date, state FROM raw_orders
"""

STAGED_PAYMENTS_SQL = """
SELECT id AS payment_id, order_id, payment_method, state, created AS created_at,
       CAST(amount * 0.01 AS DECIMAL(24, 6)) AS amount,
       CAST(if(payment_method = 'coupon', 0.05, 0) AS DECIMAL(10, 2)) AS discount_percent
FROM raw_payment
"""

CUSTOMER_DIMENSION_SQL = """
SELECT c.id AS customer_id, c.first_name, c.last_name,
       (SELECT min(order_date) FROM raw_orders WHERE user_id = c.id) AS first_order_date,
       (SELECT max(order_date) FROM raw_orders WHERE user_id = c.id) AS most_recent_order_date,
       (SELECT count(o.id) FROM raw_orders o WHERE user_id = c.id) AS number_of_orders
FROM raw_customers c
"""

ORDER_FACTS_SQL = f"""
SELECT o.*, payment_id, payment_method, amount, created_at, discount_percent
FROM ({STAGED_ORDERS_SQL}) o LEFT JOIN ({STAGED_PAYMENTS_SQL}) p USING (order_id)
"""

REPORT_ROWS_SQL = f"""
SELECT order_id, customer_id, first_name, last_name, order_date, state, payment_id, payment_method,
       CAST(amount * 3 AS DECIMAL(16, 2)) AS amount, created_at,
       first_order_date, most_recent_order_date
FROM ({ORDER_FACTS_SQL}) LEFT JOIN ({CUSTOMER_DIMENSION_SQL}) USING (customer_id)
"""

PUBLISHED_REPORT_SQL = f"""
SELECT * FROM ({REPORT_ROWS_SQL}) WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
"""

REVENUE_COPY_SQL = "SELECT * FROM revenue"

ORDER_NOTICES_COPY_SQL = "SELECT * FROM trigger_new_orders"

DAILY_AUDIT_SQL = f"""
WITH days AS (
    SELECT order_date, count(*) AS total_rows,
           count(*) FILTER (order_id IS NULL OR customer_id IS NULL
                            OR state NOT IN {ORDER_STATES_SQL}
                            OR payment_method NOT IN {PAYMENT_METHODS_SQL}) AS bad_rows,
           count(*) FILTER (order_id IS NOT NULL AND customer_id IS NOT NULL) AS keyed_rows
    FROM ({REPORT_ROWS_SQL}) GROUP BY order_date
)
SELECT order_date, total_rows, bad_rows,
       if(order_date IS NULL OR bad_rows * 10 > total_rows, 'held', 'published') AS status,
       if(status = 'held', 0, keyed_rows) AS published_rows
FROM days
"""

BUILD_OUTCOMES_SQL = f"""
SELECT model, materialized, if(row_count IS NULL, 'error', 'success') AS status, row_count
FROM (VALUES
    ('stg_customers', 'view', (SELECT count(*) FROM raw_customers)),
    ('stg_orders', 'view', (SELECT count(*) FROM raw_orders)),
    ('stg_payments', 'view', (SELECT count(*) FROM raw_payment)),
    ('dim_customers', 'view', (SELECT count(*) FROM raw_customers)),
    ('descendent', 'view', (SELECT count(*) FROM revenue)),
    ('downstream_orders', 'view', (SELECT count(*) FROM trigger_new_orders)),
    ('time_spine', 'table', (SELECT count(*) FROM ({CALENDAR_SQL}))),
    ('trigger_new_orders', 'table', 2),
    ('fct_orders', 'table', (SELECT count(*) FROM ({ORDER_FACTS_SQL}))),
    ('order_analytics', 'table', (
        SELECT count(*) FROM ({REPORT_ROWS_SQL})
        HAVING count(order_id) = count(*) AND count(customer_id) = count(*)))
) AS models(model, materialized, row_count)
"""

FRESHER_MODELS_SQL = """
WITH loads AS (
    SELECT 'orders' AS source, _etl_loaded_at AS loaded FROM raw_orders
    UNION ALL SELECT 'payments', _batched_at FROM raw_payment
    UNION ALL SELECT 'revenue', load_timestamp FROM revenue
    UNION ALL SELECT 'notices', order_date FROM trigger_new_orders
), lineage(model, source) AS (VALUES
    ('stg_customers', NULL), ('stg_orders', 'orders'), ('dim_customers', 'orders'),
    ('stg_payments', 'payments'), ('fct_orders', 'orders'), ('fct_orders', 'payments'),
    ('order_analytics', 'orders'), ('order_analytics', 'payments'),
    ('descendent', 'revenue'), ('downstream_orders', 'notices')
)
SELECT model, count(*) FILTER (loaded > TIMESTAMP '2024-01-31') > 0 AS selected,
       count(*) FILTER (loaded > TIMESTAMP '2024-01-31') AS new_source_rows,
       max(loaded) AS newest_load
FROM lineage LEFT JOIN loads USING (source) GROUP BY model
"""

# Expected materialization and reference query for each model in the catalog.
_CATALOG = {
    "stg_customers": ("view", STAGED_CUSTOMERS_SQL),
    "stg_orders": ("view", STAGED_ORDERS_SQL),
    "stg_payments": ("view", STAGED_PAYMENTS_SQL),
    "dim_customers": ("view", CUSTOMER_DIMENSION_SQL),
    "descendent": ("view", REVENUE_COPY_SQL),
    "downstream_orders": ("view", ORDER_NOTICES_COPY_SQL),
    "time_spine": ("table", CALENDAR_SQL),
    "trigger_new_orders": (
        "table",
        "SELECT unnest([1, 2]) AS id, localtimestamp AS order_date",
    ),
    "fct_orders": ("table", ORDER_FACTS_SQL),
    "order_analytics": ("table", PUBLISHED_REPORT_SQL),
}

CATALOG_COLUMNS_SQL = " UNION ALL ".join(f"""
    SELECT '{model}' AS model, column_name, '{materialized}' AS materialized,
           CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type) END AS data_type,
           row_count, row_count - filled AS null_count
    FROM (DESCRIBE {query}) JOIN (
        UNPIVOT (SELECT count(COLUMNS(*)), count(*) AS row_count FROM ({query}))
        ON COLUMNS(* EXCLUDE row_count) INTO NAME column_name VALUE filled
    ) USING (column_name)
    """ for model, (materialized, query) in _CATALOG.items())
