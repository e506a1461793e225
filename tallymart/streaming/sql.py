"""DuckDB reference queries for the final output of the streaming jobs, used by the tests."""

from tallymart.plans.sql import PAYMENT_METHODS_SQL

DISTINCT_PAYMENTS_SQL = "SELECT DISTINCT * FROM raw_payment"

DAILY_STATE_COUNTS_SQL = """
SELECT order_date, state, count(*) AS row_count, count(DISTINCT id) AS orders,
       max(_etl_loaded_at) AS last_loaded_at
FROM raw_orders WHERE order_date IS NOT NULL GROUP BY order_date, state
"""

CLOSED_DAYS_SQL = """
WITH clock AS (
    SELECT CAST(max(_etl_loaded_at) AS DATE) - 7 AS open_from
    FROM raw_orders WHERE _etl_loaded_at <= '2024-01-31 12:00:00'
), judged AS (
    SELECT *, order_date IS NULL
              OR coalesce(CAST(_etl_loaded_at AS DATE) > order_date + 7, false) AS is_late
    FROM raw_orders
)
SELECT order_date,
       CASE WHEN order_date IS NULL THEN 'undated'
            WHEN order_date < (FROM clock) THEN 'closed' ELSE 'open' END AS status,
       count(DISTINCT id) FILTER (NOT is_late) AS orders,
       count(*) FILTER (NOT is_late) AS row_count, count(*) FILTER (is_late) AS late_rows
FROM judged GROUP BY order_date
"""

UNPAID_ORDERS_SQL = """
SELECT DISTINCT id AS order_id, order_date, order_date + 7 AS due_date FROM raw_orders o
WHERE id IS NOT NULL AND order_date + 7 < '2024-01-31' AND NOT EXISTS (
    FROM raw_payment p WHERE p.order_id = o.id AND p.state = 'completed' AND p.amount > 0
                         AND p.created BETWEEN o.order_date AND o.order_date + 7)
"""

PAYMENT_CHECK_WINDOWS_SQL = f"""
SELECT time_bucket(INTERVAL 6 HOUR, _batched_at) - to_hours(6 * n) AS window_start,
       count(*) AS row_count,
       count(*) FILTER (id IS NULL OR order_id IS NULL OR payment_method IS NULL OR state IS NULL
                        OR amount IS NULL OR created IS NULL) AS null_rows,
       count(*) FILTER (payment_method NOT IN {PAYMENT_METHODS_SQL}) AS bad_method_rows
FROM (SELECT *, unnest(range(4)) AS n FROM raw_payment WHERE _batched_at IS NOT NULL)
GROUP BY window_start
"""

LOAD_SESSIONS_SQL = """
WITH loads AS (
    SELECT load_timestamp AS loaded, count(*) AS n,
           load_timestamp > lag(load_timestamp) OVER (ORDER BY load_timestamp) + INTERVAL 6 HOUR
               AS after_gap
    FROM revenue WHERE load_timestamp IS NOT NULL GROUP BY load_timestamp
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (ORDER BY loaded) AS session FROM loads
)
SELECT min(loaded) AS first_load, max(loaded) AS last_load, CAST(sum(n) AS BIGINT) AS row_count,
       (epoch_us(lead(min(loaded)) OVER (ORDER BY session)) - epoch_us(max(loaded))) // 1000000
           AS gap_seconds
FROM numbered GROUP BY session
"""
