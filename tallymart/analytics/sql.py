"""What the reports return, in plain DuckDB SQL. The tests compare the two."""

from tallymart.plans.sql import (
    CALENDAR_SQL,
    ORDER_FACTS_SQL,
    PAYMENT_METHODS_SQL,
    REPORT_ROWS_SQL,
)
from tallymart.sources.sql import (
    CURRENT_ORDERS_SQL,
    CURRENT_PAYMENTS_SQL,
    CURRENT_REVENUE_SQL,
)

_MONTHLY_REPORT = f"""
SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS order_month FROM ({REPORT_ROWS_SQL})
"""

DAILY_ORDERS_SQL = f"""
SELECT date_day, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
       count(DISTINCT order_id) FILTER (state IN ('returned', 'return_pending')) AS returned_orders,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(26, 2)) AS amount
FROM ({CALENDAR_SQL}) LEFT JOIN ({REPORT_ROWS_SQL}) ON order_date = date_day
GROUP BY date_day
"""

CUMULATIVE_REVENUE_SQL = f"""
WITH days AS (
    SELECT date_day, coalesce(sum(amount), 0) AS amount
    FROM ({CALENDAR_SQL}) LEFT JOIN ({REPORT_ROWS_SQL}) ON created_at = date_day
    GROUP BY date_day
), sums AS (
    SELECT date_day, amount,
           sum(amount) OVER (ORDER BY date_day ROWS 6 PRECEDING) AS last_7_days,
           sum(amount) OVER (ORDER BY date_day ROWS 27 PRECEDING) AS last_28_days,
           sum(amount) OVER (PARTITION BY date_trunc('month', date_day) ORDER BY date_day)
               AS month_to_date,
           sum(amount) OVER (ORDER BY date_day) AS running_total,
           (SELECT amount FROM days e WHERE e.date_day = d.date_day - 364) AS year_ago
    FROM days d
)
SELECT date_day, CAST(COLUMNS(* EXCLUDE (date_day)) AS DECIMAL(26, 2)) FROM sums
"""

ACTIVE_CUSTOMERS_SQL = f"""
SELECT date_day,
       count(DISTINCT user_id) FILTER (order_date = date_day) AS active_1,
       count(DISTINCT user_id) FILTER (order_date > date_day - 7) AS active_7,
       count(DISTINCT user_id) AS active_28
FROM ({CALENDAR_SQL}) LEFT JOIN raw_orders ON order_date BETWEEN date_day - 27 AND date_day
GROUP BY date_day
"""

STANDING_ORDERS_SQL = f"""
WITH loads AS (
    SELECT id, _etl_loaded_at AS loaded, min(state) AS state FROM raw_orders
    WHERE id IS NOT NULL AND _etl_loaded_at IS NOT NULL GROUP BY ALL
), stays AS (
    SELECT state, CAST(loaded AS DATE) AS since,
           lead(CAST(loaded AS DATE), 1, DATE '9999-01-01') OVER (PARTITION BY id ORDER BY loaded)
               AS until
    FROM loads
)
SELECT date_day, state, count(*) AS orders
FROM ({CALENDAR_SQL}) JOIN stays ON since <= date_day AND date_day < until
WHERE date_day <= '2024-01-31' GROUP BY ALL
"""

RETURNS_SQL = f"""
SELECT order_month, payment_method, count(DISTINCT order_id) AS orders,
       count(DISTINCT order_id) FILTER (state = 'returned') AS returned_orders,
       count(DISTINCT order_id) FILTER (state IN ('returned', 'return_pending')) - returned_orders
           AS pending_orders,
       (returned_orders + pending_orders) / nullif(orders, 0) AS return_rate,
       CAST(coalesce(sum(amount) FILTER (state = 'returned' AND amount > 0), 0) AS DECIMAL(26, 2))
           AS returned_amount
FROM ({_MONTHLY_REPORT}) GROUP BY order_month, payment_method
"""

METRICS_CUBE_SQL = f"""
SELECT CAST(grouping(order_month, state, payment_method) AS INTEGER) AS rolled_up,
       order_month, state, payment_method, count(*) AS report_rows,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
       CAST(sum(amount) AS DECIMAL(26, 2)) AS amount
FROM ({_MONTHLY_REPORT}) GROUP BY CUBE (order_month, state, payment_method)
"""

NEW_AND_RETURNING_SQL = f"""
WITH known AS (
    SELECT *, order_month = date_trunc('month', first_order_date) AS is_new FROM ({_MONTHLY_REPORT})
    WHERE order_date IS NOT NULL AND customer_id IN (SELECT id FROM raw_customers)
), months AS (
    SELECT order_month,
           count(DISTINCT customer_id) FILTER (is_new) AS new_customers,
           count(DISTINCT customer_id) FILTER (NOT is_new) AS returning_customers,
           CAST(coalesce(sum(amount) FILTER (is_new), 0) AS DECIMAL(26, 2)) AS new_amount,
           CAST(coalesce(sum(amount) FILTER (NOT is_new), 0) AS DECIMAL(26, 2)) AS returning_amount,
           coalesce(sum(amount), 0) AS total
    FROM known GROUP BY order_month
)
SELECT m.* EXCLUDE (total), CAST((m.total - p.total) / nullif(p.total, 0) AS DOUBLE) AS growth
FROM months m LEFT JOIN months p ON p.order_month = m.order_month - INTERVAL 1 MONTH
"""

TOP_CUSTOMERS_SQL = f"""
WITH sums AS (
    SELECT order_month, customer_id, CAST(sum(amount) AS DECIMAL(26, 2)) AS amount
    FROM ({_MONTHLY_REPORT})
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND amount IS NOT NULL GROUP BY ALL
)
SELECT order_month,
       CAST(row_number() OVER (PARTITION BY order_month ORDER BY amount DESC, customer_id)
            AS INTEGER) AS "position",
       customer_id, amount,
       CAST(amount / nullif(sum(amount) OVER (PARTITION BY order_month), 0) AS DOUBLE)
           AS month_share
FROM sums QUALIFY "position" <= 10
"""

COHORT_RETENTION_SQL = """
WITH orders AS (
    SELECT user_id, order_date,
           CAST(date_trunc('month', min(order_date) OVER (PARTITION BY user_id)) AS DATE)
               AS cohort_month
    FROM raw_orders WHERE order_date IS NOT NULL AND user_id IN (SELECT id FROM raw_customers)
), cohorts AS (
    SELECT cohort_month, count(DISTINCT user_id) AS cohort_size FROM orders GROUP BY cohort_month
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, order_date) AS INTEGER) AS months_since,
       count(DISTINCT user_id) AS active_customers, cohort_size,
       count(DISTINCT user_id) / cohort_size AS retention
FROM orders JOIN cohorts USING (cohort_month) GROUP BY cohort_month, months_since, cohort_size
"""

VALUE_SCORES_SQL = f"""
WITH customers AS (
    SELECT user_id AS customer_id,
           CAST(DATE '2024-01-31' - max(order_date) AS INTEGER) AS recency_days,
           count(DISTINCT o.id) AS orders,
           CAST(coalesce(sum(amount * 0.01), 0) AS DECIMAL(26, 2)) AS lifetime_amount
    FROM ({CURRENT_ORDERS_SQL}) o
    LEFT JOIN ({CURRENT_PAYMENTS_SQL}) p ON p.order_id = o.id AND p.state = 'completed'
    WHERE user_id IS NOT NULL AND order_date <= '2024-01-31' GROUP BY user_id
), worse AS (
    SELECT *, count(*) OVER () AS n,
           rank() OVER (ORDER BY recency_days DESC) - 1 AS recency_score,
           rank() OVER (ORDER BY orders) - 1 AS frequency_score,
           rank() OVER (ORDER BY lifetime_amount) - 1 AS amount_score
    FROM customers
)
SELECT customer_id, recency_days, orders, lifetime_amount,
       CAST(1 + 5 * COLUMNS('_score') // n AS INTEGER)
FROM worse
"""

SCALED_AMOUNTS_SQL = """
SELECT id AS payment_id, CAST(amount * 0.01 AS DECIMAL(24, 6)) AS dollars,
       CAST(amount * 0.03 AS DECIMAL(16, 2)) AS amount_2,
       CAST(round(amount * 0.03, 1) AS DECIMAL(16, 1)) AS amount_1,
       CAST(round(amount * 0.03, 0) AS DECIMAL(16, 0)) AS amount_0
FROM raw_payment
"""

PAYMENT_PIVOT_SQL = f"""
WITH cents AS (
    SELECT o.id AS order_id, user_id AS customer_id, count(p.id) AS payment_count,
           sum(amount) FILTER (payment_method = 'credit_card') AS credit_card_amount,
           sum(amount) FILTER (payment_method = 'coupon') AS coupon_amount,
           sum(amount) FILTER (payment_method = 'bank_transfer') AS bank_transfer_amount,
           sum(amount) FILTER (payment_method = 'gift_card') AS gift_card_amount,
           sum(amount) FILTER ((payment_method IN {PAYMENT_METHODS_SQL}) IS NOT TRUE)
               AS other_amount,
           sum(amount) AS total_amount
    FROM ({CURRENT_ORDERS_SQL}) o
    LEFT JOIN ({CURRENT_PAYMENTS_SQL}) p ON p.order_id = o.id AND p.state = 'completed'
    GROUP BY o.id, user_id
)
SELECT order_id, customer_id, payment_count,
       CAST(coalesce(COLUMNS('_amount'), 0) * 0.01 AS DECIMAL(26, 2))
FROM cents
"""

DISCOUNT_COST_SQL = f"""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
       count(*) FILTER (payment_method = 'coupon') AS coupon_payments,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(26, 2)) AS gross_amount,
       CAST(coalesce(sum(amount * discount_percent), 0) AS DECIMAL(28, 4)) AS discount_amount,
       CAST(gross_amount - discount_amount AS DECIMAL(28, 4)) AS net_amount
FROM ({ORDER_FACTS_SQL}) GROUP BY order_month
"""

RECONCILIATION_SQL = f"""
WITH paid AS (
    SELECT order_id, CAST(sum(coalesce(amount, 0) * 0.01) AS DECIMAL(26, 2)) AS paid_amount
    FROM ({CURRENT_PAYMENTS_SQL}) WHERE state = 'completed' GROUP BY order_id
), booked AS (
    SELECT order_id, CAST(sum(coalesce(amount, 0)) AS DECIMAL(26, 2)) AS booked_amount
    FROM ({CURRENT_REVENUE_SQL}) WHERE is_deleted IS NOT TRUE GROUP BY order_id
)
SELECT order_id,
       CASE WHEN booked_amount IS NULL THEN 'only_paid' WHEN paid_amount IS NULL THEN 'only_booked'
            ELSE 'differs' END AS status,
       paid_amount, booked_amount,
       CAST(coalesce(paid_amount, 0) - coalesce(booked_amount, 0) AS DECIMAL(26, 2)) AS difference
FROM paid FULL JOIN booked USING (order_id)
WHERE order_id IS NOT NULL AND paid_amount IS DISTINCT FROM booked_amount
"""

DUPLICATE_CHARGES_SQL = f"""
SELECT id AS payment_id,
       min(id) OVER (PARTITION BY order_id, payment_method, amount, created) AS original_payment_id,
       order_id, created AS created_at, CAST(amount * 0.01 AS DECIMAL(24, 2)) AS amount
FROM ({CURRENT_PAYMENTS_SQL})
WHERE state = 'completed' AND amount > 0
  AND order_id IS NOT NULL AND payment_method IS NOT NULL AND created IS NOT NULL
QUALIFY id <> original_payment_id
"""

RECOVERIES_SQL = f"""
WITH payments AS ({CURRENT_PAYMENTS_SQL})
SELECT DISTINCT ON (f.id) f.id AS payment_id, f.order_id, f.created AS failed_on,
       s.id AS recovery_payment_id, CAST(s.created - f.created AS INTEGER) AS days_to_recover
FROM (FROM payments WHERE state = 'failed') f
LEFT JOIN (FROM payments WHERE state = 'completed' AND amount > 0) s
  ON s.order_id = f.order_id AND (s.created > f.created OR (s.created = f.created AND s.id > f.id))
ORDER BY f.id, s.created, s.id
"""

REFUND_OVERRUNS_SQL = f"""
SELECT id AS payment_id, order_id, created AS created_at,
       CAST(amount * 0.01 AS DECIMAL(24, 2)) AS amount,
       CAST(sum(p.amount * 0.01) OVER (PARTITION BY order_id ORDER BY created, p.amount < 0, id)
            AS DECIMAL(26, 2)) AS balance
FROM ({CURRENT_PAYMENTS_SQL}) p
WHERE state = 'completed' AND order_id IS NOT NULL AND created IS NOT NULL
QUALIFY p.amount < 0 AND balance < 0
"""

# What an order still owes lies on its newest entries.
RECEIVABLES_SQL = f"""
WITH entries AS (
    SELECT *, DATE '2024-01-31' - revenue_date AS age FROM ({CURRENT_REVENUE_SQL})
    WHERE is_deleted IS NOT TRUE AND order_id IS NOT NULL AND (age < 0) IS NOT TRUE
), paid AS (
    SELECT order_id, sum(coalesce(amount, 0)) * 0.01 AS paid FROM ({CURRENT_PAYMENTS_SQL})
    WHERE state = 'completed' AND (created > '2024-01-31') IS NOT TRUE GROUP BY order_id
), balances AS (
    SELECT *, sum(amount) OVER (PARTITION BY order_id) - coalesce(paid, 0) AS balance,
           sum(greatest(amount, 0)) OVER (
               PARTITION BY order_id ORDER BY age NULLS LAST, revenue_id) - amount AS newer
    FROM entries LEFT JOIN paid USING (order_id)
)
SELECT CASE WHEN age IS NULL THEN 'undated' WHEN age <= 30 THEN '0-30'
            WHEN age <= 60 THEN '31-60' WHEN age <= 90 THEN '61-90' ELSE 'older' END AS age_band,
       count(DISTINCT order_id) AS orders,
       count(DISTINCT order_id) FILTER (paid IS NULL) AS never_paid,
       CAST(sum(least(amount, balance - newer)) AS DECIMAL(26, 2)) AS open_amount
FROM balances WHERE amount > 0 AND balance > newer GROUP BY age_band
"""

RESTATEMENTS_SQL = """
WITH loads AS (
    SELECT *, coalesce(CAST(date_trunc('month', load_timestamp) AS DATE), DATE '-infinity') AS month
    FROM revenue
), ledgers AS (
    SELECT DISTINCT ON (closed, revenue_id) *
    FROM (SELECT DISTINCT month AS closed FROM loads) JOIN loads ON month <= closed
    ORDER BY closed, revenue_id, load_timestamp DESC NULLS LAST,
             order_id, revenue_date, channel, amount, is_deleted
), booked AS (
    SELECT revenue_month, closed,
           (SELECT CAST(coalesce(sum(amount), 0) AS DECIMAL(26, 2)) FROM ledgers l
            WHERE l.closed = m.closed AND is_deleted IS NOT TRUE
              AND date_trunc('month', revenue_date) IS NOT DISTINCT FROM revenue_month) AS amount
    FROM (SELECT DISTINCT CAST(date_trunc('month', revenue_date) AS DATE) AS revenue_month, closed
          FROM (SELECT DISTINCT month AS closed FROM loads) JOIN loads ON month <= closed) m
)
SELECT revenue_month, nullif(closed, DATE '-infinity') AS load_month,
       CAST(amount - lag(amount, 1, 0) OVER (PARTITION BY revenue_month ORDER BY closed)
            AS DECIMAL(26, 2)) AS change,
       amount AS booked_amount
FROM booked QUALIFY change <> 0
"""
