"""Spark SQL definitions of the view models, needed to persist them in a catalog.

Each query is equivalent to the model's DataFrame function, and the tests compare the two. Names
in braces are placeholders for sources or upstream models.
"""

from tallymart.plans.staging import COUPON_DISCOUNT

VIEW_QUERIES = {
    "stg_customers": """
        SELECT id AS customer_id, first_name, last_name,
               md5(concat(nvl(first_name, '<null>'), '-', nvl(last_name, '<null>'))) AS surr_col
        FROM {raw_customers}
    """,
    "stg_orders": """
        SELECT id AS order_id, user_id AS customer_id, order_date, state FROM {raw_orders}
    """,
    "stg_payments": f"""
        SELECT id AS payment_id, order_id, payment_method, state, created AS created_at,
               CAST(CAST(amount AS DECIMAL(19, 0)) * 0.01 AS DECIMAL(24, 6)) AS amount,
               CAST(if(payment_method = 'coupon', {COUPON_DISCOUNT}, 0) AS DECIMAL(10, 2))
                   AS discount_percent
        FROM {{raw_payment}}
    """,
    "dim_customers": """
        SELECT customer_id, first_name, last_name, first_order_date, most_recent_order_date,
               nvl(number_of_orders, 0) AS number_of_orders
        FROM {stg_customers}
        LEFT JOIN (
            SELECT customer_id, min(order_date) AS first_order_date,
                   max(order_date) AS most_recent_order_date, count(order_id) AS number_of_orders
            FROM {stg_orders} GROUP BY customer_id
        ) USING (customer_id)
    """,
    "descendent": "SELECT * FROM {revenue}",
    "downstream_orders": "SELECT * FROM {trigger_new_orders}",
}
