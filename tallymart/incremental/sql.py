"""Reference DuckDB queries that the tests compare with the output of the incremental jobs."""

from tallymart.plans.sql import ORDER_FACTS_SQL
from tallymart.sources.sql import CURRENT_ORDERS_SQL, CURRENT_REVENUE_SQL

UPSERTED_ORDERS_SQL = f"""
SELECT id AS order_id, user_id AS customer_id, order_date, state, _etl_loaded_at AS loaded_at
FROM ({CURRENT_ORDERS_SQL})
"""

LIVE_LEDGER_SQL = f"""
SELECT * EXCLUDE (is_deleted) FROM ({CURRENT_REVENUE_SQL}) WHERE is_deleted IS NOT TRUE
"""

_FIRST_BUILD = f"""
WITH raw_orders AS (
    FROM main.raw_orders WHERE _etl_loaded_at IS NULL OR _etl_loaded_at < '2024-01-01'
), raw_payment AS (
    FROM main.raw_payment WHERE _batched_at IS NULL OR _batched_at < '2024-01-01'
)
{ORDER_FACTS_SQL}
"""

BACKFILLED_FACTS_SQL = f"""
SELECT * FROM ({ORDER_FACTS_SQL}) WHERE order_date BETWEEN '2023-12-01' AND '2023-12-31'
UNION ALL
SELECT * FROM ({_FIRST_BUILD}) WHERE (order_date BETWEEN '2023-12-01' AND '2023-12-31') IS NOT TRUE
"""

FACT_DIFFERENCES_SQL = f"""
SELECT * EXCLUDE (is_new),
       count(*) FILTER (NOT is_new) AS old_count, count(*) FILTER (is_new) AS new_count
FROM (SELECT *, false AS is_new FROM ({_FIRST_BUILD})
      UNION ALL SELECT *, true FROM ({ORDER_FACTS_SQL}))
GROUP BY ALL HAVING old_count <> new_count
"""

ORDER_HISTORY_SQL = """
WITH observed AS (
    SELECT DISTINCT ON (id, _etl_loaded_at) * FROM raw_orders
    WHERE id IS NOT NULL AND _etl_loaded_at IS NOT NULL
    ORDER BY id, _etl_loaded_at, user_id, order_date, state
), changes AS (
    SELECT * FROM observed
    WINDOW loads AS (PARTITION BY id ORDER BY _etl_loaded_at)
    QUALIFY row_number() OVER loads = 1
         OR user_id IS DISTINCT FROM lag(user_id) OVER loads
         OR order_date IS DISTINCT FROM lag(order_date) OVER loads
         OR state IS DISTINCT FROM lag(state) OVER loads
)
SELECT id AS order_id, _etl_loaded_at AS valid_from,
       lead(_etl_loaded_at) OVER (PARTITION BY id ORDER BY _etl_loaded_at) AS valid_to,
       user_id AS customer_id, order_date, state
FROM changes
"""
