"""DuckDB reference queries for the latest source records and loader results, used by the tests."""

CURRENT_ORDERS_SQL = """
SELECT DISTINCT ON (id) * FROM raw_orders WHERE id IS NOT NULL
ORDER BY id, _etl_loaded_at DESC NULLS LAST, user_id, order_date, state
"""

CURRENT_PAYMENTS_SQL = """
SELECT DISTINCT ON (id) * FROM raw_payment WHERE id IS NOT NULL
ORDER BY id, _batched_at DESC NULLS LAST, order_id, payment_method, state, amount, created
"""

CURRENT_REVENUE_SQL = """
SELECT DISTINCT ON (revenue_id) * FROM revenue
ORDER BY revenue_id, load_timestamp DESC NULLS LAST,
         order_id, revenue_date, channel, amount, is_deleted
"""

CURRENT_CLAIMS_SQL = """
SELECT DISTINCT ON (claim_id) * FROM claims WHERE claim_id IS NOT NULL
ORDER BY claim_id, loaded_at DESC NULLS LAST, patient_id, provider_id, claim_amount
"""

_LOAD_STEPS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY lower(target_schema), lower(target_table),
                                        lower(source_schema), lower(source_table)) AS INTEGER)
           AS step,
       lower(source_schema) || '.' || lower(source_table) AS source_name,
       lower(target_schema) || '.' || lower(target_table) AS target_name,
       lower(source_table) AS source
FROM metadata_table
"""

PLANNED_LOADS_SQL = (
    f"SELECT step, source_name, target_name, false AS executed FROM ({_LOAD_STEPS_SQL})"
)

# Sources with the same layout have the same column types by position.
LOAD_OUTCOMES_SQL = f"""
WITH sources(source, layout, size) AS (
    SELECT 'raw_customers', 'party', count(*) FROM raw_customers
    UNION ALL SELECT 'providers', 'party', count(*) FROM providers
    UNION ALL SELECT 'raw_orders', 'order', count(*) FROM raw_orders
    UNION ALL SELECT 'raw_payment', 'payment', count(*) FROM raw_payment
    UNION ALL SELECT 'revenue', 'entry', count(*) FROM revenue
    UNION ALL SELECT 'patients', 'patient', count(*) FROM patients
    UNION ALL SELECT 'claims', 'claim', count(*) FROM claims
), tried AS (
    SELECT *, source_name IS NULL OR target_name IS NULL OR layout IS NULL
              OR layout <> first_value(layout) OVER target AS fails,
           CAST(sum(size) OVER target AS BIGINT) AS total
    FROM ({_LOAD_STEPS_SQL}) LEFT JOIN sources USING (source)
    WINDOW target AS (PARTITION BY target_name ORDER BY step)
), stopped AS (
    SELECT *, min(step) FILTER (fails) OVER () AS stop FROM tried
)
SELECT step, source_name, target_name,
       CASE WHEN step = stop THEN 'failed' WHEN step > stop THEN 'not_run' ELSE 'loaded' END
           AS status,
       if(status = 'loaded', size, NULL) AS rows_appended,
       if(status = 'loaded', total, NULL) AS target_rows
FROM stopped
"""

PARSED_LINES_SQL = r"""
WITH objects AS (
    SELECT line_id, if(json_valid(payload), payload, NULL) AS doc FROM payment_landing
), decoded AS (
    SELECT line_id, doc,
           TRY_CAST(regexp_extract(CAST(doc -> 'id' AS VARCHAR), '^-?\d+$') AS BIGINT) AS id,
           TRY_CAST(regexp_extract(CAST(doc -> 'order_id' AS VARCHAR), '^-?\d+$') AS BIGINT)
               AS order_id,
           if(json_type(doc, 'payment_method') = 'VARCHAR', doc ->> 'payment_method', NULL)
               AS payment_method,
           if(json_type(doc, 'state') = 'VARCHAR', doc ->> 'state', NULL) AS state,
           TRY_CAST(regexp_extract(CAST(doc -> 'amount' AS VARCHAR), '^-?\d+$') AS BIGINT)
               AS amount,
           CAST(try_strptime(
               regexp_extract(doc ->> 'created', '^(\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4})$'),
               ['%Y-%m-%d', '%m/%d/%Y']) AS DATE) AS created,
           try_strptime(regexp_extract(doc ->> '_batched_at', '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d$'),
                        '%Y-%m-%dT%H:%M:%S') AS _batched_at
    FROM objects
), accepted AS (
    SELECT * EXCLUDE (doc) FROM decoded
    WHERE id IS NOT NULL
      AND (order_id IS NULL) = ((doc ->> 'order_id') IS NULL)
      AND (payment_method IS NULL) = ((doc ->> 'payment_method') IS NULL)
      AND (state IS NULL) = ((doc ->> 'state') IS NULL)
      AND (amount IS NULL) = ((doc ->> 'amount') IS NULL)
      AND (created IS NULL) = ((doc ->> 'created') IS NULL)
      AND (_batched_at IS NULL) = ((doc ->> '_batched_at') IS NULL)
)
SELECT line_id, id IS NOT NULL AS accepted,
       id, order_id, payment_method, state, amount, created, _batched_at
FROM payment_landing LEFT JOIN accepted USING (line_id)
"""
