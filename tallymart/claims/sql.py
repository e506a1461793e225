"""DuckDB reference queries that the tests compare with the output of the claim jobs."""

from tallymart.sources.sql import CURRENT_CLAIMS_SQL

# Round the mean with integer arithmetic because DuckDB divides decimals as doubles.
_TOTAL_AND_MEAN = """
CAST(sum(claim_amount) AS DECIMAL(20, 2)) AS total_claim_amount,
CAST(sign(sum(claim_amount)) * 0.01 * CAST(
    (CAST(abs(sum(claim_amount)) * 200 AS HUGEINT) + count(claim_amount))
    // nullif(2 * count(claim_amount), 0) AS BIGINT) AS DECIMAL(10, 2)) AS avg_claim_amount
"""

PROVIDER_TOTALS_SQL = f"""
SELECT provider_name, {_TOTAL_AND_MEAN}, count(claim_id) AS claim_count
FROM claims JOIN providers USING (provider_id) WHERE provider_name IS NOT NULL
GROUP BY provider_name
"""

CLAIMS_WITH_STATISTICS_SQL = f"""
SELECT patient_id, patient_name, provider_name, specialty, claim_amount,
       total_claim_amount, avg_claim_amount, coalesce(claim_count, 0) AS claim_count
FROM claims JOIN patients USING (patient_id) JOIN providers USING (provider_id)
LEFT JOIN ({PROVIDER_TOTALS_SQL}) USING (provider_name)
"""

REPORT_RECORDS_SQL = f"""
SELECT concat(
    'Patient ID: ', patient_id, chr(10),
    'Patient Name: ', patient_name, chr(10),
    'Provider Name: ', provider_name, chr(10),
    'Specialty: ', specialty, chr(10),
    'Claim Amount: ', claim_amount, chr(10),
    'Total Claim Amount for Provider: ', total_claim_amount, chr(10),
    'Average Claim Amount for Provider: ', avg_claim_amount, chr(10),
    'Claim Count for Provider: ', claim_count, chr(10),
    repeat('-', 29)) AS report
FROM ({CLAIMS_WITH_STATISTICS_SQL})
"""

NARROWED_TOTALS_SQL = f"""
SELECT provider_name, TRY_CAST(t.total_claim_amount AS DECIMAL(10, 2)) AS total_claim_amount,
       avg_claim_amount, coalesce(claim_count, 0) AS claim_count,
       coalesce(abs(t.total_claim_amount) >= 100000000, false) AS overflows
FROM (SELECT DISTINCT provider_name FROM providers WHERE provider_name IS NOT NULL)
LEFT JOIN ({PROVIDER_TOTALS_SQL}) t USING (provider_name)
"""

SPECIALTY_ROLLUP_SQL = f"""
SELECT CASE grouping(specialty, load_month) WHEN 0 THEN 'month' WHEN 1 THEN 'specialty'
            ELSE 'total' END AS grain,
       specialty, load_month, count(claim_id) AS claim_count,
       count(DISTINCT patient_id) AS patient_count, {_TOTAL_AND_MEAN}
FROM (SELECT *, CAST(date_trunc('month', loaded_at) AS DATE) AS load_month
      FROM claims JOIN providers USING (provider_id))
GROUP BY ROLLUP (specialty, load_month)
"""

OUTLIERS_SQL = """
WITH billed AS (
    SELECT claim_id, provider_id, specialty, claim_amount,
           cume_dist() OVER (PARTITION BY specialty ORDER BY claim_amount) AS share
    FROM claims JOIN providers USING (provider_id) WHERE claim_amount > 0 AND specialty IS NOT NULL
), quartiles AS (
    SELECT specialty, min(claim_amount) FILTER (share >= 0.25) AS q1,
           min(claim_amount) FILTER (share >= 0.75) AS q3
    FROM billed GROUP BY specialty
)
SELECT claim_id, provider_id, specialty, claim_amount, q1, q3
FROM billed JOIN quartiles USING (specialty) WHERE claim_amount > q3 + 3 * (q3 - q1)
"""

RESUBMISSIONS_SQL = f"""
WITH gaps AS (
    SELECT *, (loaded_at <= lag(loaded_at) OVER alike + INTERVAL 720 HOUR) IS NOT TRUE AS starts
    FROM ({CURRENT_CLAIMS_SQL})
    WHERE claim_amount > 0
      AND patient_id IS NOT NULL AND provider_id IS NOT NULL AND loaded_at IS NOT NULL
    WINDOW alike AS (PARTITION BY patient_id, provider_id, claim_amount
                     ORDER BY loaded_at, claim_id)
), chains AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY patient_id, provider_id, claim_amount
                                             ORDER BY loaded_at, claim_id) AS chain
    FROM gaps
)
SELECT claim_id, patient_id, provider_id, claim_amount,
       first_value(claim_id) OVER links AS original_claim_id,
       CAST(row_number() OVER links AS INTEGER) AS submission
FROM chains
WINDOW links AS (PARTITION BY patient_id, provider_id, claim_amount, chain
                 ORDER BY loaded_at, claim_id)
QUALIFY submission > 1
"""

SHARED_PATIENTS_SQL = """
WITH visits AS (
    SELECT provider_id, patient_id, count(*) OVER (PARTITION BY provider_id) AS patients
    FROM claims WHERE provider_id IS NOT NULL AND patient_id IS NOT NULL
    GROUP BY provider_id, patient_id
)
SELECT a.provider_id AS provider_a, b.provider_id AS provider_b, count(*) AS shared_patients,
       count(*) / (a.patients + b.patients - count(*)) AS overlap
FROM visits a JOIN visits b ON a.patient_id = b.patient_id AND a.provider_id < b.provider_id
GROUP BY a.provider_id, b.provider_id, a.patients, b.patients HAVING count(*) >= 3
"""
