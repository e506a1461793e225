"""What the key and address jobs return, in plain DuckDB SQL. The tests compare the two."""

from tallymart.plans.sql import STAGED_CUSTOMERS_SQL

KEY_COLLISIONS_SQL = f"""
SELECT surr_col, count(*) AS n_records, count(DISTINCT customer_id) AS customer_ids,
       count(DISTINCT [first_name, last_name]) AS name_pairs,
       CASE WHEN name_pairs > 1 THEN 'ambiguous' WHEN customer_ids > 1 THEN 'namesakes'
            ELSE 'repeated' END AS cause
FROM ({STAGED_CUSTOMERS_SQL}) GROUP BY surr_col HAVING count(*) > 1
"""

# DuckDB's patterns have no lookaround, so whole words are found by cutting the text into words.
_EXPANSION = r"""
array_to_string([if(word = '{short}', '{long}', word)
                 FOR word IN regexp_extract_all({0}, '[\p{{L}}\p{{N}}_]+|[^\p{{L}}\p{{N}}_]+')], '')
    AS {1},
replace({1}, '{short}.', '{long}') AS {2},
replace({2}, '{long}.', '{long}') AS {3}
"""

_EXPANSIONS = ",".join(
    _EXPANSION.format(
        *[f"standardized_address{end}" for end in stages], short=short, long=long
    )
    for short, long, *stages in [
        ("st", "street", "", "_st", "_st_dot", "_st_dot_no_period"),
        ("ave", "avenue", "_st_dot_no_period", "_ave", "_ave_dot", "_ave_final"),
        ("dr", "drive", "_ave_final", "_dr", "_dr_dot", "_dr_final"),
        ("ln", "lane", "_dr_final", "_ln", "_ln_dot", "_final"),
    ]
)

ADDRESS_STAGES_SQL = f"""
SELECT id, lower(address) AS standardized_address, {_EXPANSIONS} FROM addresses
"""

STANDARD_ADDRESSES_SQL = (
    f"SELECT id, standardized_address_final FROM ({ADDRESS_STAGES_SQL})"
)

ORDER_ADDRESSES_SQL = f"""
WITH orders AS (SELECT *, row_number() OVER () AS order_row FROM raw_orders),
     entries AS (FROM addresses JOIN ({STANDARD_ADDRESSES_SQL}) USING (id) WHERE address NOT NULL)
SELECT DISTINCT ON (order_row) o.id AS order_id, user_id AS customer_id, order_date,
       e.id AS address_id, standardized_address_final
FROM orders o
LEFT JOIN entries e ON e.customer_id = user_id AND CAST(updated_at AS DATE) <= order_date
ORDER BY order_row, updated_at DESC, e.id DESC
"""

# DuckDB counts edits in bytes, so each pair's characters are first renamed to single bytes.
ADDRESS_HISTORY_SQL = rf"""
WITH entries AS (
    SELECT customer_id, updated_at AS valid_from, arg_max(standardized_address_final, id) AS address
    FROM addresses a JOIN ({STANDARD_ADDRESSES_SQL}) USING (id)
    WHERE customer_id IS NOT NULL AND updated_at IS NOT NULL
      AND regexp_matches(a.address, '[\pL\pN]')
    GROUP BY customer_id, updated_at
), parts AS (
    SELECT *, flatten([string_split(if(word = 'rd', 'road', word), '')
                       FOR word IN regexp_extract_all(address, '[\pL\pN]+')]) AS letters,
           [piece FOR piece IN regexp_extract_all(
               regexp_replace(address, '[0-9]{{4,}}\s*$', ''), '[0-9]+|\pL+')
            IF length(piece) = 1 OR piece SIMILAR TO '[0-9]+'] AS marks
    FROM entries
), pairs AS (
    SELECT *, lag(letters) OVER w AS letters_before, marks = lag(marks) OVER w AS same_marks,
           list_distinct(letters || lag(letters) OVER w) AS alphabet
    FROM parts WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from)
), moves AS (
    FROM pairs WHERE letters_before IS NULL OR if(same_marks, 2, 0) < levenshtein(
        array_to_string([chr(list_position(alphabet, c)) FOR c IN letters], ''),
        array_to_string([chr(list_position(alphabet, c)) FOR c IN letters_before], ''))
)
SELECT customer_id, valid_from,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to, address
FROM moves
"""

NEAR_DUPLICATES_SQL = f"""
WITH texts AS (
    SELECT min(id) AS id, string_split(standardized_address_final, '') AS letters,
           regexp_extract(standardized_address_final, '^[0-9]+') AS house
    FROM ({STANDARD_ADDRESSES_SQL}) GROUP BY standardized_address_final HAVING house <> ''
), pairs AS (
    SELECT a.id AS id_a, b.id AS id_b, list_distinct(a.letters || b.letters) AS alphabet,
           array_to_string([chr(list_position(alphabet, c)) FOR c IN a.letters], '') AS bytes_a,
           array_to_string([chr(list_position(alphabet, c)) FOR c IN b.letters], '') AS bytes_b
    FROM texts a JOIN texts b
      ON a.house = b.house AND a.id < b.id AND abs(len(a.letters) - len(b.letters)) <= 2
)
SELECT id_a, id_b, CAST(levenshtein(bytes_a, bytes_b) AS INTEGER) AS distance
FROM pairs WHERE distance <= 2
"""
