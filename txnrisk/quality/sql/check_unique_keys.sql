-- uses: quality/signup_lines
WITH applicants AS (SELECT object FROM signup_lines WHERE target_table = 'customers'),
keys (key_name, key_value, in_feed) AS (
    SELECT 'transaction_id', transaction_id, true FROM (SELECT DISTINCT * FROM txn_feed)
    UNION ALL
    SELECT 'customer_id', object ->> 'customer_id', true FROM applicants
    WHERE json_type(object, 'customer_id') = 'VARCHAR'
    UNION ALL SELECT 'email', object ->> 'email', true FROM applicants WHERE json_type(object, 'email') = 'VARCHAR'
    UNION ALL SELECT 'transaction_id', transaction_id, false FROM txns
    UNION ALL SELECT 'customer_id', customer_id, false FROM customers
    UNION ALL SELECT 'email', email, false FROM customers
)
SELECT key_name, key_value, count(*) FILTER (in_feed) AS feed_rows, count(*) FILTER (NOT in_feed) AS stored_rows
FROM keys
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING feed_rows > 0 AND count(*) > 1
