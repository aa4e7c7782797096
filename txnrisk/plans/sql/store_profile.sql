WITH stored (table_name, content) AS (
    SELECT 'customers', to_json(t) FROM customers t
    UNION ALL SELECT 'accounts', to_json(t) FROM accounts t
    UNION ALL SELECT 'merchants', to_json(t) FROM merchants t
    UNION ALL SELECT 'txns', to_json(t) FROM txns t
    UNION ALL SELECT 'fraud_flags', to_json(t) FROM fraud_flags t
    UNION ALL SELECT 'audit_log', to_json(t) FROM audit_log t
    UNION ALL SELECT 'scan_log', to_json(t) FROM scan_log t
),
cells AS (SELECT table_name, content, unnest(json_keys(content)) AS column_name FROM stored)
SELECT table_name, column_name, count(content) AS row_count,
    count(*) FILTER (json_type(content, column_name) = 'NULL') AS null_count
FROM information_schema.columns LEFT JOIN cells USING (table_name, column_name)
WHERE table_name IN ('customers', 'accounts', 'merchants', 'txns', 'fraud_flags', 'audit_log', 'scan_log')
GROUP BY ALL
