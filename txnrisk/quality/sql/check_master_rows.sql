-- uses: quality/signup_lines
WITH declared (target_table, column_name, kind, required, has_default, max_length, allowed) AS (
    VALUES
        ('customers', 'customer_id', 'text', true, true, NULL, NULL),
        ('customers', 'full_name', 'text', true, false, 255, NULL),
        ('customers', 'email', 'text', true, false, 255, NULL),
        ('customers', 'phone', 'text', false, false, 50, NULL),
        ('customers', 'date_of_birth', 'date', false, false, NULL, NULL),
        ('customers', 'kyc_verified', 'boolean', false, true, NULL, NULL),
        ('customers', 'created_at', 'time', false, true, NULL, NULL),
        ('accounts', 'customer_id', 'text', true, false, NULL, NULL),
        ('accounts', 'account_type', 'text', true, false, NULL, ['savings', 'current', 'wallet']),
        ('accounts', 'balance', 'money', true, true, NULL, NULL),
        ('accounts', 'currency', 'text', false, true, 3, NULL),
        ('accounts', 'is_active', 'boolean', false, true, NULL, NULL),
        ('accounts', 'opened_at', 'time', false, true, NULL, NULL),
        ('merchants', 'merchant_name', 'text', true, false, 255, NULL),
        ('merchants', 'category', 'text', true, false, NULL, ['food', 'electronics', 'gambling', 'travel', 'utility']),
        ('merchants', 'city', 'text', false, false, 100, NULL),
        ('merchants', 'country', 'text', false, false, 100, NULL),
        ('merchants', 'is_flagged', 'boolean', false, true, NULL, NULL)
),
fields AS (
    SELECT *, json_type(object, '$.' || column_name) AS given, json_extract_string(object, '$.' || column_name) AS text
    FROM signup_lines JOIN declared USING (target_table)
    WHERE object IS NOT NULL
)
SELECT line_id, column_name,
    CASE
        WHEN given IS NULL THEN if(required AND NOT has_default, 'required', NULL)
        WHEN given = 'NULL' THEN if(required, 'required', NULL)
        WHEN NOT CASE kind
            WHEN 'text' THEN given = 'VARCHAR'
            WHEN 'boolean' THEN given = 'BOOLEAN'
            WHEN 'money' THEN given IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            WHEN 'date' THEN regexp_full_match(text, '\d{4}-\d\d-\d\d') AND try_cast(text AS DATE) IS NOT NULL
            WHEN 'time' THEN regexp_full_match(text, '\d{4}-\d\d-\d\dT[\d:.]+(Z|[+-][\d:]+)')
                AND try_cast(text AS TIMESTAMPTZ) IS NOT NULL
        END THEN 'type'
        WHEN NOT list_contains(allowed, text) THEN 'list'
        WHEN kind = 'money' AND coalesce(try_cast(text AS DECIMAL(15, 2)) < 0, true) THEN 'range'
        WHEN length(text) > max_length THEN 'length'
    END AS violation
FROM fields
WHERE violation IS NOT NULL
UNION ALL
SELECT line_id, if(known, 'payload', 'target_table'), 'unreadable'
FROM (SELECT *, (target_table IN ('customers', 'accounts', 'merchants')) IS TRUE AS known FROM signup_lines)
WHERE NOT known OR object IS NULL
