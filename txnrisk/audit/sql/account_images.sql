-- Two rows per account update, one for each image, with its well-typed fields.
WITH images AS (
    SELECT log_id, record_id, changed_at, changed_by,
        unnest(['old', 'new']) AS side, unnest([old_data, new_data]) AS data
    FROM audit_log
    WHERE table_name = 'accounts' AND operation = 'UPDATE'
),
parsed AS (SELECT * EXCLUDE (data), if(json_valid(data), data, NULL) AS image FROM images)
SELECT * EXCLUDE (image),
    if(json_type(image, 'customer_id') = 'VARCHAR', image ->> 'customer_id', NULL) AS customer_id,
    if(json_type(image, 'account_type') = 'VARCHAR', image ->> 'account_type', NULL) AS account_type,
    if(json_type(image, 'balance') <> 'VARCHAR', try_cast(image ->> 'balance' AS DECIMAL(38, 2)), NULL) AS any_balance,
    try_cast(any_balance AS DECIMAL(15, 2)) AS balance,
    if(json_type(image, 'currency') = 'VARCHAR', image ->> 'currency', NULL) AS currency,
    if(json_type(image, 'is_active') = 'BOOLEAN', (image ->> 'is_active') = 'true', NULL) AS is_active,
    if(json_type(image, 'opened_at') = 'VARCHAR', image ->> 'opened_at', NULL) AS opened_at
FROM parsed
