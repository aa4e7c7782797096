-- uses: quality/sound_signups
SELECT line_id,
    (SELECT coalesce(max(account_id), 0) FROM accounts) + row_number() OVER (ORDER BY line_id) AS account_id,
    object ->> 'customer_id' AS customer_id, object ->> 'account_type' AS account_type,
    try_cast(coalesce(object ->> 'balance', '0') AS DECIMAL(15, 2)) AS balance,
    if(json_exists(object, 'currency'), object ->> 'currency', 'INR') AS currency,
    if(json_exists(object, 'is_active'), try_cast(object ->> 'is_active' AS BOOLEAN), true) AS is_active,
    if(json_exists(object, 'opened_at'), try_cast(object ->> 'opened_at' AS TIMESTAMPTZ), received_at) AS opened_at
FROM sound_signups
WHERE target_table = 'accounts'
