-- uses: audit/account_images
WITH fields AS (
    SELECT log_id, record_id, changed_at, changed_by, side,
        unnest(['customer_id', 'account_type', 'balance', 'currency', 'is_active', 'opened_at']) AS field_name,
        unnest([customer_id, account_type, any_balance::TEXT, currency, is_active::TEXT, opened_at]) AS text
    FROM account_images
)
SELECT log_id, field_name, max(text) FILTER (side = 'old') AS old_value, max(text) FILTER (side = 'new') AS new_value,
    record_id, changed_at, changed_by
FROM fields
GROUP BY ALL
HAVING old_value IS DISTINCT FROM new_value
