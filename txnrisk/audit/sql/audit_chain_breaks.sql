-- uses: audit/account_images
WITH states AS (
    SELECT record_id, log_id, side, [customer_id, account_type, balance::TEXT, currency, is_active::TEXT] AS state
    FROM (
        SELECT * FROM account_images
        UNION ALL BY NAME
        SELECT account_id::TEXT AS record_id, 'stored' AS side, * EXCLUDE (opened_at) FROM accounts
    )
),
chained AS (
    SELECT *, lag(state) OVER chain AS earlier, lag(log_id) OVER chain AS earlier_log_id
    FROM states
    WINDOW chain AS (PARTITION BY record_id ORDER BY log_id NULLS LAST, side DESC)
)
SELECT coalesce(log_id, earlier_log_id) AS log_id, if(side = 'old', 'gap', 'stale') AS break_kind, record_id,
    array_to_string([
        name FOR name, i IN ['customer_id', 'account_type', 'balance', 'currency', 'is_active']
        IF state[i] IS DISTINCT FROM earlier[i]
    ], ', ') AS changed_fields
FROM chained
WHERE side <> 'new' AND earlier IS NOT NULL AND state IS DISTINCT FROM earlier
