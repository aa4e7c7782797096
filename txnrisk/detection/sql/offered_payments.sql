-- The feed's usable successful rows, each id as it first arrived.
SELECT * FROM txn_feed
WHERE status = 'success' AND amount > 0
    AND transaction_id IS NOT NULL AND account_id IS NOT NULL AND txn_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY statement_id, row_no) = 1
