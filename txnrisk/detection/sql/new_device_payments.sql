WITH debuts AS (
    SELECT DISTINCT ON (account_id, device_id) transaction_id, account_id, amount, txn_time, device_id
    FROM txns
    WHERE status = 'success' AND device_id <> ''
    ORDER BY txn_time, transaction_id
)
SELECT *, row_number() OVER account AS device_no, min(txn_time) OVER account AS first_device_time
FROM debuts
WINDOW account AS (PARTITION BY account_id ORDER BY txn_time, transaction_id)
QUALIFY epoch_us(txn_time) - epoch_us(first_device_time) > 30 * 86400000000
