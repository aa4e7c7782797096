SELECT transaction_id, account_id, merchant_id, amount, currency, txn_time,
    lag(transaction_id) OVER charge AS repeats_id, lag(txn_time) OVER charge AS repeats_time
FROM txns
WHERE status = 'success' AND txn_type = 'debit' AND merchant_id IS NOT NULL
WINDOW charge AS (PARTITION BY account_id, merchant_id, amount, currency ORDER BY txn_time, transaction_id)
QUALIFY epoch_us(txn_time) - epoch_us(repeats_time) <= 600000000
