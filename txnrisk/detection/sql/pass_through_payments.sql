SELECT transaction_id, account_id, amount, txn_time,
    (sum(amount) FILTER (txn_type = 'credit') OVER one_day)::DECIMAL(25, 2) AS credited,
    (sum(amount) FILTER (txn_type = 'debit') OVER one_day)::DECIMAL(25, 2) AS debited
FROM txns
WHERE status = 'success'
WINDOW one_day AS (PARTITION BY account_id ORDER BY epoch_us(txn_time) RANGE 86400000000 PRECEDING)
QUALIFY txn_type = 'debit' AND credited >= 10000 AND debited BETWEEN 0.8 * credited AND 1.2 * credited
