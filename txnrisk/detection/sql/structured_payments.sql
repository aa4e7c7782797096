SELECT transaction_id, account_id, amount, txn_time,
    count(*) OVER one_day AS payments, (sum(amount) OVER one_day)::DECIMAL(25, 2) AS total_amount
FROM txns
WHERE status = 'success' AND amount BETWEEN 5000 AND 10000
WINDOW one_day AS (PARTITION BY account_id ORDER BY epoch_us(txn_time) RANGE 86400000000 PRECEDING)
QUALIFY payments >= 3
