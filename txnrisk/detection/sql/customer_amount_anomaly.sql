WITH spans AS (
    SELECT transaction_id, customer_id, account_id, amount, txn_time,
        sum((amount * 100)::HUGEINT * 10000) OVER thirty_days AS millionths, count(*) OVER thirty_days AS n
    FROM txns JOIN accounts USING (account_id)
    WHERE status = 'success'
    WINDOW thirty_days AS (
        PARTITION BY customer_id ORDER BY epoch_us(txn_time) RANGE BETWEEN 30 * 86400000000 PRECEDING AND 1 PRECEDING
    )
)
SELECT * EXCLUDE (millionths, n),
    (((2 * millionths + n) // nullif(2 * n, 0))::DECIMAL(25, 0) * 0.000001)::DECIMAL(19, 6) AS avg_amount_30d
FROM spans
WHERE amount > 3 * avg_amount_30d
