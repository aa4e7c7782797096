-- The two figures of each row of "arrivals", over the ledger and the statements up to its own.
WITH history AS (
    SELECT account_id, txn_time, amount, NULL AS statement_id FROM txns WHERE status = 'success'
    UNION ALL
    SELECT account_id, txn_time, amount, statement_id FROM arrivals WHERE status = 'success'
),
seen AS (
    SELECT p.transaction_id, p.amount, p.received_at, epoch_us(p.txn_time) - epoch_us(h.txn_time) AS age,
        if(age > 0, (h.amount * 100)::HUGEINT * 10000, NULL) AS millionths
    FROM arrivals p JOIN history h ON h.account_id = p.account_id AND (h.statement_id <= p.statement_id) IS NOT FALSE
    WHERE p.status = 'success' AND age BETWEEN 0 AND 30 * 86400000000
)
SELECT transaction_id, amount, received_at, count(*) FILTER (age <= 600000000) AS txn_count_10m,
    (((2 * sum(millionths) + count(millionths)) // nullif(2 * count(millionths), 0))::DECIMAL(25, 0) * 0.000001)
        ::DECIMAL(19, 6) AS avg_amount_30d
FROM seen
GROUP BY ALL
