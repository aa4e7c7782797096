WITH attempts AS (
    SELECT * FROM txns UNION ALL BY NAME SELECT * FROM card_attempts ANTI JOIN txns USING (transaction_id)
),
runs AS (
    SELECT *, count(*) FILTER (status = 'success') OVER (
        PARTITION BY account_id ORDER BY txn_time, status, transaction_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS run
    FROM attempts
    WHERE status IN ('success', 'failed')
)
SELECT s.transaction_id, account_id, s.amount, s.txn_time, count(*) AS failed_attempts,
    min(f.txn_time) AS first_failed_at, count(DISTINCT f.merchant_id) AS merchants_tried
FROM runs s JOIN runs f USING (account_id, run)
WHERE s.status = 'success' AND f.status = 'failed' AND epoch_us(s.txn_time) - epoch_us(f.txn_time) <= 600000000
GROUP BY ALL
HAVING count(*) >= 3
