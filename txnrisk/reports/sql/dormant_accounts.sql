WITH latest AS (
    SELECT account_id, max(txn_time) AS last_txn_time,
        epoch_us(TIMESTAMP '2025-07-01') - epoch_us(last_txn_time) AS silence
    FROM txns
    WHERE status = 'success' AND txn_time <= TIMESTAMPTZ '2025-07-01 00:00:00+00'
    GROUP BY account_id
)
SELECT account_id, customer_id, balance, is_active, last_txn_time, (silence // 86400000000)::INT AS days_silent
FROM accounts JOIN latest USING (account_id)
WHERE silence > 60 * 86400000000
