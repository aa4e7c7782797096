-- uses: reports/claimed_payments
WITH visits AS (
    SELECT merchant_id, txn_month, account_id, EXISTS (
        FROM claimed_payments f
        WHERE f.claimed_at IS NOT NULL AND f.account_id = v.account_id
            AND epoch_us(f.txn_time) BETWEEN epoch_us(v.txn_time) + 1 AND epoch_us(v.txn_time) + 30 * 86400000000
    ) AS precedes
    FROM claimed_payments v
    WHERE claimed_at IS NULL AND merchant_id IS NOT NULL
),
counts AS (
    SELECT merchant_id, txn_month, count(DISTINCT account_id) AS payers,
        count(DISTINCT account_id) FILTER (precedes) AS victims
    FROM visits
    GROUP BY ALL
),
shared AS (SELECT *, sum(victims) OVER whole / sum(payers) OVER whole AS p FROM counts WINDOW whole AS (PARTITION BY txn_month))
SELECT * EXCLUDE (p), payers * p AS expected_victims,
    round((victims - payers * p) / nullif(sqrt(payers * p * (1 - p)), 0), 9) AS excess_score
FROM shared
