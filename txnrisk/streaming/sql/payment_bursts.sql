-- uses: detection/offered_payments
WITH gaps AS (
    SELECT *, epoch_us(txn_time) - lag(epoch_us(txn_time)) OVER (PARTITION BY account_id ORDER BY txn_time) AS gap
    FROM offered_payments
),
runs AS (SELECT *, count(*) FILTER (gap > 600000000) OVER (PARTITION BY account_id ORDER BY txn_time) AS run FROM gaps)
SELECT account_id, min(txn_time) AS burst_start, max(txn_time) AS burst_end, count(*) AS payments,
    sum(amount)::DECIMAL(25, 2) AS total_amount, max(amount) AS max_amount
FROM runs
GROUP BY account_id, run
HAVING payments > 5
