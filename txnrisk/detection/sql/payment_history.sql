-- Each row of "payments" with the figures of its account's history. Means are rounded in whole millionths.
WITH timed AS (
    SELECT *, epoch_us(txn_time) AS t, (amount * 100)::HUGEINT * 10000 AS millionths, amount % 1000 = 0 AS is_round
    FROM payments
)
SELECT *,
    count(*) OVER (by_time RANGE 600000000 PRECEDING) AS txn_count_10m,
    (((2 * sum(millionths) OVER thirty_rows + count(*) OVER thirty_rows) // nullif(2 * count(*) OVER thirty_rows, 0))
        ::DECIMAL(25, 0) * 0.000001)::DECIMAL(19, 6) AS avg_amount_30_txns,
    (((2 * sum(millionths) OVER thirty_days + count(*) OVER thirty_days) // nullif(2 * count(*) OVER thirty_days, 0))
        ::DECIMAL(25, 0) * 0.000001)::DECIMAL(19, 6) AS avg_amount_30d,
    lag(location_city) OVER by_row AS prev_city,
    lag(txn_time) OVER by_row AS prev_txn_time,
    t - lag(t) OVER by_row AS gap,
    if(listed, count(*) FILTER (listed) OVER (by_time RANGE 7 * 86400000000 PRECEDING), NULL) AS flagged_txn_count_7d,
    if(is_round, count(*) FILTER (is_round) OVER (by_time RANGE 86400000000 PRECEDING), NULL) AS round_txn_count_24h
FROM timed
WINDOW by_time AS (PARTITION BY account_id ORDER BY t),
    by_row AS (PARTITION BY account_id ORDER BY t, transaction_id NULLS LAST),
    thirty_rows AS (by_row ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING),
    thirty_days AS (by_time RANGE BETWEEN 30 * 86400000000 PRECEDING AND 1 PRECEDING)
