WITH trials AS (
    SELECT transaction_id, account_id, epoch_us(txn_time) AS t, (amount * 100)::HUGEINT * 10000 AS millionths,
        unnest([5, 10, 30]) AS minutes, unnest([10, 30, 100]) AS depth
    FROM txns
    WHERE status = 'success'
),
figures AS (
    SELECT *, count(*) OVER span AS nearby,
        (2 * sum(millionths) OVER recent + count(*) OVER recent) // nullif(2 * count(*) OVER recent, 0) AS mean
    FROM trials
    WINDOW span AS (PARTITION BY account_id, minutes ORDER BY t RANGE minutes::BIGINT * 60000000 PRECEDING),
        recent AS (
            PARTITION BY account_id, depth ORDER BY t, transaction_id ROWS BETWEEN depth PRECEDING AND 1 PRECEDING
        )
),
settings (rule_name, lookback, cutoff) AS (
    SELECT 'VELOCITY ABUSE', n, unnest([3, 5, 8]) FROM (VALUES (5), (10), (30)) spans (n)
    UNION ALL
    SELECT 'AMOUNT ANOMALY', n, unnest([2, 3, 5]) FROM (VALUES (10), (30), (100)) depths (n)
)
SELECT rule_name, lookback, cutoff, count(account_id) AS payments, count(DISTINCT account_id) AS accounts
FROM settings
LEFT JOIN figures ON if(
    rule_name = 'VELOCITY ABUSE',
    minutes = lookback AND nearby > cutoff,
    depth = lookback AND millionths > cutoff * mean
)
GROUP BY ALL
