-- The true figures that the weekly payer sketches estimate.
WITH sales AS (
    SELECT merchant_id, account_id, timezone('UTC', txn_time)::DATE AS txn_day
    FROM txns
    WHERE status = 'success' AND merchant_id IS NOT NULL
)
SELECT days.merchant_id, days.txn_day, count(*) AS payments_7d, count(DISTINCT account_id) AS accounts_7d
FROM (SELECT DISTINCT merchant_id, txn_day FROM sales) days
JOIN sales ON sales.merchant_id = days.merchant_id AND days.txn_day - sales.txn_day BETWEEN 0 AND 6
GROUP BY ALL
