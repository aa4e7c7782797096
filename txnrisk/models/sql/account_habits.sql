-- uses: detection/ledger_payments
SELECT account_id, ln(count(*)) AS log_count, avg(ln(amount)) AS mean_log_amount, avg(listed::INT) AS watchlist_share,
    avg((amount % 1000 = 0)::INT) AS round_share, avg((hour(timezone('UTC', txn_time)) < 6)::INT) AS night_share
FROM ledger_payments
WHERE amount > 0
GROUP BY ALL
