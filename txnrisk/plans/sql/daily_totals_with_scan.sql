-- uses: plans/scan_flags
SELECT account_id, timezone('UTC', txn_time)::DATE AS txn_day,
    count(*) AS payments, sum(amount)::DECIMAL(25, 2) AS total_amount,
    count(*) FILTER (status = 'success') AS successful_payments,
    sum(if(status = 'success', amount, 0))::DECIMAL(25, 2) AS successful_amount,
    count(risk_score) AS new_flags, coalesce(sum(risk_score), 0)::BIGINT AS new_flag_points
FROM txns LEFT JOIN scan_flags USING (transaction_id)
GROUP BY ALL
