-- Each flag with its payment, its merchant if there is one, and its UTC day and month.
SELECT *, timezone('UTC', flagged_at)::DATE AS flag_day,
    timezone('UTC', date_trunc('month', timezone('UTC', flagged_at))::TIMESTAMP) AS month
FROM fraud_flags JOIN txns USING (transaction_id) LEFT JOIN merchants USING (merchant_id)
