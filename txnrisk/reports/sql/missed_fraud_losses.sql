-- uses: reports/claimed_payments
WITH fates AS (
    SELECT txn_month, category, amount, claimed_at IS NOT NULL AS fraud,
        EXISTS (FROM fraud_flags f WHERE f.transaction_id = p.transaction_id) AS flagged,
        EXISTS (FROM fraud_flags f WHERE f.transaction_id = p.transaction_id AND flagged_at < claimed_at) AS in_time
    FROM claimed_payments p LEFT JOIN merchants USING (merchant_id)
)
SELECT txn_month, category, count(*) AS payments, sum(amount)::DECIMAL(25, 2) AS total_amount,
    count(*) FILTER (fraud) AS frauds, sum(if(fraud, amount, 0))::DECIMAL(25, 2) AS fraud_amount,
    count(*) FILTER (in_time) AS caught, count(*) FILTER (fraud AND flagged AND NOT in_time) AS caught_late,
    count(*) FILTER (fraud AND NOT flagged) AS missed,
    sum(if(fraud AND NOT flagged, amount, 0))::DECIMAL(25, 2) AS missed_amount
FROM fates
GROUP BY ALL
