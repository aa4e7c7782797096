-- uses: detection/scored_ledger, reports/payment_verdicts
WITH judged AS (SELECT * FROM scored_ledger LEFT JOIN payment_verdicts USING (transaction_id))
SELECT threshold::INT AS threshold, count(transaction_id) AS payments, count(DISTINCT account_id) AS accounts,
    coalesce(sum(amount), 0)::DECIMAL(25, 2) AS total_amount,
    count(*) FILTER (verdict) AS confirmed, count(*) FILTER (NOT verdict) AS cleared,
    confirmed / nullif(confirmed + cleared, 0) AS fraud_precision,
    confirmed / (SELECT nullif(count(*), 0) FROM judged WHERE verdict) AS fraud_recall
FROM generate_series(5, 100, 5) steps (threshold) LEFT JOIN judged ON total_risk_score >= threshold
GROUP BY threshold
