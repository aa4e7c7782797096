-- uses: reports/monthly_fraud_summary as summary, reports/placed_flags
SELECT summary.*, if(bool_and(is_new), 'inserted', if(bool_or(is_new), 'updated', 'kept')) AS merge_action
FROM summary
JOIN (SELECT *, (flagged_at >= TIMESTAMPTZ '2025-05-20 00:00:00+00') IS TRUE AS is_new FROM placed_flags) f
    ON f.month IS NOT DISTINCT FROM summary.month AND f.category = merchant_category
GROUP BY ALL
