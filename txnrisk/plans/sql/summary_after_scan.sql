-- uses: plans/flags_after_scan as fraud_flags, reports/monthly_fraud_summary
SELECT * FROM monthly_fraud_summary
