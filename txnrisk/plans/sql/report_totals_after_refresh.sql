-- uses: reports/monthly_fraud_summary as summary, plans/report_totals
SELECT 4 AS stage_no, * FROM report_totals
