-- uses: reports/monthly_fraud_summary as summary, plans/report_totals, plans/report_totals_from_scan
SELECT 0 AS stage_no, * FROM report_totals UNION ALL FROM report_totals_from_scan
