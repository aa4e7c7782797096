-- uses: plans/flags_after_scan as fraud_flags, plans/report_totals, plans/report_totals_from_purge
SELECT 1 AS stage_no, * FROM report_totals UNION ALL FROM report_totals_from_purge
