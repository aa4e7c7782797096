-- uses: plans/customers_after_erasure as customers, plans/report_totals, plans/report_totals_after_refresh
SELECT 3 AS stage_no, * FROM report_totals UNION ALL FROM report_totals_after_refresh
