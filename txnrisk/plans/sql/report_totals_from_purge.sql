-- uses: plans/flags_after_purge as fraud_flags, plans/ledger_after_purge as txns
-- uses: plans/report_totals, plans/report_totals_from_erasure
SELECT 2 AS stage_no, * FROM report_totals UNION ALL FROM report_totals_from_erasure
