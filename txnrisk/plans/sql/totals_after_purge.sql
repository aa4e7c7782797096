-- uses: plans/ledger_after_purge as txns, plans/daily_totals_with_scan
SELECT * FROM daily_totals_with_scan
