-- uses: plans/ledger_after_intake as txns, plans/totals_after_purge
SELECT * FROM totals_after_purge
