-- uses: plans/flags_after_intake as fraud_flags, plans/ledger_after_intake as txns, plans/summary_after_scan
SELECT * FROM summary_after_scan
