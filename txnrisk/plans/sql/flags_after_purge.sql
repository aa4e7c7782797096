-- uses: plans/ledger_after_purge
SELECT * FROM fraud_flags
ANTI JOIN (FROM txns ANTI JOIN ledger_after_purge USING (transaction_id)) USING (transaction_id)
