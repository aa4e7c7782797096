-- uses: detection/ledger_payments
SELECT * FROM ledger_payments ANTI JOIN (SELECT * FROM fraud_flags WHERE reviewed) USING (transaction_id)
