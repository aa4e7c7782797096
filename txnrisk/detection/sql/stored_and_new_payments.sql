-- uses: detection/ledger_payments, detection/new_payments
SELECT *, false AS is_new FROM ledger_payments
UNION ALL
SELECT transaction_id, account_id, merchant_id, amount, txn_time, location_city, is_flagged IS TRUE, true
FROM new_payments LEFT JOIN merchants USING (merchant_id)
