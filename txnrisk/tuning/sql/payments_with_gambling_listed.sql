-- uses: detection/ledger_payments
SELECT ledger_payments.* REPLACE ((listed OR category = 'gambling') IS TRUE AS listed)
FROM ledger_payments LEFT JOIN merchants USING (merchant_id)
