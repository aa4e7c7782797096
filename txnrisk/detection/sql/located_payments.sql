-- uses: detection/ledger_payments
SELECT * FROM ledger_payments WHERE location_city IS NOT NULL
