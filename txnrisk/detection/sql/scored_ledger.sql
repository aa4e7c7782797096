-- uses: detection/ledger_payments as payments, detection/scored_payments
SELECT * FROM scored_payments
