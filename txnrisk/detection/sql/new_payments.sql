-- uses: detection/offered_payments
SELECT * FROM offered_payments ANTI JOIN txns USING (transaction_id)
