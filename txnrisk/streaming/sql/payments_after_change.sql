-- uses: detection/offered_payments
SELECT DISTINCT change_id, transaction_id, account_id, changed_at, txn_time, amount
FROM account_changes JOIN offered_payments USING (account_id)
WHERE op = 'UPDATE'
    AND epoch_us(txn_time) - epoch_us(changed_at) BETWEEN 0 AND 86400000000
    AND (old_row.customer_id, old_row.account_type, old_row.currency, old_row.is_active)
        IS DISTINCT FROM (new_row.customer_id, new_row.account_type, new_row.currency, new_row.is_active)
