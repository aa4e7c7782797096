-- The new audit entries, without their generated ids and their JSON.
SELECT DISTINCT change_id, 'accounts' AS table_name, op AS operation, account_id::TEXT AS record_id,
    changed_at, changed_by, old_row.balance AS old_balance, new_row.balance AS new_balance
FROM account_changes
WHERE op = 'UPDATE'
