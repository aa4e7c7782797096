-- uses: audit/account_versions
SELECT transaction_id, account_id, txn_time, amount, balance AS balance_then, log_id
FROM txns
JOIN account_versions
    ON record_id = account_id::TEXT AND (valid_from <= txn_time) IS NOT FALSE AND (txn_time < valid_to) IS NOT FALSE
WHERE status = 'success' AND NOT is_active
UNION ALL
SELECT transaction_id, account_id, txn_time, amount, balance, NULL
FROM txns JOIN accounts USING (account_id)
WHERE status = 'success' AND NOT is_active AND account_id::TEXT NOT IN (SELECT record_id FROM account_versions)
