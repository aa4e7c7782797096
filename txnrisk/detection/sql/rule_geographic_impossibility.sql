-- uses: detection/located_payments as payments, detection/scored_payments
SELECT transaction_id, account_id, amount, txn_time, rules[3].label AS rule_triggered
FROM scored_payments
WHERE rules[3].points > 0
