-- uses: reports/placed_flags
SELECT transaction_id, full_name AS customer_name, account_type, merchant_name, amount, txn_time,
    rule_triggered AS rules_triggered, risk_score
FROM placed_flags JOIN accounts USING (account_id) JOIN customers USING (customer_id)
WHERE risk_score >= 40
