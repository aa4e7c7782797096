WITH offered AS (SELECT DISTINCT * FROM txn_feed),
decisions AS (SELECT DISTINCT * FROM flag_reviews),
orphans (link, missing_key) AS (
    SELECT 'accounts.customer_id', customer_id FROM accounts ANTI JOIN customers USING (customer_id)
    UNION ALL SELECT 'txns.account_id', account_id::TEXT FROM txns ANTI JOIN accounts USING (account_id)
    UNION ALL SELECT 'txns.merchant_id', merchant_id::TEXT FROM txns ANTI JOIN merchants USING (merchant_id)
    UNION ALL SELECT 'txn_feed.account_id', account_id::TEXT FROM offered ANTI JOIN accounts USING (account_id)
    UNION ALL SELECT 'txn_feed.merchant_id', merchant_id::TEXT FROM offered ANTI JOIN merchants USING (merchant_id)
    UNION ALL SELECT 'fraud_flags.transaction_id', transaction_id FROM fraud_flags ANTI JOIN txns USING (transaction_id)
    UNION ALL SELECT 'flag_reviews.flag_id', flag_id::TEXT FROM decisions ANTI JOIN fraud_flags USING (flag_id)
)
SELECT link, missing_key, count(*) AS orphan_rows FROM orphans WHERE missing_key IS NOT NULL GROUP BY ALL
