WITH sales AS (SELECT *, transaction_id IN (SELECT transaction_id FROM fraud_flags) AS flagged FROM txns),
totals AS (
    SELECT merchant_id, category, is_flagged, count(transaction_id) AS payments,
        count(*) FILTER (flagged) AS flagged_payments,
        count(DISTINCT account_id) FILTER (flagged) AS flagged_accounts,
        coalesce(sum(amount) FILTER (flagged), 0)::DECIMAL(25, 2) AS flagged_amount
    FROM merchants LEFT JOIN sales USING (merchant_id)
    GROUP BY ALL
)
SELECT *, flagged_payments / nullif(payments, 0) AS flagged_share,
    row_number() OVER (PARTITION BY category ORDER BY flagged_payments DESC, flagged_amount DESC, merchant_id)
        AS category_rank
FROM totals
