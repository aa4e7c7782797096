-- The training set of the rule weights.
-- uses: detection/scored_ledger, reports/payment_verdicts
SELECT [rule.points > 0 FOR rule IN rules] AS hits, verdict
FROM scored_ledger JOIN payment_verdicts USING (transaction_id)
WHERE verdict IS NOT NULL
