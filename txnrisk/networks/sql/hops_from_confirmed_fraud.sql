-- uses: networks/linked_accounts, reports/payment_verdicts
WITH RECURSIVE reached (account_id, hops, nearest_source_id) USING KEY (account_id) AS (
    SELECT DISTINCT account_id, 0, account_id FROM txns JOIN payment_verdicts USING (transaction_id) WHERE verdict
    UNION ALL
    SELECT neighbour, min(hops) + 1, min(nearest_source_id)
    FROM reached JOIN linked_accounts USING (account_id)
    WHERE neighbour NOT IN (SELECT account_id FROM recurring.reached)
    GROUP BY neighbour
)
SELECT * FROM reached
