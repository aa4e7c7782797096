-- uses: networks/linked_accounts
WITH RECURSIVE reach (account_id, origin) AS (
    SELECT DISTINCT account_id, account_id FROM txns
    UNION
    SELECT neighbour, origin FROM reach JOIN linked_accounts USING (account_id) WHERE origin < neighbour
),
members AS (
    SELECT account_id, min(origin) AS ring_id,
        account_id IN (SELECT account_id FROM txns SEMI JOIN fraud_flags USING (transaction_id)) AS flagged
    FROM reach
    GROUP BY account_id
)
SELECT account_id, ring_id, count(*) OVER ring AS ring_size,
    count(*) FILTER (flagged) OVER ring AS ring_flagged_accounts
FROM members
WINDOW ring AS (PARTITION BY ring_id)
