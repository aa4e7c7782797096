-- uses: quality/check_txn_rows
WITH RECURSIVE invalid AS (
    SELECT statement_id FROM check_txn_rows
    UNION SELECT statement_id FROM txn_feed ANTI JOIN accounts USING (account_id)
    UNION SELECT statement_id FROM txn_feed ANTI JOIN merchants USING (merchant_id) WHERE merchant_id IS NOT NULL
    UNION SELECT statement_id FROM txn_feed SEMI JOIN txns USING (transaction_id)
    UNION SELECT statement_id FROM txn_feed GROUP BY statement_id, transaction_id HAVING count(DISTINCT row_no) > 1
),
candidates AS (SELECT DISTINCT * FROM txn_feed ANTI JOIN invalid USING (statement_id)),
rivals AS (
    SELECT statement_id, list(transaction_id) AS ids, row_number() OVER (ORDER BY statement_id) AS turn
    FROM (FROM candidates QUALIFY count(*) OVER (PARTITION BY transaction_id) > 1)
    GROUP BY statement_id
),
played AS (
    SELECT 0::BIGINT AS turn, []::TEXT[] AS taken, NULL::BIGINT AS beaten
    UNION ALL
    SELECT r.turn, if(list_has_any(taken, ids), taken, taken || ids), if(list_has_any(taken, ids), statement_id, NULL)
    FROM played p JOIN rivals r ON r.turn = p.turn + 1
)
SELECT * FROM candidates ANTI JOIN played ON statement_id = beaten
