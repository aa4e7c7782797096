-- Each half step carries risk across the payments, from merchants to accounts or back.
WITH RECURSIVE sales AS (
    SELECT account_id, merchant_id, is_flagged IS TRUE AS listed
    FROM txns JOIN merchants USING (merchant_id)
    WHERE status = 'success'
),
arcs (node_type, node_id, to_type, to_id, pinned, factor) AS (
    SELECT 'merchant', merchant_id, 'account', account_id, false, 1::DOUBLE FROM sales
    UNION ALL
    SELECT 'account', account_id, 'merchant', merchant_id, listed, 0.85::DOUBLE FROM sales
),
spread (half_step, node_type, node_id, risk) AS (
    SELECT DISTINCT 0, 'merchant', merchant_id, listed::DOUBLE FROM sales
    UNION ALL
    SELECT half_step + 1, to_type, to_id, if(pinned, 1, factor * avg(risk))
    FROM spread JOIN arcs USING (node_type, node_id)
    WHERE half_step < 20
    GROUP BY half_step, to_type, to_id, pinned, factor
)
SELECT node_type, node_id, risk FROM spread WHERE half_step >= 19
