-- uses: quality/signup_lines, quality/check_master_rows, quality/sound_signups
WITH sound AS (
    SELECT line_id, target_table, object ->> 'customer_id' AS id, object ->> 'email' AS email FROM sound_signups
),
applicants AS (
    SELECT line_id, id,
        email IN (SELECT email FROM customers) OR min(line_id) OVER (PARTITION BY email) < line_id
        OR id IS NOT NULL
            AND (id IN (SELECT customer_id FROM customers) OR min(line_id) OVER (PARTITION BY id) < line_id)
        AS repeated
    FROM sound
    WHERE target_table = 'customers'
),
ownerless AS (
    SELECT line_id FROM sound
    WHERE target_table = 'accounts' AND id NOT IN (SELECT customer_id FROM customers)
        AND NOT EXISTS (FROM applicants a WHERE a.id = sound.id AND a.line_id < sound.line_id AND NOT repeated)
)
SELECT line_id, target_table,
    CASE
        WHEN line_id IN (SELECT line_id FROM check_master_rows WHERE violation = 'unreadable') THEN 'unreadable'
        WHEN line_id IN (SELECT line_id FROM check_master_rows) THEN 'invalid'
        WHEN line_id IN (SELECT line_id FROM applicants WHERE repeated) THEN 'duplicate'
        WHEN line_id IN (SELECT line_id FROM ownerless) THEN 'orphan'
        ELSE 'stored'
    END AS outcome
FROM signup_lines
