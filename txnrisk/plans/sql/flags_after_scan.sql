-- The new flags all get the id 0, in place of their generated ones.
-- uses: plans/scan_flags
SELECT * FROM fraud_flags UNION ALL BY NAME SELECT *, 0 AS flag_id FROM scan_flags
