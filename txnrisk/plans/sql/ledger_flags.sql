-- uses: detection/scored_ledger as scored, plans/new_flags
SELECT * FROM new_flags
