-- uses: detection/scored_unreviewed as scored, plans/new_flags
SELECT * FROM new_flags
