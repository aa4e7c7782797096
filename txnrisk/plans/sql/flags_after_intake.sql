-- uses: plans/reviewed_flags, streaming/arrival_flags
SELECT * FROM reviewed_flags UNION ALL BY NAME SELECT * FROM arrival_flags
