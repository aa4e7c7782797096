-- uses: detection/scoring_hits
SELECT * FROM scoring_hits WHERE rule_triggered = 'DORMANT ACCOUNT SPIKE'
