-- uses: detection/scoring_hits
SELECT * FROM scoring_hits WHERE rule_triggered = 'ROUND AMOUNT CLUSTERING'
