-- uses: detection/scoring_hits, detection/rule_geographic_impossibility
SELECT * FROM scoring_hits WHERE rule_triggered <> 'GEOGRAPHIC IMPOSSIBILITY'
UNION ALL
SELECT * FROM rule_geographic_impossibility
