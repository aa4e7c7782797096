-- Control totals of the four reports and of "summary".
-- uses: reports/high_risk_transactions, reports/fraud_by_merchant_category, reports/customer_risk_profile
-- uses: reports/daily_fraud_trend
SELECT report_name, report_rows, coalesce(flags, 0)::BIGINT AS flag_total,
    coalesce(scores, 0)::DECIMAL(25, 2) AS score_total
FROM (
    SELECT 'fraud_by_merchant_category', count(*), sum(total_flags), sum(average_risk_score)
    FROM fraud_by_merchant_category
    UNION ALL SELECT 'high_risk_transactions', count(*), count(*), sum(risk_score)::BIGINT FROM high_risk_transactions
    UNION ALL SELECT 'customer_risk_profile', count(*), sum(total_flagged_transactions), sum(highest_risk_score)::BIGINT
    FROM customer_risk_profile
    UNION ALL SELECT 'daily_fraud_trend', count(*), sum(daily_flag_count), sum(daily_avg_risk_score)
    FROM daily_fraud_trend
    UNION ALL SELECT 'refresh_fraud_summary', count(*), sum(total_flags), sum(average_risk_score) FROM summary
) AS totals (report_name, report_rows, flags, scores)
