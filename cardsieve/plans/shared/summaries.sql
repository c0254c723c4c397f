-- Gold's metrics over the rows of `counted`.
SELECT
    event_date AS summary_date,
    count(*) AS total_transactions,
    count(*) FILTER (risk_zone IN ('HIGH_RISK', 'MEDIUM_RISK')) AS total_flagged,
    round(sum(amount), 2)::DECIMAL(38, 2) AS total_amount_processed,
    round(sum(if(risk_zone IN ('HIGH_RISK', 'MEDIUM_RISK'), amount, 0)), 2)::DECIMAL(38, 2)
        AS total_amount_flagged,
    ((200 * sum(risk_score) + count(*)) // (2 * count(*))) / 100 AS avg_risk_score,
    CASE
        WHEN total_flagged = 0 THEN NULL
        WHEN 2 * count(*) FILTER (risk_zone = 'HIGH_RISK') >= total_flagged THEN 'HIGH_RISK'
        ELSE 'MEDIUM_RISK'
    END AS top_risk_zone,
    count(DISTINCT card_id) FILTER (window_tx_count > 5) AS high_velocity_cards,
    ((20000 * total_flagged + count(*)) // (2 * count(*))) / 100 AS fraud_rate_pct
FROM counted
GROUP BY event_date
