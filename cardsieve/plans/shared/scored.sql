-- Payments with their standard zone, score and flag.
SELECT
    *,
    CASE
        WHEN base_score >= 75 THEN 'HIGH_RISK'
        WHEN base_score >= 45 THEN 'MEDIUM_RISK'
        ELSE 'STANDARD'
    END AS risk_zone,
    least(base_score + amount_bonus, 100) AS risk_score,
    base_score >= 45 AS is_flagged,
    event_timestamp::DATE AS event_date
FROM (
    SELECT
        *,
        CASE
            WHEN lat BETWEEN 1 AND 10 AND lon BETWEEN 100 AND 115 THEN 80
            WHEN lat BETWEEN 5 AND 15 AND lon BETWEEN 30 AND 50 THEN 75
            WHEN lat BETWEEN 35 AND 45 AND lon BETWEEN 25 AND 45 THEN 50
            WHEN lat BETWEEN -35 AND -20 AND lon BETWEEN 15 AND 35 THEN 45
            ELSE 10
        END::BIGINT AS base_score,
        least(floor(amount)::BIGINT // 500 * 5, 20) AS amount_bonus
    FROM payments
)
