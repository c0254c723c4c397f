-- uses: silver, collapsed
SELECT
    event_date, risk_zone, currency,
    count(*) AS transactions,
    count(DISTINCT card_id) AS cards,
    sum(amount) AS total_amount,
    avg(risk_score) AS avg_risk_score,
    count(DISTINCT card_id) FILTER (window_tx_count > 5) AS high_velocity_cards
FROM collapsed
GROUP BY CUBE (event_date, risk_zone, currency)
HAVING count(*) > 0
