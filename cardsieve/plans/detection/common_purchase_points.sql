-- uses: payments=clean_transactions, scored, labelled
SELECT
    merchant_id,
    count(DISTINCT card_id) AS cards,
    count(DISTINCT card_id) FILTER (event_timestamp >= onset - INTERVAL 30 DAY) AS victims,
    victims / cards AS victim_share
FROM (
    SELECT *, min(event_timestamp) FILTER (is_fraud) OVER (PARTITION BY card_id) AS onset
    FROM labelled
)
WHERE onset IS NULL OR event_timestamp < onset
GROUP BY merchant_id
HAVING victims >= 2
