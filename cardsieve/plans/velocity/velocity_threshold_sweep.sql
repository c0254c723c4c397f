-- uses: payments=clean_transactions
WITH placed AS (
    SELECT
        message_id, card_id, window_minutes,
        date_trunc('minute', publish_time) - to_minutes(unnest(range(window_minutes))) AS opening
    FROM payments, unnest([1, 5, 15, 60]) AS lengths (window_minutes)
), windows AS (
    SELECT card_id, window_minutes, opening, count(*) AS held FROM placed GROUP BY ALL
), peaks AS (
    SELECT message_id, card_id, window_minutes, max(held) AS held
    FROM placed
    JOIN windows USING (card_id, window_minutes, opening)
    GROUP BY ALL
)
SELECT
    minutes AS window_minutes,
    threshold::INT AS threshold,
    (SELECT count(*) FROM windows WHERE window_minutes = minutes AND held > threshold)
        AS alert_windows,
    (SELECT count(DISTINCT card_id) FROM peaks WHERE window_minutes = minutes AND held > threshold)
        AS alerted_cards,
    (SELECT count(*) FROM peaks WHERE window_minutes = minutes AND held > threshold)
        AS alerted_transactions
FROM unnest([1, 5, 15, 60]) AS lengths (minutes), range(2, 13) AS thresholds (threshold)
