-- uses: payments=clean_transactions, scored, windowed=publish_windows, fullest_windows
WITH RECURSIVE visits AS (
    SELECT card_id, merchant_id, date_trunc('hour', publish_time) AS opening, sum(amount) AS amount
    FROM fullest_windows
    WHERE window_tx_count > 5
    GROUP BY ALL
), links AS (
    SELECT DISTINCT one.card_id AS a, other.card_id AS b
    FROM visits AS one
    JOIN visits AS other USING (merchant_id, opening)
), reached AS (
    SELECT a, b FROM links
    UNION
    SELECT links.a, reached.b FROM links JOIN reached ON links.b = reached.a
)
SELECT
    card_id,
    ring_id,
    count(*) OVER (PARTITION BY ring_id) AS ring_size,
    sum(amount) OVER (PARTITION BY ring_id) AS ring_amount
FROM (SELECT a AS card_id, min(b) AS ring_id FROM reached GROUP BY a)
JOIN (SELECT card_id, sum(amount) AS amount FROM visits GROUP BY card_id) USING (card_id)
QUALIFY ring_size >= 2
