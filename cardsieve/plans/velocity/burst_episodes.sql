-- uses: payments=clean_transactions, scored, publish_windows
WITH alerts AS (
    SELECT *, lag(window_end) OVER (PARTITION BY card_id ORDER BY window_start) AS earlier_end
    FROM (
        SELECT DISTINCT card_id, window_start, window_end, window_tx_count
        FROM publish_windows
        WHERE window_tx_count > 5
    )
), episodes AS (
    SELECT
        card_id,
        min(window_start) AS episode_start,
        max(window_end) AS episode_end,
        count(*) AS alert_windows,
        max(window_tx_count) AS peak_count
    FROM (
        SELECT *, count(*) FILTER (window_start > earlier_end) OVER (
            PARTITION BY card_id ORDER BY window_start
        ) AS episode
        FROM alerts
    )
    GROUP BY card_id, episode
)
SELECT
    episodes.*,
    count(*) AS tx_count,
    sum(amount) AS total_amount,
    count(DISTINCT merchant_id) AS merchants
FROM payments
ASOF JOIN episodes ON payments.card_id = episodes.card_id AND publish_time >= episode_start
WHERE publish_time < episode_end
GROUP BY ALL
