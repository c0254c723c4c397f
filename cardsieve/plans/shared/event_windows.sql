-- Each scored payment in each of its five windows of event time, with its card's count.
SELECT
    *,
    window_start + INTERVAL 5 MINUTE AS window_end,
    count(*) OVER (PARTITION BY card_id, window_start) AS window_tx_count
FROM (
    SELECT *, date_trunc('minute', event_timestamp) - to_minutes(unnest(range(5))) AS window_start
    FROM scored
)
