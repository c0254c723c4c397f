-- uses: deliveries
SELECT
    received_at::DATE AS received_date,
    delay_seconds,
    count(*) AS messages,
    count(*) FILTER (newest > publish_time + to_seconds(delay_seconds)) AS late_messages
FROM (
    SELECT received_at, publish_time, max(publish_time) OVER (
        ORDER BY epoch_us(received_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS newest
    FROM deliveries
    WHERE is_first
), unnest([0, 10, 60, 300, 3600, 86400]) AS delays (delay_seconds)
GROUP BY ALL
