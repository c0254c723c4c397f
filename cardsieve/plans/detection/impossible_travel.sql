-- uses: payments=clean_transactions
SELECT
    message_id,
    card_id,
    earlier.message_id AS previous_message_id,
    2 * 6371 * asin(least(1, sqrt(
        pow(sin(radians(lat - earlier.lat) / 2), 2)
        + cos(radians(lat)) * cos(radians(earlier.lat))
        * pow(sin(radians(lon - earlier.lon) / 2), 2)
    ))) AS distance_km,
    (epoch_us(event_timestamp) - epoch_us(earlier.event_timestamp)) / 1e6 AS gap_seconds,
    distance_km * 3600 / nullif(gap_seconds, 0) AS speed_kmh
FROM (
    SELECT
        *, lag(payments) OVER (PARTITION BY card_id ORDER BY event_timestamp, message_id) AS earlier
    FROM payments
)
WHERE earlier IS NOT NULL AND distance_km > 100 AND distance_km > gap_seconds * 900 / 3600
