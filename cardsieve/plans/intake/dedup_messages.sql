-- uses: deliveries
SELECT
    message_id, delivery_id, data, publish_time, received_at,
    count(*) OVER (PARTITION BY message_id) AS deliveries,
    max(received_at) OVER (PARTITION BY message_id) AS last_received_at
FROM deliveries
QUALIFY is_first
