-- uses: deliveries, readable, parsed, fields, timed, judged
-- omits: error_message, rejected_at
SELECT
    delivery_id,
    message_id,
    publish_time,
    readable_text AS original_payload,
    error_code,
    error_type,
    time_bucket(INTERVAL 5 MINUTE, publish_time) AS batch_start,
    year(publish_time)::INT AS year,
    month(publish_time)::INT AS month,
    day(publish_time)::INT AS day,
    hour(publish_time)::INT AS hour
FROM judged
JOIN readable USING (delivery_id)
WHERE error_code IS NOT NULL
