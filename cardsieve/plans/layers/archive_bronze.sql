-- uses: deliveries, readable, fields=relayed_times, timed
-- omits: ingestion_id, ingestion_timestamp
SELECT
    delivery_id,
    readable_text AS raw_payload,
    if(text IS NULL, data, NULL) AS raw_bytes,
    coalesce(attributes['message_id'], message_id) AS message_id,
    coalesce(event_timestamp, publish_time) AS publish_time,
    coalesce(event_timestamp, publish_time)::DATE AS publish_date
FROM timed
JOIN readable USING (delivery_id)
