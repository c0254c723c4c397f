-- The audit rows that a replay keeps, with their text if it is UTF-8.
SELECT
    ingestion_id,
    message_id,
    make_timestamp(epoch_us(publish_time)) AS publish_time,
    if(raw_bytes IS NULL, raw_payload, try(decode(raw_bytes))) AS text,
    coalesce(message_id, '') = ''
    OR row_number() OVER (PARTITION BY message_id ORDER BY ingestion_timestamp, ingestion_id) = 1
        AS is_first
FROM (SELECT DISTINCT * FROM bronze_rows)
