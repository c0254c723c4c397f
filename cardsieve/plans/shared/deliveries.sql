-- Each delivery with its times in UTC, its text if it is UTF-8, and whether it came first.
SELECT
    * REPLACE (
        make_timestamp(epoch_us(publish_time)) AS publish_time,
        make_timestamp(epoch_us(received_at)) AS received_at
    ),
    try(decode(data)) AS text,
    row_number() OVER (PARTITION BY message_id ORDER BY received_at, delivery_id) = 1 AS is_first
FROM bus_messages
