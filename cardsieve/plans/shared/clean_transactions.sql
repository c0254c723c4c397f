-- Each message of card_transactions once, with its times in UTC.
SELECT DISTINCT * REPLACE (
    make_timestamp(epoch_us(event_timestamp)) AS event_timestamp,
    make_timestamp(epoch_us(publish_time)) AS publish_time
)
FROM card_transactions
