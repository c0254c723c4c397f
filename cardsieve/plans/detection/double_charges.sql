-- uses: payments=clean_transactions
SELECT
    message_id,
    lag(message_id) OVER alike AS previous_message_id,
    card_id, merchant_id, currency, amount,
    epoch_us(event_timestamp) - epoch_us(lag(event_timestamp) OVER alike) AS gap_us
FROM (
    SELECT *
    FROM payments
    QUALIFY 1 = row_number() OVER (
        PARTITION BY regexp_replace(lower(tx_id), 'urn:|uuid:|[{}-]', '', 'g')
        ORDER BY publish_time, message_id
    )
)
WINDOW alike AS (
    PARTITION BY card_id, merchant_id, currency, amount ORDER BY event_timestamp, message_id
)
QUALIFY gap_us <= 60000000
