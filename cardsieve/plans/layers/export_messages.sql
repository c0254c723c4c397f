-- uses: payments=clean_transactions
-- omits: payload
SELECT
    message_id, 0 AS attribute_count, tx_id, card_id, amount, currency, merchant_id, lat, lon,
    event_timestamp
FROM payments
