-- uses: deliveries, parsed, fields, timed, judged
SELECT delivery_id, tx_id, card_id, amount, currency, merchant_id, lat, lon, event_timestamp
FROM judged
WHERE error_code IS NULL
