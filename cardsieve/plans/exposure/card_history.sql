-- uses: silver, collapsed
SELECT
    lookup_id, message_id, tx_id, card_id, amount, currency, merchant_id, lat, lon,
    event_timestamp, risk_zone, risk_score, window_tx_count AS peak_window_count
FROM card_lookups
JOIN collapsed USING (card_id)
WHERE event_date BETWEEN from_date AND until_date
