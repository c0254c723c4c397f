-- One row per transaction in Silver, with its highest count.
SELECT
    message_id, tx_id, card_id, amount, currency, merchant_id, lat, lon, event_timestamp,
    risk_zone, risk_score, event_date,
    max(window_tx_count) AS window_tx_count
FROM silver
GROUP BY ALL
