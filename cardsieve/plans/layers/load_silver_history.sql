-- uses: payments=clean_transactions, scored, event_windows
-- omits: ingestion_timestamp
SELECT
    message_id, tx_id, card_id, amount, currency, merchant_id, lat, lon, event_timestamp,
    risk_zone, risk_score, window_tx_count, window_start, window_end, event_date
FROM event_windows
