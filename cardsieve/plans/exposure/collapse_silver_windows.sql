-- uses: silver
SELECT
    message_id, tx_id, card_id, amount, currency, merchant_id, lat, lon, event_timestamp,
    risk_zone, risk_score,
    max(window_tx_count) AS peak_window_count,
    count(DISTINCT window_start) AS windows,
    min(ingestion_timestamp) AS first_ingested_at
FROM silver
GROUP BY ALL
