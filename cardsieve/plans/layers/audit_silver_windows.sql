-- uses: silver
SELECT
    card_id,
    window_start,
    count(*) AS row_count,
    count(DISTINCT (
        message_id, tx_id, amount, currency, merchant_id, lat, lon, event_timestamp, risk_zone,
        risk_score
    )) AS transactions,
    min(window_tx_count) AS min_stored,
    max(window_tx_count) AS max_stored,
    count(*) - count(window_tx_count) AS null_counts
FROM silver
GROUP BY card_id, window_start
HAVING NOT (
    null_counts = 0 AND row_count = transactions
    AND min_stored = transactions AND max_stored = transactions
)
