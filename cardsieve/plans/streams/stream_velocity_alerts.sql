-- uses: deliveries, parsed, fields, timed, judged, payments=accepted_messages, scored
-- uses: publish_windows
SELECT
    card_id, window_start, window_end,
    count(*) AS tx_count,
    sum(amount) AS total_amount,
    max(risk_score) AS max_risk_score
FROM publish_windows
WHERE window_tx_count > 5
GROUP BY ALL
