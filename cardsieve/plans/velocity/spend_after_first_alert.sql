-- uses: payments=clean_transactions, scored, publish_windows, labelled
SELECT
    alerts.card_id,
    alert_time,
    count(message_id) AS blocked,
    count(*) FILTER (is_fraud) AS blocked_fraud,
    coalesce(sum(amount), 0) AS blocked_amount,
    coalesce(sum(amount) FILTER (is_fraud), 0) AS blocked_fraud_amount
FROM (
    SELECT card_id, min(window_end) AS alert_time
    FROM publish_windows
    WHERE window_tx_count > 5
    GROUP BY card_id
) AS alerts
LEFT JOIN labelled
    ON alerts.card_id = labelled.card_id
    AND publish_time >= alert_time
    AND publish_time < alert_time + INTERVAL 24 HOUR
GROUP BY ALL
