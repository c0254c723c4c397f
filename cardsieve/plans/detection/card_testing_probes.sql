-- uses: payments=clean_transactions
SELECT
    message_id, card_id, event_timestamp, amount,
    count(*) FILTER (amount < 5) OVER last_hour AS probes,
    max(event_timestamp) FILTER (amount < 5) OVER last_hour AS last_probe_at
FROM payments
WINDOW last_hour AS (
    PARTITION BY card_id ORDER BY event_timestamp
    RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
)
QUALIFY amount >= 100 AND probes >= 3
