-- uses: payments=clean_transactions
SELECT
    message_id, card_id, currency, amount,
    count(*) OVER history AS history_count,
    avg(amount) OVER history AS history_mean,
    max(amount) OVER history AS history_max
FROM payments
WINDOW history AS (
    PARTITION BY card_id, currency ORDER BY event_timestamp
    RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
)
QUALIFY history_count >= 5 AND amount::DECIMAL(24, 9) * history_count > 5 * sum(amount) OVER history
