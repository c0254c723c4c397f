-- uses: payments=clean_transactions, scored
SELECT
    publish_time::DATE AS publish_date,
    risk_zone,
    count(*) AS transactions,
    count(wait_hours) AS reviewed,
    count(wait_hours) FILTER (any_fraud IS NULL) AS undecided,
    count(*) FILTER (any_fraud AND NOT all_fraud) AS contradicted,
    count(*) FILTER (wait_hours < 0) AS backdated,
    avg(wait_hours) FILTER (wait_hours >= 0) AS mean_wait_hours
FROM (
    SELECT
        message_id, publish_time, risk_zone,
        min(epoch_us(reviewed_at) - epoch_us(publish_time)) / 3600e6 AS wait_hours,
        bool_or(is_fraud) AS any_fraud,
        bool_and(is_fraud) AS all_fraud
    FROM scored
    LEFT JOIN fraud_reviews USING (tx_id)
    GROUP BY ALL
)
GROUP BY ALL
