-- uses: payments=clean_transactions, boxed
SELECT
    date_trunc('hour', event_timestamp) AS hour_start,
    new_zone AS risk_zone,
    currency,
    count(*) AS transactions,
    sum(amount) AS total_amount,
    avg(new_score) AS avg_risk_score
FROM boxed
GROUP BY ALL
