-- uses: silver, collapsed
WITH days AS (
    SELECT risk_zone, event_date, count(*) AS transactions, sum(amount) AS amount
    FROM collapsed
    GROUP BY ALL
)
SELECT
    today.*,
    sum(past.amount) FILTER (today.event_date - past.event_date < 7) AS amount_7d,
    sum(past.amount) FILTER (past.event_date >= date_trunc('month', today.event_date))
        AS amount_month_to_date,
    amount_7d::DOUBLE / nullif(
        sum(past.amount) FILTER (today.event_date - past.event_date BETWEEN 7 AND 13), 0
    )::DOUBLE AS week_ratio
FROM days AS today
JOIN days AS past ON today.risk_zone = past.risk_zone AND past.event_date <= today.event_date
GROUP BY today.risk_zone, today.event_date, today.transactions, today.amount
