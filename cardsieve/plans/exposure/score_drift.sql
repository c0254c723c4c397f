-- uses: silver, collapsed
WITH curves AS (
    SELECT event_date, score, count(*) AS total, count(*) FILTER (risk_score <= score) AS at_most
    FROM collapsed, range(101) AS scores (score)
    GROUP BY ALL
), gaps AS (
    SELECT
        event_date,
        score,
        total,
        sum(total) OVER baseline AS baseline_total,
        abs(at_most * sum(total) OVER baseline - total * sum(at_most) OVER baseline) AS gap
    FROM curves
    WINDOW baseline AS (
        PARTITION BY score ORDER BY event_date
        RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
)
SELECT
    event_date,
    total AS transactions,
    coalesce(baseline_total, 0)::BIGINT AS baseline_transactions,
    gap / (total * baseline_total) AS drift,
    if(gap IS NULL, NULL, score)::INT AS drift_at_score
FROM gaps
QUALIFY row_number() OVER (PARTITION BY event_date ORDER BY gap DESC, score) = 1
