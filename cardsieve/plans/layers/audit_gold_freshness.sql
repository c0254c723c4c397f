-- uses: silver
SELECT
    coalesce(summary_date, event_date) AS summary_date,
    max(total_transactions) AS gold_total,
    count(event_date) AS silver_total,
    count(*) FILTER (ingestion_timestamp::DATE > event_date) AS late_rows,
    sum(if(ingestion_timestamp::DATE > event_date, amount, 0))::DECIMAL(38, 9) AS late_amount,
    CASE
        WHEN gold_total IS NULL THEN 'missing'
        WHEN silver_total = 0 THEN 'orphan'
        WHEN silver_total = gold_total THEN 'current'
        ELSE 'stale'
    END AS status
FROM gold_days
FULL JOIN silver ON summary_date = event_date
GROUP BY 1
