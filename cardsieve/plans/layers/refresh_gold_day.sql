-- uses: counted=silver, summaries
WITH refreshed AS (
    SELECT * FROM summaries WHERE summary_date IN ('2025-06-29', '2025-06-30', '2025-07-09')
)
SELECT * FROM refreshed
UNION ALL BY NAME
SELECT * FROM gold_days ANTI JOIN refreshed USING (summary_date)
