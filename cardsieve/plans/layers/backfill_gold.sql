-- uses: silver, counted=collapsed, summaries
SELECT *, if(summary_date IN (SELECT summary_date FROM gold_days), 'updated', 'inserted') AS action
FROM summaries
UNION ALL BY NAME
SELECT *, 'kept' AS action FROM gold_days ANTI JOIN summaries USING (summary_date)
