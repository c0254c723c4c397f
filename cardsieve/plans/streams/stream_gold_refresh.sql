-- uses: counted=silver, summaries
SELECT * FROM summaries
UNION ALL BY NAME
SELECT * FROM gold_days ANTI JOIN summaries USING (summary_date)
