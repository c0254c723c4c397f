-- Silver rows with their stored zone and score set aside.
SELECT * RENAME (risk_zone AS stored_zone, risk_score AS stored_score, event_date AS stored_date)
FROM silver
