-- uses: silver, payments=stored_scores, scored
SELECT
    event_date,
    count(*) AS row_count,
    count(*) FILTER (stored_zone <> risk_zone) AS other_zone,
    count(*) FILTER (stored_score > risk_score) AS scored_too_high,
    count(*) FILTER (stored_score < risk_score) AS scored_too_low,
    max(ingestion_timestamp) FILTER (stored_zone <> risk_zone OR stored_score <> risk_score)
        AS last_outdated_at
FROM scored
GROUP BY event_date
