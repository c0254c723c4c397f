-- uses: payments=silver, boxed
SELECT
    event_date,
    risk_zone AS old_zone,
    new_zone,
    count(*) AS row_count,
    count(*) FILTER (new_score <> risk_score) AS rescored_rows,
    sum(new_score - risk_score)::BIGINT AS score_change
FROM boxed
GROUP BY ALL
