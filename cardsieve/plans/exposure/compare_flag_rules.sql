-- uses: silver, collapsed
SELECT
    event_date,
    count(*) FILTER (by_zone AND by_score) AS both_rules,
    count(*) FILTER (by_zone AND NOT by_score) AS zone_only,
    count(*) FILTER (by_score AND NOT by_zone) AS score_only,
    count(*) FILTER (NOT by_zone AND NOT by_score) AS neither_rule,
    coalesce(sum(amount) FILTER (by_zone), 0) AS amount_by_zone,
    coalesce(sum(amount) FILTER (by_score), 0) AS amount_by_score
FROM (
    SELECT *, risk_zone IN ('HIGH_RISK', 'MEDIUM_RISK') AS by_zone, risk_score >= 70 AS by_score
    FROM collapsed
)
GROUP BY event_date
