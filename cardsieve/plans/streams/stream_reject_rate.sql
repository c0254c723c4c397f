-- uses: deliveries, parsed, fields, timed, judged
SELECT
    window_start,
    sum(total)::BIGINT AS deliveries,
    sum(errors)::BIGINT AS rejected,
    100 * sum(errors) / sum(total) AS reject_pct,
    first(error_code ORDER BY errors DESC, error_code) AS top_error_code
FROM (
    SELECT
        time_bucket(INTERVAL 5 MINUTE, publish_time) AS window_start,
        error_code,
        count(*) AS total,
        count(error_code) AS errors
    FROM judged
    GROUP BY ALL
)
GROUP BY window_start
