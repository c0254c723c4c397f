-- uses: deliveries=stored_lines, parsed, letters
WITH lines AS (
    SELECT
        date_trunc('hour', batch_start) AS hour_start,
        coalesce(stored_type, 'unreadable') AS error_type,
        if(stored_type IS NULL, NULL, payload) AS payload,
        if(stored_type IS NULL, NULL, message) AS message
    FROM letters
)
SELECT
    hour_start,
    error_type,
    count(*) AS line_count,
    count(DISTINCT payload) AS distinct_payloads,
    first(message ORDER BY uses DESC, message) AS top_message
FROM (
    SELECT *, count(message) OVER (PARTITION BY hour_start, error_type, message) AS uses FROM lines
)
GROUP BY ALL
