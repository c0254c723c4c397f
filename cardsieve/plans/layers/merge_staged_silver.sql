-- uses: conformance, silver
WITH candidates AS (
    SELECT
        row_id, message_id, tx_id,
        try_cast(window_start AS TIMESTAMP) AS window_start,
        try_cast(event_timestamp AS TIMESTAMP)::DATE AS event_date
    FROM conformance
    WHERE len(bad_columns) = 0
), stored AS (
    SELECT message_id, tx_id, window_start, count(*) AS copies FROM silver GROUP BY ALL
)
SELECT
    row_id,
    CASE
        WHEN copies > 0 THEN 'already_stored'
        WHEN row_id > min(row_id) OVER (PARTITION BY c.message_id, c.tx_id, c.window_start)
            THEN 'duplicate'
        ELSE 'inserted'
    END AS outcome,
    event_date,
    coalesce(copies, 1) AS stored_copies
FROM candidates AS c
LEFT JOIN stored AS s
    ON c.message_id IS NOT DISTINCT FROM s.message_id
    AND c.tx_id = s.tx_id
    AND c.window_start = s.window_start
UNION ALL
SELECT row_id, 'rejected', NULL, NULL FROM conformance WHERE len(bad_columns) > 0
