-- uses: payments=clean_transactions, scored
WITH gaps AS (
    SELECT *, lag(publish_time) OVER (PARTITION BY card_id ORDER BY publish_time) AS earlier
    FROM scored
), sessions AS (
    SELECT *, count(*) FILTER (publish_time > earlier + INTERVAL 5 MINUTE) OVER (
        PARTITION BY card_id ORDER BY publish_time
    ) AS session_number
    FROM gaps
)
SELECT
    card_id,
    min(publish_time) AS session_start,
    max(publish_time) AS session_end,
    count(*) AS tx_count,
    sum(amount) AS total_amount,
    count(*) FILTER (is_flagged) AS flagged
FROM sessions
GROUP BY card_id, session_number
HAVING count(*) > 5
