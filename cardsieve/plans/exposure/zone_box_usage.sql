-- uses: payments=clean_transactions
WITH contests AS (
    SELECT box_id, winner, count(*) AS points
    FROM (
        SELECT box_id, min(box_id) OVER (PARTITION BY message_id) AS winner
        FROM payments
        JOIN zone_boxes ON lat BETWEEN lat_min AND lat_max AND lon BETWEEN lon_min AND lon_max
    )
    GROUP BY ALL
)
SELECT
    box_id,
    coalesce(sum(points), 0)::BIGINT AS held,
    coalesce(sum(points) FILTER (winner = box_id), 0)::BIGINT AS won,
    first(winner ORDER BY points DESC, winner) FILTER (winner <> box_id) AS hidden_by,
    CASE
        WHEN bool_or(lat_min > lat_max OR lon_min > lon_max) THEN 'inverted'
        WHEN held = 0 THEN 'unused'
        WHEN won = 0 THEN 'shadowed'
        ELSE 'active'
    END AS status
FROM zone_boxes
LEFT JOIN contests USING (box_id)
GROUP BY box_id
