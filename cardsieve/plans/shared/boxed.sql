-- Payments with the zone and score of the lowest configured box that holds them.
SELECT
    payments.*,
    box_id,
    coalesce(zone_boxes.risk_zone, 'STANDARD') AS new_zone,
    coalesce(zone_boxes.base_score, 10) AS new_base,
    least(new_base + least(floor(amount)::BIGINT // 500 * 5, 20), 100) AS new_score
FROM payments
LEFT JOIN (
    SELECT lat, lon, min(box_id) AS box_id
    FROM (SELECT DISTINCT lat, lon FROM payments)
    JOIN zone_boxes ON lat BETWEEN lat_min AND lat_max AND lon BETWEEN lon_min AND lon_max
    GROUP BY lat, lon
) USING (lat, lon)
LEFT JOIN zone_boxes USING (box_id)
