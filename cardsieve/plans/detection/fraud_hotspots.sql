-- uses: payments=clean_transactions, scored, labelled
WITH RECURSIVE hot AS (
    SELECT
        (floor(lat * 2) / 2)::DECIMAL(4, 1) AS south,
        (floor(lon * 2) / 2)::DECIMAL(4, 1) AS west,
        row_number() OVER (ORDER BY south, west) AS cell,
        count(*) AS total,
        count(*) FILTER (is_fraud) AS bad,
        count(*) FILTER (is_fraud AND NOT is_flagged) AS missed
    FROM labelled
    GROUP BY south, west
    HAVING bad >= 2 AND 10 * bad >= total
), links AS (
    SELECT one.cell AS a, other.cell AS b
    FROM hot AS one
    JOIN hot AS other ON abs(one.south - other.south) <= 0.5 AND abs(one.west - other.west) <= 0.5
), reached AS (
    SELECT a, b FROM links
    UNION
    SELECT links.a, reached.b FROM links JOIN reached ON links.b = reached.a
)
SELECT
    arg_min(south, cell) AS anchor_lat,
    arg_min(west, cell) AS anchor_lon,
    count(*) AS cells,
    sum(total)::BIGINT AS transactions,
    sum(bad)::BIGINT AS frauds,
    min(south) AS lat_min,
    (max(south) + 0.5)::DECIMAL(4, 1) AS lat_max,
    min(west) AS lon_min,
    (max(west) + 0.5)::DECIMAL(4, 1) AS lon_max,
    sum(missed)::BIGINT AS unflagged_frauds
FROM hot
JOIN (SELECT a AS cell, min(b) AS region FROM reached GROUP BY a) USING (cell)
GROUP BY region
