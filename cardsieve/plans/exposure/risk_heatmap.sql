-- uses: payments=clean_transactions, scored
SELECT
    cells_per_degree,
    floor(lat * cells_per_degree)::INT AS lat_cell,
    floor(lon * cells_per_degree)::INT AS lon_cell,
    count(*) AS transactions,
    count(*) FILTER (is_flagged) AS flagged,
    count(DISTINCT card_id) AS cards,
    sum(amount) AS total_amount,
    avg(risk_score) AS avg_risk_score
FROM scored, unnest([1, 4, 16]) AS levels (cells_per_degree)
GROUP BY ALL
