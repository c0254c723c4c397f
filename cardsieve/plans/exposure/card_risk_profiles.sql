-- uses: silver, collapsed
SELECT
    card_id,
    count(*) AS transactions,
    count(*) FILTER (risk_zone IN ('HIGH_RISK', 'MEDIUM_RISK')) AS flagged,
    sum(amount) AS total_amount,
    coalesce(sum(amount) FILTER (risk_zone IN ('HIGH_RISK', 'MEDIUM_RISK')), 0) AS flagged_amount,
    list_sort(list(amount))[(count(*) + 1) // 2] AS median_amount,
    avg(risk_score) AS avg_risk_score,
    CASE
        WHEN flagged = 0 THEN NULL
        WHEN 2 * count(*) FILTER (risk_zone = 'HIGH_RISK') >= flagged THEN 'HIGH_RISK'
        ELSE 'MEDIUM_RISK'
    END AS top_risk_zone,
    max(window_tx_count) AS peak_window_count,
    count(DISTINCT merchant_id) AS merchants,
    count(DISTINCT event_date) AS active_days,
    max(event_timestamp) AS last_event
FROM collapsed
GROUP BY card_id
