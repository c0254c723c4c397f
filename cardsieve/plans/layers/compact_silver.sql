-- uses: silver
SELECT
    event_date,
    count(*) AS rows_before,
    count(*) FILTER (is_kept) AS rows_after,
    coalesce(sum(window_tx_count) FILTER (is_kept), 0)::BIGINT AS window_count_sum,
    count(*) FILTER (is_kept AND window_tx_count IS NULL) AS null_counts
FROM (
    SELECT *, 1 = row_number() OVER (
        PARTITION BY
            message_id, tx_id, card_id, amount, currency, merchant_id, lat, lon, event_timestamp,
            risk_zone, risk_score, window_start
        ORDER BY ingestion_timestamp DESC, window_tx_count DESC NULLS LAST
    ) AS is_kept
    FROM silver
)
GROUP BY event_date
