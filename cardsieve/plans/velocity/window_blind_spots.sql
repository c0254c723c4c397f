-- uses: payments=clean_transactions, scored, windowed=publish_windows, fullest_windows
SELECT
    card_id,
    max(in_fixed) AS peak_fixed,
    max(window_tx_count) AS peak_sliding,
    max(in_any) AS peak_any,
    CASE WHEN peak_fixed > 5 THEN 'fixed' WHEN peak_sliding > 5 THEN 'sliding' ELSE 'neither' END
        AS caught_by
FROM (
    SELECT
        *,
        count(*) OVER (PARTITION BY card_id, time_bucket(INTERVAL 5 MINUTE, publish_time))
            AS in_fixed,
        count(*) OVER (
            PARTITION BY card_id ORDER BY epoch_us(publish_time)
            RANGE BETWEEN CURRENT ROW AND 299999999 FOLLOWING
        ) AS in_any
    FROM fullest_windows
)
GROUP BY card_id
HAVING peak_any > 5
