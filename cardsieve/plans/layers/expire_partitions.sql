SELECT
    layer,
    make_timestamp(micros)::DATE AS partition_date,
    count(*) AS rows_before,
    DATE '2025-07-01' - partition_date > if(layer = 'dead_letters', 30, 90) AS expired,
    if(expired, 0, rows_before) AS rows_after
FROM (
    SELECT 'bronze' AS layer, epoch_us(publish_time) AS micros FROM bronze_rows
    UNION ALL SELECT 'silver', epoch_us(event_timestamp) FROM silver_rows
    UNION ALL SELECT 'gold', epoch_us(summary_date) FROM gold_days
    UNION ALL SELECT 'dead_letters', epoch_us(batch_start) FROM dead_letter_lines
)
GROUP BY layer, partition_date
