-- uses: deliveries, parsed, payload_fields=fields, fields=fields_and_relayed_times, timed, judged
-- uses: payments=accepted_messages, scored, publish_windows
SELECT
    layer,
    moment::DATE AS day,
    count(*) AS row_count,
    count(DISTINCT message_id) AS message_count,
    sum(window_tx_count)::BIGINT AS window_count_sum
FROM (
    SELECT 'silver' AS layer, event_timestamp AS moment, message_id, window_tx_count
    FROM publish_windows
    UNION ALL
    SELECT 'dead_letters', publish_time, message_id, NULL FROM judged WHERE error_code IS NOT NULL
        AND NOT is_audit_row
    UNION ALL
    SELECT
        'bronze',
        coalesce(event_timestamp, publish_time),
        coalesce(attributes['message_id'], message_id),
        NULL
    FROM timed
    WHERE is_audit_row
)
GROUP BY ALL
