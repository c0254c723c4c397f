-- uses: deliveries, parsed, fields, timed, judged, payments=accepted_messages, scored
-- uses: publish_windows
-- omits: bytes_read
WITH loaded AS (
    SELECT
        *, 1 + (received_at >= '2025-06-29')::INT + (received_at >= '2025-06-30')::INT AS added_by
    FROM publish_windows
),
after_each_load AS (
    SELECT
        *,
        count(*) OVER card_window AS count_so_far,
        bool_or(added_by = load_no) OVER card_window AS has_grown
    FROM (SELECT *, unnest(range(added_by, 4))::INT AS load_no FROM loaded)
    WINDOW card_window AS (PARTITION BY load_no, card_id, window_start)
)
SELECT
    load_no,
    event_date AS summary_date,
    count(*) FILTER (added_by = load_no) AS added_rows,
    count(*) FILTER (added_by < load_no AND has_grown) AS recounted_rows,
    if(min(added_by) < load_no, 'updated', 'inserted') AS action,
    count(*) // 5 AS total_transactions,
    round(sum(if(is_flagged AND window_start = date_trunc('minute', publish_time), amount, 0)), 2)
        ::DECIMAL(38, 2) AS total_amount_flagged,
    count(DISTINCT card_id) FILTER (count_so_far > 5) AS high_velocity_cards
FROM after_each_load
GROUP BY load_no, event_date
HAVING bool_or(has_grown)
