-- uses: deliveries, parsed, fields, timed, judged
SELECT
    date_trunc('hour', publish_time) AS hour_start,
    count(*) FILTER (NOT is_first) AS redelivered,
    count(*) FILTER (is_first AND error_code IS NOT NULL) AS rejected,
    count(*) FILTER (is_first AND error_code IS NULL) AS accepted,
    count(*) AS bronze_expected,
    count(error_code) AS dead_letters_expected,
    5 * accepted AS silver_expected,
    sum(if(is_first AND error_code IS NULL, amount, 0))::DECIMAL(38, 9) AS accepted_amount
FROM judged
GROUP BY hour_start
