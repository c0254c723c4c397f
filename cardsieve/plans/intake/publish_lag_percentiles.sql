-- uses: payments=clean_transactions
SELECT
    publish_date,
    len(lags) AS transactions,
    lags[(50 * len(lags) + 99) // 100] AS p50_lag_us,
    lags[(95 * len(lags) + 99) // 100] AS p95_lag_us,
    lags[(99 * len(lags) + 99) // 100] AS p99_lag_us,
    lags[-1] AS max_lag_us,
    clock_ahead,
    from_earlier_days
FROM (
    SELECT
        publish_time::DATE AS publish_date,
        list_sort(list(epoch_us(publish_time) - epoch_us(event_timestamp))) AS lags,
        count(*) FILTER (publish_time < event_timestamp) AS clock_ahead,
        count(*) FILTER (event_timestamp::DATE < publish_time::DATE) AS from_earlier_days
    FROM payments
    GROUP BY publish_date
)
